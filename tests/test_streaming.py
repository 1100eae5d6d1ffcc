"""Streaming jobs: validation against a plain-Python statement, restarts, gold totals, replayed batches."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerlens.streaming import alerts
import plain_rules as ref


def reference(root):
    msgs = pq.read_table(f"{root}/txn_messages.parquet").to_pylist()
    accounts = {r["account_id"] for r in pq.read_table(f"{root}/accounts.parquet").to_pylist()
                if r["account_id"] is not None}
    quarantine, silver = [], {}
    for msg in sorted(msgs, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        payload = msg["value"].decode("utf-8") if msg["value"] is not None else None
        reasons, row = ref.judge(payload, accounts)
        if reasons:
            quarantine.append((msg["partition"], msg["offset"], reasons))
        elif row[0] not in silver:
            silver[row[0]] = row
    return quarantine, silver


@pytest.fixture(scope="module", params=["sf001", "odd"])
def flow(request, spark):
    root = request.getfixturevalue(request.param)
    return root, reference(root)


def _alerts(silver, least=5):
    """Count and total of each (account, hour) with enough transactions; hours start every ten minutes."""
    found = defaultdict(lambda: [0, Decimal(0)])
    for _, account, time, _, amount, _, _ in silver:
        slot = time.replace(minute=time.minute // 10 * 10, second=0, microsecond=0)
        for i in range(6):
            found[account, slot - dt.timedelta(minutes=10 * i)][0] += 1
            found[account, slot - dt.timedelta(minutes=10 * i)][1] += amount
    return {k: v for k, v in found.items() if v[0] >= least}


def test_burst_alerts_match_reference(spark, flow):
    root, (_, silver) = flow
    for least in (2, 5):
        got = {(r["account_id"], r["window_start"]): [r["transaction_count"], r["total_amount"]]
               for r in alerts.message_burst_alerts(spark, root, least).collect()}
        assert got == _alerts(silver.values(), least)


def _sessions(silver, gap=dt.timedelta(minutes=30)):
    """(account, start, end, count, total) of each session."""
    found = []
    for _, account, time, _, amount, _, _ in sorted(silver, key=lambda r: (r[1], r[2])):
        if not found or found[-1][0] != account or time - found[-1][2] >= gap:
            found.append([account, time, time, 0, Decimal(0)])
        found[-1][2:] = [time, found[-1][3] + 1, found[-1][4] + amount]
    return set(map(tuple, found))


def test_sessions_match_reference(spark, flow):
    root, (_, silver) = flow
    got = [tuple(r) for r in alerts.message_sessions(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == _sessions(silver.values())
