"""Sketch-based queries stay within their stated error of the exact answer."""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from ledgerlens.plans import profiling as prof

TABLES = {"branches": "branches", "customers": "customers", "accounts": "accounts", "loans": "loans",
          "transactions": "bank_transactions"}


@pytest.fixture(scope="module", params=["sf01", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_within_five_percent(spark, root):
    got = {(r["table_name"], r["column_name"]): (r["distinct_count"], r["row_count"])
           for r in prof.approx_distinct_counts(spark, root).collect()}
    for table, file in TABLES.items():
        rows = pq.read_table(f"{root}/{file}.parquet").to_pylist()
        for column in rows[0]:
            exact = len({r[column] for r in rows if r[column] is not None})
            approx, n = got[(table, column)]
            assert n == len(rows)
            if exact == 0:
                assert approx == 0
            else:
                assert abs(approx - exact) <= 0.05 * exact, (table, column, approx, exact)


def test_monthly_active_accounts_within_two_percent(spark, root):
    exact = {r["month"]: r for r in prof.monthly_active_accounts(spark, root).collect()}
    approx = {r["month"]: r for r in prof.approx_monthly_active_accounts(spark, root).collect()}
    assert set(exact) == set(approx)
    for month, row in exact.items():
        assert approx[month]["transaction_count"] == row["transaction_count"]
        assert abs(approx[month]["active_accounts"] - row["active_accounts"]) <= 0.02 * row["active_accounts"]


def test_amount_quartiles_rank_within_one_percent(spark, root):
    amounts = defaultdict(list)
    for r in pq.read_table(f"{root}/bank_transactions.parquet").to_pylist():
        if r["amount"] is not None:
            amounts[r["channel"]].append(r["amount"])
        else:
            amounts.setdefault(r["channel"], [])
    got = {r["channel"]: r for r in prof.approx_amount_quartiles(spark, root).collect()}
    assert set(got) == set(amounts)
    for channel, values in amounts.items():
        values.sort()
        row = got[channel]
        assert row["value_count"] == len(values)
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)):
            if not values:
                assert row[name] is None
                continue
            target = math.ceil(p * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks, (channel, name)
            assert min(abs(r - target) for r in ranks) <= 0.01 * len(values) + 1, (channel, name)


def test_dataset_overview_lists_every_column(spark, sf001):
    rows = prof.dataset_overview(spark, sf001, show_samples=False).collect()
    by_table = defaultdict(list)
    for r in rows:
        by_table[r["table_name"]].append(r)
    assert set(by_table) == set(TABLES)
    for table, file in TABLES.items():
        meta = pq.ParquetFile(f"{sf001}/{file}.parquet")
        cols = sorted(by_table[table], key=lambda r: r["column_position"])
        assert [c["column_name"] for c in cols] == meta.schema_arrow.names
        assert {c["row_count"] for c in cols} == {meta.metadata.num_rows}
    types = {(r["table_name"], r["column_name"]): r["data_type"] for r in rows}
    assert types[("loans", "interest_rate")] == "decimal(5,2)" and types[("customers", "age")] == "int"
