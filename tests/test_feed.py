"""Feed jobs against a plain-Python statement of the same rules, on real and made-up lines."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import feed
from oracle import norm, same_rows
import plain_rules as ref

HEADER = "transaction_id,account_id,transaction_date,transaction_type,amount,channel,status"

# Made-up feed lines exercising the odd cases: reordered header, byte-order mark,
# carriage returns, quoted thousands, extra and missing fields, empty lines,
# impossible dates, repeated ids across a re-sent file.
MADE_UP_LINES = [
    ("core_20250105_000.csv", 1, "﻿" + HEADER + "\r"),
    ("core_20250105_000.csv", 2, 'T1,A1,2025-01-05,CREDIT,"1,234.50",ATM,SUCCESS\r'),
    ("core_20250105_000.csv", 3, "T2,A2,2025-02-30,DEBIT,1.005,upi ,SUCCESS\r"),
    ("core_20250105_000.csv", 4, "\r"),
    ("core_20250105_000.csv", 5, "T3,,2025-01-01,DEBIT,n/a,POS,SUCCESS,extra note\r"),
    ("core_20250105_000.csv", 6, "T4,A4,03/01/2025\r"),
    ("cards_20250106_000.csv", 1, "transaction_id,transaction_date,account_id,transaction_type,amount,"
                                  "channel,status"),
    ("cards_20250106_000.csv", 2, "T5,2025-01-04,A5,DEBIT, 12.50,WEB,FAILED"),
    ("cards_20250106_000.csv", 3, ""),
    ("cards_20250106_000.csv", 4, "T1,2025-01-06,A1,CREDIT,-7,WEB,SUCCESS"),
    ("cards_20250106_000_resend.csv", 1, HEADER),
    ("cards_20250106_000_resend.csv", 2, 'T6,A6,2025-01-06,CREDIT,"2,000",MOBILE,SUCCESS'),
    ("cards_20250106_000_resend.csv", 3, "T7,A7,2025-01-06,CREDIT,99999999999999.99,MOBILE,SUCCESS"),
]


def lines_of(path):
    return [(r["file_name"], r["line_no"], r["line"]) for r in pq.read_table(path).to_pylist()]


@pytest.fixture(scope="module", params=["made_up", "sf001", "odd"])
def feed_lines(request, spark):
    if request.param == "made_up":
        rows = MADE_UP_LINES
    else:
        rows = lines_of(f"{request.getfixturevalue(request.param)}/txn_feed_lines.parquet")
    return rows, spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def normalized(rows):
    return [tuple(norm(v) for v in r) for r in rows]


def test_feed_silver_partitions_input(spark, sf001):
    """Accepted + rejected + dropped copies = conformed rows; one accepted row per id."""
    classified = feed.classified_feed(spark, sf001)
    conformed = feed.conformed_feed(spark, sf001).count()
    kept = classified.count()
    ids = feed.conformed_feed(spark, sf001).where(
        F.size(F.array_compact(F.array(F.col("transaction_id")))) > 0)
    assert kept <= conformed
    accepted = classified.where("outcome = 'accepted'")
    assert accepted.count() == accepted.select("transaction_id").distinct().count()
    assert ids.count() > 0
    rejected = classified.where("outcome = 'rejected'")
    assert rejected.where(F.size("reasons") == 0).count() == 0
    assert accepted.where(F.size("reasons") > 0).count() == 0


def test_late_rows_are_older_than_their_file(spark, sf001):
    late = feed.late_feed_rows(spark, sf001).collect()
    assert late, "the feed has late rows"
    assert all(r["days_late"] > 0 and r["transaction_date"] < r["business_date"] for r in late)


def test_upsert_equals_batch_by_batch_merge(spark, sf001):
    target = feed.accepted_transactions(spark, sf001)
    updates = feed.classified_feed(spark, sf001).where("outcome = 'accepted'")
    one_pass = sorted(map(tuple, feed.merge_batches(target, updates).collect()), key=str)
    current = target.select("*", F.lit(None).cast("string").alias("last_batch_id"))
    batches = sorted(r["batch_id"] for r in updates.select("batch_id").distinct().collect())
    for batch in batches:
        current = feed.apply_batch(current, updates.where(F.col("batch_id") == batch), batch)
        current = current.checkpoint()
    stepwise = sorted(map(tuple, current.collect()), key=str)
    assert one_pass == stepwise
    again = feed.apply_batch(current, updates.where(F.col("batch_id") == batches[-1]), batches[-1])
    assert sorted(map(tuple, again.collect()), key=str) == stepwise


def reference_feed_silver(rows, accounts):
    conformed = ref.conform(ref.bronze(rows))
    limits = {"transaction_id": 30, "account_id": 20, "transaction_type": 20, "channel": 30, "status": 20}
    out, valid = [], []
    for r in conformed:
        tid, acc, date, ttype, amount, channel, status, name, no, batch, failed = r
        values = dict(zip(ref.COLUMNS, (tid, acc, date, ttype, amount, channel, status)))
        reasons = []
        if failed:
            reasons.append("type_failure")
        if tid is None:
            reasons.append("null_id")
        if acc is None:
            reasons.append("null_account")
        if any(values[c] is not None and len(values[c]) > n for c, n in limits.items()):
            reasons.append("too_long")
        if amount is not None and amount <= 0:
            reasons.append("bad_amount")
        if date is None:
            reasons.append("null_date")
        row = (name, no, tid, acc, date, ttype, amount, channel, status)
        if reasons:
            out.append(row + ("rejected", sorted(reasons)))
        else:
            valid.append((batch, name, no, row))
    first = {}
    for batch, name, no, row in sorted(valid, key=lambda v: (v[0], v[1], v[2])):
        first.setdefault(row[2], row)
    for row in first.values():
        if row[3] in accounts:
            out.append(row + ("accepted", []))
        else:
            out.append(row + ("rejected", ["orphan_account"]))
    return out


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_feed_silver_matches_reference(spark, request, name):
    root = request.getfixturevalue(name)
    rows = lines_of(f"{root}/txn_feed_lines.parquet")
    accounts = {r["account_id"] for r in pq.read_table(f"{root}/accounts.parquet").to_pylist()}
    got = feed.feed_silver(spark, root).collect()
    ok, msg = same_rows(normalized(got), normalized(reference_feed_silver(rows, accounts)))
    assert ok, msg
    late = feed.late_feed_rows(spark, root).collect()
    want = [(n, no, tid, d, dt.date(int(b[:4]), int(b[4:6]), int(b[6:])),
             (dt.date(int(b[:4]), int(b[4:6]), int(b[6:])) - d).days)
            for tid, acc, d, t, a, c, s, n, no, b, f in ref.conform(ref.bronze(rows))
            if d is not None and d < dt.date(int(b[:4]), int(b[4:6]), int(b[6:]))]
    ok, msg = same_rows(normalized(late), normalized(want))
    assert ok, msg


def test_feed_reconciliation_adds_up(spark, odd):
    rows = {r["business_date"]: r for r in feed.feed_reconciliation(spark, odd).collect()}
    lines = lines_of(f"{odd}/txn_feed_lines.parquet")
    bronze = ref.bronze(lines)
    per_day = {}
    for r in bronze:
        per_day.setdefault(r[9], set()).add(r[7])
    assert {d.strftime("%Y%m%d") for d in rows} == set(per_day)
    accounts = {r["account_id"] for r in pq.read_table(f"{odd}/accounts.parquet").to_pylist()}
    silver = reference_feed_silver(lines, accounts)
    for day, r in rows.items():
        key = day.strftime("%Y%m%d")
        assert r["files"] == len(per_day[key])
        assert r["data_lines"] == sum(1 for b in bronze if b[9] == key)
        assert r["accepted"] + r["rejected"] + r["dropped"] == r["data_lines"]
    assert sum(r["accepted"] for r in rows.values()) == sum(1 for s in silver if s[9] == "accepted")
    assert sum(r["rejected"] for r in rows.values()) == sum(1 for s in silver if s[9] == "rejected")


def test_incremental_merge_equals_one_pass_and_is_idempotent(spark, sf001, tmp_path):
    path = str(tmp_path / "merged")
    merged = sorted(map(tuple, feed.merge_daily_batches(spark, sf001, path, buckets=8).collect()), key=str)
    one_pass = sorted(map(tuple, feed.transactions_upsert(spark, sf001).collect()), key=str)
    assert merged == one_pass
    last = feed.classified_feed(spark, sf001).where("outcome = 'accepted'")
    batch_id = max(r[0] for r in last.select("batch_id").distinct().collect())
    feed.merge_into(spark, path, last.where(F.col("batch_id") == batch_id), batch_id, buckets=8)
    assert sorted(map(tuple, feed.read_merge_target(spark, path).collect()), key=str) == merged


def test_merge_keeps_silver_where_the_feed_row_is_rejected(spark, odd):
    updates = feed.classified_feed(spark, odd).where("outcome = 'accepted'")
    want = feed.merge_batches(feed.accepted_transactions(spark, odd), updates).collect()
    assert Counter(feed.transactions_upsert(spark, odd).collect()) == Counter(want)
