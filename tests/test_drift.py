"""Drift of the daily feed against a plain-Python statement of the same shares."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from ledgerlens.model import TRANSACTION_COLUMNS
from ledgerlens.plans import drift, feed

SCHEMA = ("transaction_id string, account_id string, transaction_date date, transaction_type string, "
          "amount decimal(15,2), channel string, status string, source_file string, line_no bigint, "
          "batch_id string, failed_columns array<string>")


def plain_drift(rows):
    days = defaultdict(list)
    for row in rows:
        days[row["batch_id"]].append(row)
    seen, found = [], {}
    for day in sorted(days):
        now = days[day]
        for column in TRANSACTION_COLUMNS:
            failed = sum(column in r["failed_columns"] for r in now)
            missing = sum(r[column] is None and column not in r["failed_columns"] for r in now)
            change = None
            if seen and column in drift.MIXED_COLUMNS:
                new, old = Counter(r[column] for r in now), Counter(r[column] for r in seen)
                change = sum(abs(new[v] / len(now) - old[v] / len(seen)) for v in new | old) / 2
            found[day, column] = (len(now), missing / len(now), failed / len(now), change)
        seen += now
    return found


def collected(df):
    rows = df.collect()
    found = {(r["batch_id"], r["column_name"]): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


def assert_same(found, expected):
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, abs=1e-12), key


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_drift_equals_plain_shares(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(collected(drift.feed_drift(spark, root)),
                plain_drift(feed.conform_types(spark, root).collect()))


def made_up(day, channel, failed=()):
    """A row made up for the test."""
    return (None, "A1", None, "DEBIT", None, channel, "SUCCESS", f"core_{day}_000.csv", 2, day, list(failed))


def test_new_values_and_missing_ones_change_the_mix(spark):
    rows = [made_up("20250101", "ATM"), made_up("20250101", None),
            made_up("20250102", None), made_up("20250102", "ATM", ["amount"]),
            made_up("20250103", "atm"), made_up("20250103", "atm ")]
    found = collected(drift.batch_drift(spark.createDataFrame(rows, SCHEMA)))
    assert [found[day, "channel"][3] for day in ("20250101", "20250102", "20250103")] == [None, 0.0, 1.0]
    assert found["20250102", "amount"] == (2, 0.5, 0.5, None)
    assert found["20250103", "status"][3] == 0.0


def test_later_batches_leave_earlier_rows_alone(spark):
    rows = [made_up("20250101", "ATM"), made_up("20250102", "UPI"), made_up("20250103", "POS")]
    whole = collected(drift.batch_drift(spark.createDataFrame(rows, SCHEMA)))
    part = collected(drift.batch_drift(spark.createDataFrame(rows[:2], SCHEMA)))
    assert part == {key: row for key, row in whole.items() if key[0] != "20250103"}


def test_no_rows_give_no_drift(spark):
    assert drift.batch_drift(spark.createDataFrame([], SCHEMA)).collect() == []
