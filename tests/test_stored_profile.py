"""Profiles from stored summaries against the exact answer over the same days."""

from __future__ import annotations

import bisect
import datetime as dt
import math

import pytest

from ledgerlens.model import TRANSACTION_COLUMNS
from ledgerlens.plans import stored_profile as sp
from ledgerlens.sources.tables import read_declared


def agrees(found, rows: list) -> None:
    assert [r.column_name for r in found] == TRANSACTION_COLUMNS
    for r in found:
        values = sorted(x[r.column_name] for x in rows if x[r.column_name] is not None)
        assert (r.row_count, r.null_count) == (len(rows), len(rows) - len(values))
        assert abs(r.distinct_count - len(set(values))) <= 0.05 * len(set(values))
        for name, share in sp.PERCENTILES.items():
            if r.column_name != "amount" or not values:
                assert r[name] is None
                continue
            low, high = bisect.bisect_left(values, r[name]) + 1, bisect.bisect_right(values, r[name])
            wanted, slack = math.ceil(share * len(values)), 0.01 * len(values)
            assert low <= high and low - slack <= wanted <= high + slack


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_spans_are_within_their_error(spark, request, folder, tmp_path):
    transactions = read_declared(spark, request.getfixturevalue(folder), "transactions")
    rows = [r for r in transactions.collect() if r.transaction_date]
    path = str(tmp_path / "days")
    sp.summarize_days(transactions, path)
    for first, last in (("2024-01-01", "2024-12-31"), ("2022-03-05", "2022-03-05"), ("1800-01-01", "1800-02-01"), ("1900-01-01", "2099-12-31")):
        span = [r for r in rows if first <= str(r.transaction_date) <= last]
        agrees(sp.profile_span(spark, path, first, last).collect(), span)


def test_new_day_leaves_others_and_can_come_again(spark, tmp_path):
    # Made-up rows of two days; the second day arrives twice, with other rows.
    day = lambda n, ids: spark.createDataFrame([(i, "A", dt.date(2024, 1, n), None, None, None, None) for i in ids],
                                               ", ".join(f"{c} {t}" for c, t in zip(TRANSACTION_COLUMNS, (
                                                   "string", "string", "date", "string", "decimal(15,2)", "string", "string"))))
    path = str(tmp_path / "days")
    count = lambda: sp.profile_span(spark, path, "2024-01-01", "2024-01-31").first().row_count
    sp.summarize_days(day(1, "abc"), path)
    sp.summarize_days(day(1, "x").union(day(2, "de")), path, first="2024-01-02")
    assert count() == 5
    sp.summarize_days(day(2, "d"), path)
    assert count() == 4
