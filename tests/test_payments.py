"""Reversals and look-backs against a plain walk through the rows, with one account holding most of them."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.operators.ordered import latest_before
from ledgerlens.plans.payments import reversed_transactions

SCHEMA = "transaction_id string, account_id string, amount decimal(15,2), transaction_type string, transaction_date date"
START = dt.date(2024, 2, 20)


def made_up(count: int, seed: int) -> list[tuple]:
    """Made-up payments: half of them by one account, few amounts, and some without a value."""
    pick = random.Random(seed)
    return [(f"T{i:05d}", "A0" if pick.random() < 0.5 else f"A{pick.randint(1, 9)}" if pick.random() < 0.98 else None,
             Decimal(pick.choice([5, 7, 9])) if pick.random() < 0.98 else None, pick.choice(["DEBIT", "DEBIT", "CREDIT", "debit", None]),
             START + dt.timedelta(days=pick.randint(0, 120)) if pick.random() < 0.98 else None) for i in range(count)]


def plain_pairs(rows: list[tuple], days: int) -> set:
    rows = sorted((r for r in rows if None not in r), key=lambda r: (r[4], r[0]))
    free = [r for r in rows if r[3] == "CREDIT"]
    found = set()
    for debit in (r for r in rows if r[3] == "DEBIT"):
        fits = (c for c in free if c[1:3] == debit[1:3] and 0 <= (c[4] - debit[4]).days <= days)
        if credit := next(fits, None):
            free.remove(credit)
            found.add((debit[0], credit[0], debit[1], debit[2], debit[4], credit[4]))
    return found


def test_reversals_equal_a_plain_walk(spark):
    for seed, days in ((1, 3), (2, 0), (3, 10)):
        rows = made_up(3000, seed)
        got = [tuple(r) for r in reversed_transactions(spark.createDataFrame(rows, SCHEMA), days).collect()]
        want = plain_pairs(rows, days)
        assert want and len(got) == len(want) and set(got) == want
        assert len({x for r in got for x in r[:2]}) == 2 * len(got)
    assert reversed_transactions(spark.createDataFrame([], SCHEMA)).count() == 0


def test_latest_before_looks_over_chunks(spark):
    pick = random.Random(4)
    rows = [("hot" if pick.random() < 0.7 else f"k{pick.randint(0, 50)}", i, pick.random() < 0.01) for i in range(5000)]
    got = latest_before(spark.createDataFrame(rows, "key string, at int, good boolean").repartition(5), "key", ["at"],
                        F.col("good"), ["at"], "last").collect()
    seen: dict = {}
    want = {}
    for key, at, good in rows:
        want[at] = seen.get(key)
        if good:
            seen[key] = at
    assert len(got) == len(rows) and {r["at"]: r["last"] and r["last"]["at"] for r in got} == want


def test_latest_before_sorts_the_rows_of_small_keys_once(spark):
    # Made-up rows: no key stands out, and one row has none.
    rows = spark.range(0, 4000, 1, 3).select(F.when(F.col("id") > 0, F.col("id") % 500).alias("key"), "id", (F.col("id") % 3 == 0).alias("good"))
    found = latest_before(rows.where("key is not null"), "key", ["id"], F.col("good"), ["id"], "last")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and plan.count("Sort ") == 1 and "Join" not in plan
    assert {(r["id"], r["last"] and r["last"]["id"]) for r in latest_before(rows, "key", ["id"], F.col("good"), ["id"], "last").collect()} == {
        (i, next((j for j in range(i - 500, 0, -500) if j % 3 == 0), None)) for i in range(4000)}
