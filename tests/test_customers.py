"""Customer history, similar customers, table comparison and retention sketches."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from ledgerlens.model import CUSTOMERS
from ledgerlens.operators.compare import differing_rows
from ledgerlens.plans import activity, customers
from ledgerlens.plans.warehouse import dim_customer


def edits(a: str, b: str) -> int:
    """0, 1, or 2 for more."""
    if a == b:
        return 0
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return 1 if len(b) - len(a) < 2 and b[same + 1:] in (a[same:] if len(b) > len(a) else a[same + 1:],) else 2


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_similar_customers_equal_all_pairs(spark, request, folder):
    root = request.getfixturevalue(folder)
    people = [(r.customer_id, r.customer_name, re.sub("[A-Z]", lambda m: m[0].lower(), re.sub(" +", " ", (r.customer_name or "").strip(" "))))
              for r in dim_customer(spark, root).collect()]
    people = sorted(p for p in people if p[2])
    want = {(a[0], b[0], a[1], b[1], edits(a[2], b[2])) for i, a in enumerate(people) for b in people[i + 1:] if edits(a[2], b[2]) < 2}
    got = [tuple(r) for r in customers.similar_customers(spark, root).collect()]
    assert len(got) == len(want) and set(got) == want


def test_similar_names_come_once(spark):
    # Made-up names with equal letters in a row, one letter only, and letters outside the first Unicode plane.
    names = ["anna", "ana", "annna", "hanna", "anne", "nana", "a", "b", "ab", "मीरा", "मीर", "x🙂", "x🙃", "x"]
    got = [tuple(r) for r in customers.similar_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()]
    want = {frozenset((a, b)) for a in names for b in names if edits(a, b) == 1}
    assert len(got) == len(want) and set(map(frozenset, got)) == want


def test_similar_names_are_not_sent_to_every_task(spark, capsys):
    customers.similar_names(spark.createDataFrame([("anna",), ("ana",)], "name string")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_history_over_loads(spark, tmp_path):
    # Made-up loads: one customer changes, one stays, one is new, one is missing later.
    person = lambda i, city, age=None: (i, "n", None, age, city, None, None)
    path = str(tmp_path / "history")
    loads = {"2023-01-01": [person("a", "x"), person("b", None), person("d", "x")], "2024-01-01": [person("a", "y"), person("b", None)],
             "2025-01-01": [person("a", "y"), person("b", None, 5), person("c", "z")]}
    for day, rows in [*loads.items(), ("2025-01-01", loads["2025-01-01"])]:
        customers.take_in_customers(spark.createDataFrame(rows, CUSTOMERS.schema), path, day)
    got = {(r.customer_id, r.city, r.age, str(r.valid_from), r.valid_to and str(r.valid_to)) for r in customers.customer_history(spark, path).collect()}
    assert got == {("a", "x", None, "2023-01-01", "2024-01-01"), ("a", "y", None, "2024-01-01", None), ("b", None, None, "2023-01-01", "2025-01-01"),
                   ("b", None, 5, "2025-01-01", None), ("c", "z", None, "2025-01-01", None), ("d", "x", None, "2023-01-01", None)}


def test_differing_rows_are_counted(spark):
    # Made-up tables with NULLs, copies, and a value that differs only in a space.
    left = [(1, "a", None), (1, "a", None), (2, None, 1.5), (3, "x", None), (4, "same", 2.0)] + [(i, "bulk", None) for i in range(5, 500)]
    right = left[1:3] + [(3, "x ", None), (4, "same", 2.0), (4, "same", 2.0)] + left[5:]
    tables = [spark.createDataFrame(rows, "id int, t string, v double") for rows in (left, right)]
    a, b = Counter(left), Counter(right)
    want = {(*r, a[r], b[r]) for r in a | b if a[r] != b[r]}
    for ranges in (1, 7, 65_536):
        assert {tuple(r) for r in differing_rows(*tables, ranges).collect()} == want
    assert {(*r[:3], r[4], r[3]) for r in differing_rows(*tables[::-1]).collect()} == want
    assert differing_rows(tables[0], tables[0]).isEmpty()


def test_rows_are_dealt_out_before_they_are_grouped(spark, capsys):
    # Made-up tables: one row has many copies, one more of them in the source, and is counted in parts.
    left = spark.range(0, 4000, 1, 8).selectExpr("if(id < 3000, -1, id) as id", "cast(null as string) as t")
    right = spark.range(1, 4001, 1, 8).selectExpr("if(id < 3000, -1, id) as id", "cast(null as string) as t")
    found = differing_rows(left, right, 65_536, 100)
    assert {tuple(r) for r in found.collect()} == {(-1, None, 3000, 2999), (4000, None, 0, 1)}
    found.explain()
    assert "REPARTITION_BY_COL" in capsys.readouterr().out


def test_retention_sketches_are_within_their_error(spark, sf01):
    exact = {r[:2]: r[2:] for r in map(tuple, activity.account_retention(spark, sf01, exact=True).collect())}
    active = defaultdict(int) | {m: n for (m, _), (n, _) in exact.items()}
    found = {r[:2]: r[2:] for r in map(tuple, activity.account_retention(spark, sf01).collect())}
    assert found.keys() == exact.keys() and min(m for m, _ in exact) == dt.date(1900, 1, 1)
    for (month, later), (n, kept) in found.items():
        assert abs(n - exact[month, later][0]) <= 0.02 * n and abs(kept - exact[month, later][1]) <= 0.02 * (n + active[later])
