"""Links and rules found in the data, against a plain statement of each."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from ledgerlens.model import LINKS, TABLE_NAMES
from ledgerlens.operators import discovery as discovery_operators
from ledgerlens.operators.discovery import column_links, dependencies
from ledgerlens.plans import discovery
from ledgerlens.sources.tables import read_declared


def removed(rows: list[dict], determinant: tuple, dependent: str) -> int:
    groups: dict = defaultdict(Counter)
    for row in rows:
        groups[tuple(row[c] for c in determinant)][row[dependent]] += 1
    return sum(sum(c.values()) - max(c.values()) for c in groups.values())


def plain_dependencies(rows: list[dict], columns: list[str], max_share: float) -> set:
    found, holding = set(), defaultdict(list)
    for size in range(1, len(columns)):
        for dependent in columns:
            for own in combinations(sorted(set(columns) - {dependent}), size):
                if any(set(smaller) < set(own) for smaller in holding[dependent]):
                    continue
                n = removed(rows, own, dependent)
                holds = n <= max_share * len(rows)
                if holds:
                    holding[dependent].append(own)
                if holds or size == 1:
                    found.add((",".join(own), dependent, n, len(rows), holds))
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dependencies_equal_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = defaultdict(set)
    for r in discovery.column_dependencies(spark, root).collect():
        got[r.table_name].add(tuple(r)[1:])
    for name in TABLE_NAMES:
        table = read_declared(spark, root, name)
        assert got[name] == plain_dependencies([r.asDict() for r in table.collect()], table.columns, 0.05), name


def test_dependencies_need_several_columns(spark):
    # Made-up rows: c follows from a and b together only, and d is always NULL.
    table = spark.createDataFrame([(a, b, (a + b) % 3, None) for a in range(3) for b in range(3)], "a int, b int, c int, `d.d` int")
    rules = {(x[0], x[1]): (x[2], x[4]) for x in dependencies(table, 0.0)}
    assert rules["a,b", "c"] == (0, True) and rules["a", "c"] == (6, False) and rules["a", "d.d"] == (0, True)
    assert ("a,b,d.d", "c") not in rules and ("a,b", "d.d") not in rules
    assert all(x[2:] == (0, 0, True) for x in dependencies(table.limit(0)))


def test_dependencies_of_rows_dealt_over_many_tasks(spark):
    # Made-up rows: half of them have one account, some no day, and no two the same number.
    rows = [{"number": f"n{i}", "account": "a" if i % 2 else f"a{i % 97}", "day": i % 31 or None, "kind": "xyz"[i * i % 3],
             "amount": i * 7919 % 211 / 4} for i in range(900)]
    table = spark.createDataFrame(rows, "number string, account string, day int, kind string, amount double")
    for task_rows in (40, 400, 900):
        assert {x for x in dependencies(table, 0.05, task_rows)} == {
            (own, c, *rest) for own, c, *rest in plain_dependencies(rows, table.columns, 0.05)}, task_rows


def test_dependencies_of_frequent_values_only(spark):
    # Made-up rows: no value is rare enough to deal rows out by it, and some are missing.
    rows = [{"a": i % 3, "b": i % 2 or None, "c": i % 6 if i % 50 else 1} for i in range(900)]
    table = spark.createDataFrame(rows, "a int, b int, c int")
    assert {x for x in dependencies(table, 0.05, 400)} == {
        (own, c, *rest) for own, c, *rest in plain_dependencies(rows, table.columns, 0.05)}


def test_each_column_deals_rows_out_in_a_shuffle_of_its_own(spark):
    # Made-up rows: with one shuffle for both columns a task would send, and hold, each row twice.
    rows = spark.range(0, 2000, 1, 2).selectExpr("id as a", "id * 7 % 2000 as b", "'x' as c")
    seen = []
    written = discovery_operators.stored
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(discovery_operators, "stored", lambda df, name: seen.append((name, df)) or written(df, name))
        dealt = discovery_operators.deal_rows(rows, 2000, 500)
    plan = dict(seen)["dealt_rows"]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "Generate" not in plan
    assert {r["dealt_by"] for r in dealt.tasks.select("dealt_by").collect()} == {0, 1}


def test_declared_links_are_found(spark, sf001):
    found = {tuple(r)[:4] for r in discovery.discovered_links(spark, sf001).collect()}
    assert set(LINKS) <= found


def test_links_hold_at_any_threshold(spark):
    # Made-up tables: two of three orders name a person, one of them twice; NULL never counts, an empty text does.
    people = spark.createDataFrame([("p1", "x"), ("p2", "x"), ("", None)], "id string, kind string")
    orders = spark.createDataFrame([("p1", 1), ("p1", 2), ("P1", 3), (None, 4)], "person string, n int")
    links = {tuple(r) for r in column_links({"people": people, "orders": orders}, 1.0, 0.5).collect()}
    assert links == {("orders", "person", "people", "id", 2 / 3)}
    assert column_links({"people": people, "orders": orders}, 0.0, 0.0).count() == 6
    assert column_links({"people": people.limit(0)}).count() == 0
