"""Generic operators on small made-up rows, checked against brute force."""

from __future__ import annotations

import math
import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from ledgerlens.operators.dedup import keep_first
from ledgerlens.operators.profiling import frequencies, multi_frequencies, null_profile, surplus_key_count
from ledgerlens.operators.quality import key_violations, length_violations, orphans
from ledgerlens.operators.summary import exact_percentiles, numeric_summary


def discrete_percentile(values, p):
    ordered = sorted(values)
    rank = max(1, math.ceil(p * len(ordered) - 1e-9))
    return ordered[rank - 1]


def test_exact_percentiles_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for column, n in (("skewed", 5000), ("tiny", 3), ("ties", 400)):
        for _ in range(n):
            if column == "skewed":
                v = 42.0 if rng.random() < 0.3 else round(rng.lognormvariate(3, 2), 2)
            elif column == "ties":
                v = float(rng.randint(0, 4))
            else:
                v = float(rng.randint(-5, 5))
            rows.append((column, v))
    values = spark.createDataFrame(rows, "column_name string, v double")
    probs = (0.01, 0.25, 0.5, 0.75, 0.99, 1.0)
    got = {(r["column_name"], r["p"]): r["value"] for r in exact_percentiles(values, probs, ranges=7).collect()}
    for column in ("skewed", "tiny", "ties"):
        vals = [v for c, v in rows if c == column]
        for p in probs:
            assert got[(column, p)] == discrete_percentile(vals, p), (column, p)


def test_numeric_summary_nulls_and_single_value(spark):
    df = spark.createDataFrame([(None, 5), (None, None)], "a decimal(15,2), b int")
    rows = {r["column_name"]: r for r in numeric_summary(df, ["a", "b"]).collect()}
    assert rows["a"]["value_count"] == 0 and rows["a"]["mean"] is None and rows["a"]["median"] is None
    assert rows["b"]["value_count"] == 1 and rows["b"]["stddev"] is None and rows["b"]["q1"] == 5.0


def test_frequencies_keep_null_and_exact_values(spark):
    df = spark.createDataFrame([("Mobile",), ("MOBILE",), ("upi ",), (None,), (None,)], "channel string")
    got = {r["channel"]: r["row_count"] for r in frequencies(df, "channel").collect()}
    assert got == {"Mobile": 1, "MOBILE": 1, "upi ": 1, None: 2}
    ordered = [r["channel"] for r in frequencies(df, "channel", ordered=True).collect()]
    assert ordered[0] is None
    multi = multi_frequencies(df.withColumn("n", F.lit(7)), "t", ["channel", "n"])
    total = {r["column_name"]: 0 for r in multi.collect()}
    for r in multi.collect():
        total[r["column_name"]] += r["row_count"]
    assert total == {"channel": 5, "n": 5}


def test_null_profile_counts_nan(spark):
    df = spark.createDataFrame([(float("nan"), None), (1.0, "x"), (None, "y")], "d double, s string")
    assert {r["column_name"]: r["null_count"] for r in null_profile(df).collect()} == {"d": 2, "s": 1}


def test_orphans_report_null_and_changed_case(spark):
    child = spark.createDataFrame([("1", "A1"), ("2", "a1"), ("3", None), ("4", "A1 "), ("5", "A1")],
                                  "id string, account_id string")
    parent = spark.createDataFrame([("A1",), ("A1",)], "account_id string")
    got = sorted(r["id"] for r in orphans(child, parent, "account_id").collect())
    assert got == ["2", "3", "4"]
    assert orphans(child, parent, "account_id").columns == ["id", "account_id"]


def test_many_parent_keys_are_not_sent_to_every_task(spark, tmp_path, capsys):
    spark.range(300_000).selectExpr("cast(id as string) as key").write.parquet(str(tmp_path / "parents"))
    child = spark.createDataFrame([("7",), ("7",), ("x",), (None,), (None,)], "key string")
    found = orphans(child, spark.read.parquet(str(tmp_path / "parents")), "key")
    assert sorted(str(r.key) for r in found.collect()) == ["None", "None", "x"]
    found.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "BroadcastExchange" not in plan


def test_surplus_keys_count_null_as_one(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "k string")
    assert df.agg(surplus_key_count(df, ["k"]).alias("s")).first()["s"] == 2
    got = sorted(((r["k"], r["row_count"]) for r in key_violations(df, ["k"]).collect()), key=str)
    assert got == sorted([("a", 2), (None, 2)], key=str)


def test_keep_first_nulls_first(spark):
    df = spark.createDataFrame([("k", "b", 1), ("k", None, 2), ("k", "a", 0), ("j", None, None)],
                               "key string, x string, y int")
    got = sorted(map(tuple, keep_first(df, ["key"]).collect()), key=str)
    assert got == [("j", None, None), ("k", None, 2)]


def test_length_violations_count_characters(spark):
    df = spark.createDataFrame([("1", "नमस्ते"), ("2", "abcdefg"), ("3", None)], "id string, name string")
    got = [(r["record_id"], r["value_length"]) for r in length_violations(df, "t", "id", {"name": 6}).collect()]
    assert got == [("2", 7)]


def test_salted_join_equals_plain_join_and_spreads_hot_key(spark):
    from ledgerlens.operators.skew import hot_keys, salted_join
    # Made-up rows: one account holds a third of them.
    big = spark.range(0, 9000, 1, 6).select(
        F.col("id"), F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.format_string("A%03d", F.col("id") % 50))
        .alias("account_id"))
    small = spark.createDataFrame([("HOT", "x")] + [(f"A{i:03d}", "y") for i in range(40)], "aid string, tag string")
    hot = hot_keys(big, "account_id", share=0.1)
    before = {name: spark.conf.get(name) for name in (
        "spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold", "spark.sql.shuffle.partitions")}
    assert hot == {"HOT": 4}
    for how in ("left", "inner", "left_anti"):
        plain = sorted(map(tuple, big.join(small, big["account_id"] == small["aid"], how).collect()), key=str)
        salted = sorted(map(tuple, salted_join(big, small, "account_id", "aid", how, hot).collect()), key=str)
        assert salted == plain, how
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        joined = salted_join(big, small, "account_id", "aid", "left", hot).where("account_id = 'HOT'")
        sizes = [r[1] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 3000 and max(sizes) < 2000 and 2 <= len(sizes) <= 4, "parts follow the key, not the partitions"


def test_copies_of_hot_keys_do_not_grow_with_the_cluster(spark):
    from ledgerlens.operators.skew import hot_keys, hot_share
    rows = spark.range(20_000).select((F.col("id") % 7).cast("string").alias("k"))  # made-up: every key is hot
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "800000")
    try:
        share = hot_share(spark)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    hot = hot_keys(rows, "k", share)
    assert len(hot) == 7 and sum(hot.values()) <= 1 / share + len(hot)
    assert hot_keys(rows.limit(0), "k", share) == {}


def test_repeated_rows_come_back_as_often_as_counted(spark):
    from ledgerlens.operators.dedup import repeated
    counted = spark.createDataFrame([("a", 1), ("b", 65536), ("c", 65537), ("d", 200_000)], "k string, n long")
    got = {r["k"]: r["count"] for r in repeated(counted, "n").groupBy("k").count().collect()}
    assert got == {"a": 1, "b": 65536, "c": 65537, "d": 200_000}


def test_salted_join_spreads_rows_without_a_key(spark):
    from ledgerlens.operators.skew import salted_join
    # Made-up: half of the keys are NULL.
    big = spark.range(8000).select("id", F.when(F.col("id") % 2 == 0, F.format_string("A%03d", F.col("id") % 500)).alias("k"))
    small = spark.range(500).select(F.format_string("A%03d", F.col("id")).alias("s"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sizes = [r[1] for r in salted_join(big, small, "k", "s").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(sizes) == 8000 and max(sizes) < 4000


def test_distinct_counts_include_the_empty_string(spark):
    from ledgerlens.operators.profiling import approx_distinct_count
    values = spark.createDataFrame([("",), ("a",), (None,)], "v string")
    assert values.agg(approx_distinct_count(F.col("v"))).first()[0] == 2


def test_shuffle_partition_helpers(spark):
    from ledgerlens.operators.skew import hot_share
    from ledgerlens.session import shuffle_partitions
    n = shuffle_partitions(spark)
    assert n == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert hot_share(spark) == min(0.01, 1.0 / n)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.integers(-50, 50), st.just(7)), min_size=1, max_size=300))
def test_exact_percentiles_property(spark, values):
    df = spark.createDataFrame([("c", float(v)) for v in values], "column_name string, v double")
    probs = (0.25, 0.5, 0.75, 0.99)
    got = {r["p"]: r["value"] for r in exact_percentiles(df, probs, ranges=3).collect()}
    for p in probs:
        assert got[p] == discrete_percentile([float(v) for v in values], p)


def test_rows_are_dealt_out_by_key_before_they_are_sorted(spark):
    from ledgerlens.operators.dedup import keep_first_dealt
    # Made-up rows: one id has two thirds of them, some ids come twice and some rows have none.
    rows = spark.range(0, 300_000, 1, 6).select(
        F.when(F.col("id") % 3 > 0, "often").when(F.col("id") % 1000 > 0, (F.col("id") % 250_000).cast("string")).alias("tid"),
        F.when(F.col("id") % 7 > 0, (F.col("id") * 7919 % 10_007).cast("string")).alias("note"), "id")
    assert keep_first_dealt(rows, "tid", rows.select("tid")).exceptAll(keep_first(rows, ["tid"])).count() == 0
    assert keep_first_dealt(rows, "tid", rows.select("tid")).count() == keep_first(rows, ["tid"]).count()
    few = rows.where("tid <> 'often'")
    plan = keep_first_dealt(few, "tid", few.select("tid"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and plan.index("Exchange ") > max(plan.rindex("Sort "), plan.rindex("SortAggregate"))
    assert keep_first_dealt(rows.limit(0), "tid", rows.limit(0)).count() == 0


def test_tasks_follow_the_rows_to_be_sorted(spark):
    from ledgerlens.session import task_count
    assert [task_count(spark, n) for n in (0, 50_000, 120_000, 1_000_000, 10**9)] == [1, 1, 3, 4, 2000]
