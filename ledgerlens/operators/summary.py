"""Summary statistics: count, mean, standard deviation, min, quartiles, max.

Two modes:

* ``numeric_summary(..., exact=True)`` returns exact discrete percentiles (the
  smallest value ``v`` with at least ``p`` of the values ``<= v``).  It never
  holds all distinct values in one task: values are counted per distinct value
  (map-side combined), range-partitioned, and only the few ranges that contain
  a wanted rank are ranked, each inside one partition of bounded size.
* ``approx_percentiles`` uses Spark's quantile sketch (``percentile_approx``)
  for very large tables, per group.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shuffle_partitions

QUARTILES = (0.25, 0.5, 0.75)
SUMMARY_SCHEMA = ("column_name string, value_count bigint, mean double, stddev double, "
                  "min_value double, q1 double, median double, q3 double, max_value double")


def _unpivot_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, v double) for every non-NULL value of the columns."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns
    ])).alias("cv")).select("cv.*").where(F.col("v").isNotNull())


def exact_percentiles(values: DataFrame, probs=QUARTILES, ranges: int | None = None) -> DataFrame:
    """Exact discrete percentiles of ``v`` per ``column_name``.

    ``values`` has columns (column_name, v) with no NULL ``v``.  Returns
    (column_name, p, value), computed when called.

    1. Count rows per distinct value (map-side combined, so repeats cost nothing).
    2. Range-partition the distinct values and measure each range: count, low
       and high value.  This table has at most columns x ranges rows and is the
       only thing brought to the driver.
    3. From the range counts, find the range holding each wanted rank, then
       rank only the values of those ranges (a window per selected range,
       bounded by the range size).
    """
    spark = values.sparkSession
    n_ranges = ranges or shuffle_partitions(spark)
    # Distinct values with their counts are read three times below; keep them
    # (memory, spilling to disk) for the duration of this call only.
    counts = values.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _pick_ranks(spark, counts, probs, n_ranges)
    finally:
        counts.unpersist()


def _pick_ranks(spark, counts: DataFrame, probs, n_ranges: int) -> DataFrame:
    stats = (counts.repartitionByRange(n_ranges, "column_name", "v")
             .withColumn("range_id", F.spark_partition_id())
             .groupBy("column_name", "range_id")
             .agg(F.sum("n").alias("range_count"), F.min("v").alias("lo"), F.max("v").alias("hi"))
             .collect())
    per_column: dict[str, list] = {}
    for row in stats:
        per_column.setdefault(row["column_name"], []).append(row)
    targets = []
    for column, rows in per_column.items():
        rows.sort(key=lambda r: r["lo"])
        total = sum(r["range_count"] for r in rows)
        for p in probs:
            rank = max(1, math.ceil(p * total - 1e-9))
            before = 0
            for r in rows:
                if before < rank <= before + r["range_count"]:
                    targets.append((column, float(p), int(rank), float(r["lo"]), float(r["hi"]), int(before)))
                    break
                before += r["range_count"]
    schema = "t_column string, p double, target_rank bigint, t_lo double, t_hi double, t_before bigint"
    wanted = spark.createDataFrame(targets, schema)
    bounds = wanted.select("t_column", "t_lo", "t_hi", "t_before").distinct()
    inside = counts.join(F.broadcast(bounds),
                         (counts["column_name"] == bounds["t_column"])
                         & counts["v"].between(bounds["t_lo"], bounds["t_hi"]))
    w = Window.partitionBy("column_name", "t_lo").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    cum = inside.withColumn("cum", F.col("t_before") + F.sum("n").over(w)).select("column_name", "t_lo", "v", "cum")
    picked = cum.join(F.broadcast(wanted.select(F.col("t_column").alias("w_column"),
                                                F.col("t_lo").alias("w_lo"), "p", "target_rank")),
                      (F.col("column_name") == F.col("w_column")) & (F.col("t_lo") == F.col("w_lo"))) \
        .where(F.col("cum") >= F.col("target_rank"))
    # At most columns x probabilities rows.
    result = picked.groupBy("column_name", "p").agg(F.min("v").alias("value")).collect()
    return spark.createDataFrame([tuple(r) for r in result], "column_name string, p double, value double")


def numeric_summary(df: DataFrame, columns: list[str], exact: bool = True) -> DataFrame:
    """Eight statistics per column, one typed row each (numbers as double).

    Count, mean, sample standard deviation (NULL below two values), min and
    max of all columns come from one fused aggregate, so the table is read once
    for them.
    """
    moments = df.agg(*[
        F.struct(F.count(c).alias("value_count"),
                 F.avg(F.col(c).cast("double")).alias("mean"),
                 F.stddev_samp(F.col(c).cast("double")).alias("stddev"),
                 F.min(F.col(c)).cast("double").alias("min_value"),
                 F.max(F.col(c)).cast("double").alias("max_value")).alias(f"s{i}")
        for i, c in enumerate(columns)
    ]).select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"s{i}").alias("s")) for i, c in enumerate(columns)
    ])).alias("r")).select("r.column_name", "r.s.*")
    values = _unpivot_values(df, columns)
    names = ("q1", "median", "q3")
    if exact:
        pct = exact_percentiles(values, QUARTILES)
        quart = pct.groupBy("column_name").agg(
            *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(name) for p, name in zip(QUARTILES, names)])
    else:
        quart = values.groupBy("column_name").agg(
            F.percentile_approx("v", list(QUARTILES), 10000).alias("q")) \
            .select("column_name", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
    return moments.join(F.broadcast(quart), "column_name", "left").select(
        "column_name", F.col("value_count").cast("bigint"), "mean",
        F.when(F.col("value_count") >= 2, F.col("stddev")).alias("stddev"),
        "min_value", "q1", "median", "q3", "max_value")


def approx_percentiles(df: DataFrame, group: str, column: str, probs: list[float],
                       names: list[str], accuracy: int = 10000) -> DataFrame:
    """Exact non-NULL count and sketch percentiles of ``column`` per ``group``.

    ``accuracy`` bounds the rank error at 1/accuracy of the group size; the
    sketch is merged map-side, so a hot group costs one sketch per task.
    """
    agg = df.groupBy(group).agg(
        F.count(column).alias("value_count"),
        F.percentile_approx(column, probs, accuracy).alias("__q"))
    return agg.select(group, "value_count", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])
