"""Profiling operators: counts, frequencies, missing values, surplus keys, ranges.

Each operator returns a DataFrame and never collects table rows.  Several
measures of one table are fused into a single aggregate so the table is read
once; aggregates are partial (map-side) first, so a hot key or value costs one
row per task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import is_missing


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def frequencies(df: DataFrame, column: str, ordered: bool = False,
                count_name: str = "row_count") -> DataFrame:
    """(value, row_count) per distinct value; NULL is its own group.

    ``ordered`` sorts by value ascending with NULL first.
    """
    out = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return out.orderBy(F.col(column).asc_nulls_first()) if ordered else out


def multi_frequencies(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Frequencies of several columns in one pass: unpivot to (column, value) then group.

    The value is the column's value as text; NULL is its own group.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns
    ])).alias("cv")).select("cv.column_name", "cv.value")
    return (stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "value", "row_count"))


def row_count(df: DataFrame, table_name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "row_count")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for every table."""
    return union_all([row_count(df, name) for name, df in tables.items()])


def metrics_row(df: DataFrame, table_name: str, metrics: list[tuple[str, str, Column]]) -> DataFrame:
    """Evaluate many (metric, column_name, aggregate) in one aggregate and unpivot.

    Returns (table_name, metric, column_name, value bigint).
    """
    if not metrics:
        return df.sparkSession.createDataFrame(
            [], "table_name string, metric string, column_name string, value bigint")
    aggs = [expr.cast("bigint").alias(f"m{i}") for i, (_, _, expr) in enumerate(metrics)]
    wide = df.agg(*aggs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(c).alias("column_name"), F.col(f"m{i}").alias("value"))
        for i, (m, c, _) in enumerate(metrics)
    ])).alias("r"))
    return long.select(F.lit(table_name).alias("table_name"), "r.metric", "r.column_name", "r.value")


def null_profile(df: DataFrame) -> DataFrame:
    """(column_name, null_count) for every column: NULL, or NaN in float columns."""
    aggs = [F.count_if(is_missing(df, c)).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_count"))
        for c in df.columns
    ])).alias("r")).select("r.*")


def surplus_key_count(df: DataFrame, keys: list[str]) -> Column:
    """Rows minus distinct keys; a NULL key counts as one value (struct keeps it).

    A distinct count shuffles every key; inside an aggregate with many other
    measures it also carries their partial counters per key, so wide profiles
    count keys in a separate key-only aggregate instead.
    """
    return F.count(F.lit(1)) - F.count_distinct(F.struct(*keys))


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """First ``n`` rows in a repeatable order (all columns ascending, NULLs first).

    Sort-then-limit runs as a per-partition top-n merged on one task, so only
    ``n`` rows per partition move.
    """
    cols = order_by or df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


def ranked_preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """``preview`` plus a 1-based ``row_rank`` column in front."""
    cols = order_by or df.columns
    top = preview(df, n, cols)
    # The window runs over at most n rows left by the limit.
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    return top.select(F.row_number().over(w).cast("int").alias("row_rank"), *df.columns)


def schema_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table_name, column_position, column_name, data_type, nullable."""
    spark = df.sparkSession
    rows = [(table_name, i + 1, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(
        rows, "table_name string, column_position int, column_name string, data_type string, nullable boolean")


def approx_distinct_count(c: Column, lg_k: int = 14) -> Column:
    """Distinct non-NULL values of a column from a HyperLogLog sketch.

    The sketch (Apache DataSketches HLL, 2**lg_k buckets) has a relative
    standard error of about 1.04 / sqrt(2**lg_k): 0.8% at lg_k 14, 0.4% at 16.
    Values are sketched as text, so every type is counted by exact value; a
    prefix keeps the empty string, which sketches would leave out.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), c.cast("string")), lg_k)), F.lit(0))


def approx_distinct(df: DataFrame, table_name: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct non-NULL values of every column, plus the exact row count, in one pass."""
    aggs = [approx_distinct_count(F.col(c), lg_k).alias(f"d{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(F.count(F.lit(1)).alias("row_count"), *aggs)
    return wide.select(
        F.lit(table_name).alias("table_name"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").cast("bigint").alias("distinct_count"))
            for i, c in enumerate(df.columns)
        ])).alias("r"),
        "row_count",
    ).select("table_name", "r.column_name", "r.distinct_count", F.col("row_count").cast("bigint"))
