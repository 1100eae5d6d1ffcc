"""A profile of the transactions of any span of days, from one small stored summary for each day.

A summary has the day's row and NULL counts, and sketches that can be merged: HyperLogLog for distinct values and
KLL for the amounts' quantiles.  A new day is summarised from its own rows alone; any question about a span merges
the summaries of its days and reads no transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import TRANSACTION_COLUMNS
from ..session import work_dir
from ..sources.tables import read_declared

HLL_SIZE = 14  # log2 of the registers: a standard error of 0.8 %
KLL_SIZE = 2000  # a rank error of about 0.1 % of the values
PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def summarize_days(transactions: DataFrame, path: str, first: str | None = None, last: str | None = None) -> None:
    """Store the summaries of the days from ``first`` to ``last`` (by default all) under ``path``.

    Summaries are only ever added, and the latest of a day counts; so a day can come again, and others stay as they
    are.  Rows without a date belong to no day.
    """
    day = F.col("transaction_date")
    rows = transactions.where(day.isNotNull())
    for bound, keep in ((first, lambda x: day >= x), (last, lambda x: day <= x)):
        if bound is not None:
            rows = rows.where(keep(F.lit(bound).cast("date")))
    summaries = rows.groupBy(day.alias("day")).agg(
        F.count("*").alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in TRANSACTION_COLUMNS],
        *[F.hll_sketch_agg(F.col(c).cast("string"), HLL_SIZE).alias(f"{c}_values") for c in TRANSACTION_COLUMNS],
        F.kll_sketch_agg_bigint((F.col("amount") * 100).cast("long"), F.lit(KLL_SIZE)).alias("amounts"))
    summaries.sortWithinPartitions("day").withColumn("stored_at", F.current_timestamp()).write.mode("append").parquet(path)


def profile_span(spark: SparkSession, path: str, first: str, last: str) -> DataFrame:
    """One row per transaction column for the days from ``first`` to ``last``, both included, from stored summaries."""
    days = spark.read.parquet(path).where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    latest = days.groupBy("day").agg(F.max_by(F.struct(*days.columns), "stored_at").alias("summary")).select("summary.*")
    merged = latest.agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *[F.coalesce(F.sum(f"{c}_nulls"), F.lit(0)).alias(f"{c}_nulls") for c in TRANSACTION_COLUMNS],
        *[F.hll_union_agg(f"{c}_values").alias(f"{c}_values") for c in TRANSACTION_COLUMNS],
        F.kll_merge_agg_bigint("amounts", F.lit(KLL_SIZE)).alias("amounts"))
    some = F.col("row_count") > F.col("amount_nulls")

    def row(column: str):
        quantile = {p: F.when(some, F.kll_sketch_get_quantile_bigint("amounts", F.lit(rank))) if column == "amount" else F.lit(None)
                    for p, rank in PERCENTILES.items()}
        distinct = F.when(F.col("row_count") > F.col(f"{column}_nulls"), F.hll_sketch_estimate(f"{column}_values")).otherwise(0)
        return F.struct(F.lit(column).alias("column_name"), "row_count", F.col(f"{column}_nulls").alias("null_count"),
                        distinct.alias("distinct_count"),
                        *[(q.cast("decimal(20,0)") / 100).cast("decimal(15,2)").alias(p) for p, q in quantile.items()])

    return merged.select(F.inline(F.array(*[row(c) for c in TRANSACTION_COLUMNS])))


def stored_transaction_profile(spark: SparkSession, root: str, first: str = "2024-01-01", last: str = "2024-12-31") -> DataFrame:
    """Summarise every day of the transactions once, then profile a span of days from the summaries."""
    path = f"{work_dir(spark, 'transaction_profile')}/days"
    summarize_days(read_declared(spark, root, "transactions"), path)
    return profile_span(spark, path, first, last)
