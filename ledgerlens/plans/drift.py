"""How each day's feed differs from all days before it: gaps, unreadable values and the mix of values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..model import TRANSACTION_COLUMNS
from ..sources.tables import stored
from .feed import conformed_feed

MIXED_COLUMNS = ("transaction_type", "channel", "status")
_EARLIER = (Window.unboundedPreceding, -1)


def batch_drift(conformed: DataFrame) -> DataFrame:
    """Per batch and transaction column: rows, shares of missing and unreadable values, and change of mix.

    ``mix_change`` is the share of the batch's rows that would need another value for the batch to have
    the mix of all earlier batches: 0 for the same mix, 1 for values never seen before.  NULL is a value
    of its own.  It is NULL in the first batch and for columns whose values are not categories.  Later
    batches change nothing in earlier ones.

    The feed is read once and reduced to a count per batch and combination of categories.
    """
    groups = stored(conformed.groupBy("batch_id", *MIXED_COLUMNS).agg(
        F.count("*").alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}_null") for c in TRANSACTION_COLUMNS],
        *[F.count_if(F.array_contains("failed_columns", c)).alias(f"{c}_failed") for c in TRANSACTION_COLUMNS],
    ), "feed-drift")

    # One row per batch, so a window over all of them stays small.
    batches = groups.groupBy("batch_id").agg(F.sum("rows").alias("row_count"), *[
        F.sum(f"{c}_{kind}").alias(f"{c}_{kind}") for c in TRANSACTION_COLUMNS for kind in ("null", "failed")
    ]).withColumn("earlier_rows", F.sum("row_count").over(Window.orderBy("batch_id").rowsBetween(*_EARLIER)))

    values = groups.select("batch_id", "rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in MIXED_COLUMNS
    ]))).groupBy("batch_id", "column_name", "value").agg(F.sum("rows").alias("now"))
    before = F.sum("now").over(
        Window.partitionBy("column_name", "value").orderBy("batch_id").rowsBetween(*_EARLIER))
    # Both mixes add up to 1, so half of all differences is what the values that gained have gained.
    gain = F.col("now") / F.col("row_count") - F.coalesce("before", F.lit(0)) / F.col("earlier_rows")
    changes = values.withColumn("before", before).join(
        batches.where("earlier_rows is not null").select("batch_id", "row_count", "earlier_rows"), "batch_id",
    ).groupBy("batch_id", "column_name").agg(F.sum(F.greatest(gain, F.lit(0.0))).alias("mix_change"))

    shares = batches.select("batch_id", "row_count", F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"),
        ((F.col(f"{c}_null") - F.col(f"{c}_failed")) / F.col("row_count")).alias("missing_share"),
        (F.col(f"{c}_failed") / F.col("row_count")).alias("failed_share"),
    ) for c in TRANSACTION_COLUMNS])))
    return shares.join(changes, ["batch_id", "column_name"], "left").select(
        "batch_id", "column_name", "row_count", "missing_share", "failed_share", "mix_change")


def feed_drift(spark: SparkSession, root: str) -> DataFrame:
    """Compare each day's feed with all days before it, to notice when a source starts to send something else."""
    return batch_drift(conformed_feed(spark, root))
