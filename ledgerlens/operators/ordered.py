"""Look back along the rows of a key without sending all of them to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ..sources.tables import stored
from .skew import fitting_keys


def latest_before(df: DataFrame, key: str, order: list[str], seen: Column, carry: list[str], out: str) -> DataFrame:
    """Add ``out``: a struct of ``carry`` from the latest earlier row of the same key where ``seen`` holds, else NULL.

    A key whose rows fit in one task is looked through there.  Rows of larger keys are ordered over all tasks, so a
    key with a third of the rows fills many ordered chunks.  ``key`` and ``order`` must not be NULL, and ``order``
    must tell the rows of a key apart.
    """
    found = F.when(seen, F.struct(*carry))
    rows = stored(df, "look_back")
    fits, any_large, tasks = fitting_keys(rows, key)
    small = rows.where(fits).repartition(tasks, key).withColumn(
        out, F.last(found, ignorenulls=True).over(_earlier(key, by=order)))
    return small.unionByName(_over_chunks(rows.where(~fits), key, order, seen, found, out, tasks)) if any_large else small


def _earlier(*keys: str, by: list[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)


def _over_chunks(df: DataFrame, key: str, order: list[str], seen: Column, found: Column, out: str, tasks: int) -> DataFrame:
    """Each chunk looks back within itself; what earlier chunks of the key saw last comes from one row per key and chunk."""
    rows = stored(df.repartitionByRange(tasks, key, *order).sortWithinPartitions(key, *order).withColumn(
        "__at", F.monotonically_increasing_id()), "ordered").withColumn("__chunk", F.shiftright("__at", 33))
    last = rows.groupBy(key, "__chunk").agg(F.max_by(found, F.when(seen, F.col("__at"))).alias("__last")).select(
        key, "__chunk", F.last("__last", ignorenulls=True).over(_earlier(key, by=["__chunk"])).alias("__before")).where(
        "__before is not null")
    own = F.last(found, ignorenulls=True).over(_earlier(key, "__chunk", by=["__at"]))
    return rows.withColumn("__own", own).join(last, [key, "__chunk"], "left").select(
        *df.columns, F.coalesce("__own", "__before").alias(out))
