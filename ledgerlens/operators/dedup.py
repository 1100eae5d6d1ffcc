"""Keep one row per key, and bring counted copies back.

The kept row is the smallest by an ordering of the other columns (NULLs
first).  It is computed as ``min(struct(order..., rest...))`` per key: an
aggregate with a map-side partial step, so a key repeated a billion times is
reduced inside each task before the shuffle, unlike a ``row_number`` window
that would pull every copy of a hot key into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import TASK_ROWS, task_count


def keep_first(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """One row per distinct key (NULL keys form one group), smallest by ``order`` then the rest.

    Struct comparison is field by field with NULL below any value, i.e.
    ascending with NULLs first.  Columns keep their original order.
    """
    order = order if order is not None else [c for c in df.columns if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("__best")
    kept = df.groupBy(*keys).agg(best)
    return kept.select(*[F.col(k) for k in keys], *[F.col(f"__best.{c}").alias(c) for c in order + rest]) \
        .select(*df.columns)


def keep_first_dealt(df: DataFrame, key: str, source: DataFrame) -> DataFrame:
    """``keep_first`` by one key for large tables: rows are dealt out by key before they are sorted.

    So a task sorts at most about ``TASK_ROWS`` rows instead of a whole file split.  Keys are first counted by their hash in
    ``source``, which has at least the keys of ``df`` and is cheap to read.  Keys with a frequent hash are reduced in
    each file split before they travel, so a key repeated a billion times does not meet in one task.
    """
    count = source.count()
    tasks = task_count(df.sparkSession, count)
    hashed = F.pmod(F.xxhash64(key), F.lit(16 * tasks))
    often = [r[0] for r in source.groupBy(hashed.alias("hash")).count().where(
        F.col("count") > max(TASK_ROWS / 4, count / 10_000)).collect()]
    if not often:
        return keep_first(df.repartition(tasks, key), [key])
    return keep_first(df.where(~hashed.isin(often)).repartition(tasks, key), [key]).unionByName(
        keep_first(df.where(hashed.isin(often)), [key]))


def repeated(df: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column ``times`` says (1 or more), without that column.

    Copies are made in two steps, so a row repeated a billion times needs arrays of some ten thousand values only.
    """
    blocks = df.withColumn("__block", F.explode(F.expr(f"sequence(0L, ({times} - 1) div 65536)")))
    return blocks.withColumn("__copy_no", F.explode(
        F.expr(f"sequence(1L, least(65536L, {times} - 65536 * __block))"))).drop(times, "__block", "__copy_no")
