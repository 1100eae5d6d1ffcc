"""Joins that stay balanced when one key holds a large share of the rows.

Adaptive execution splits a skewed sort-merge join only when both inputs
arrive through a fresh shuffle.  A dimension that comes out of a per-key
aggregate (deduplicated accounts, distinct key sets) is already partitioned
by the key, so the hot key of the fact side would stay in one task.  Here the
split is explicit:

* ``hot_keys`` finds the keys holding more than ``share`` of all rows, and how
  many parts of that size each fills; there are at most ``1 / share`` keys and
  about as many parts, whatever the size of the table or of the cluster;
* ``salted_join`` spreads the rows of a hot key over its parts with a
  deterministic hash of the row, and repeats the matching dimension row once
  per part.  Rows without a key match nothing and are spread freely; all other
  keys join as before.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shuffle_partitions, task_count


def hot_share(spark) -> float:
    """Default threshold: a key is hot once it outgrows an average shuffle partition, within 0.01% and 1%."""
    return max(0.0001, min(0.01, 1.0 / shuffle_partitions(spark)))


def hot_keys(df: DataFrame, key: str, share: float = 0.01) -> dict:
    """Non-NULL keys holding more than ``share`` of the rows (at most ``1 / share``), each with its number of parts.

    Two small jobs: a row count and a per-key count filtered to the hot ones.
    """
    most = share * df.count()
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return {r[0]: math.ceil(r[1] / most) for r in counts.where(F.col("__n") > most).collect()} if most else {}


def _parts(key: Column, hot: dict) -> Column:
    """How many parts the rows of a key are spread over: a power of two, 1 for keys that are not hot."""
    sizes: dict[int, list] = {}
    for value, parts in hot.items():
        sizes.setdefault(1 << (parts - 1).bit_length(), []).append(value)
    out = F.lit(1)
    for parts, values in sizes.items():
        out = F.when(key.isin(values), parts).otherwise(out)
    return out


def fitting_keys(df: DataFrame, key: str) -> tuple[Column, bool, int]:
    """For work on all rows of a key at once: which rows have a key that fits in one task, whether any have not, and the tasks.

    Rows without a key do not count as fitting.  At most 10,000 keys are too large.
    """
    count, known = df.agg(F.count(F.lit(1)), F.count(key)).first()
    tasks = task_count(df.sparkSession, count)
    large = hot_keys(df, key, max(0.0001, min(hot_share(df.sparkSession), 1 / tasks)))
    return F.col(key).isNotNull() & ~F.col(key).isin(list(large)), bool(large) or known < count, tasks


def salted_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, how: str = "left",
                hot: dict | None = None, tasks: int | None = None) -> DataFrame:
    """``big`` joined to ``small`` on ``big_key == small_key``, with the keys of ``hot`` split (see ``hot_keys``).

    ``how`` must keep every ``big`` row or drop non-matching ones (inner,
    left, left_semi, left_anti); ``small`` must not hold column ``__salt``.
    With ``tasks``, the rows are dealt over that many.
    """
    hot = hot or {}
    if not hot and how in ("inner", "left_semi"):
        big = big.repartition(tasks, big_key) if tasks else big
        return big.join(small, big[big_key] == small[small_key], how)
    row = F.xxhash64(*[F.col(c) for c in big.columns])
    b = big.withColumn("__salt", F.when(F.col(big_key).isNull(), F.pmod(row, F.lit(1 << 20)))  # these match nothing
                       .otherwise(F.pmod(row, _parts(F.col(big_key), hot))).cast("int"))
    b = b.repartition(tasks, big_key, "__salt") if tasks else b
    s = small.withColumn("__salt_s", F.explode(F.sequence(F.lit(0), _parts(F.col(small_key), hot) - 1)))
    joined = b.join(s, (b[big_key] == s[small_key]) & (b["__salt"] == s["__salt_s"]), how)
    return joined.drop("__salt", "__salt_s")
