"""Compare two tables with the same columns, row by row, reading in full only where they differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGES = 65_536
MOST_ROWS = 1_000_000


def differing_rows(source: DataFrame, target: DataFrame, ranges: int = RANGES, most_rows: int = MOST_ROWS) -> DataFrame:
    """Distinct rows whose number of copies differs, with ``source_count`` and ``target_count``.

    Rows are equal if all columns are, NULLs included; their order doesn't matter.  Both tables are cut into ranges
    of row hashes.  Each range is first reduced to its row count and two sums of hashes, which no order changes and
    which are added up before anything is shuffled; only rows of ranges that differ there are grouped and counted.

    They are dealt out before they are grouped, as a task that groups what it reads would hold nearly all of it.
    A range of more than ``most_rows`` rows has a row with very many copies: these are counted in several parts.
    """
    columns = source.columns
    target = target.select(*columns)
    hashes = [F.xxhash64(*columns), F.xxhash64(F.lit(1), *columns)]
    place = F.pmod(hashes[0], F.lit(ranges)).alias("__range")

    def sums(df: DataFrame, sign: int) -> DataFrame:
        return df.select(place, *[(h.cast("decimal(20,0)") * sign).alias(f"__h{i}") for i, h in enumerate(hashes)], F.lit(sign).alias("__n"))

    changed = sums(source, 1).union(sums(target, -1)).groupBy("__range").agg(
        *[F.sum(c).alias(c) for c in ("__h0", "__h1", "__n")], F.ceil(F.count("*") / most_rows).alias("__parts")).where(
        "__h0 <> 0 or __h1 <> 0 or __n <> 0").select("__range", "__parts")
    both = source.withColumn("__source", F.lit(True)).union(target.withColumn("__source", F.lit(False)))
    rows = both.withColumn("__range", place).join(F.broadcast(changed), "__range")  # no more than ``ranges`` rows
    part = F.when(F.col("__parts") > 1, F.spark_partition_id() % F.col("__parts"))
    counted = rows.select(*columns, "__source", part.alias("__part")).repartition(*columns, "__part").groupBy(*columns, "__part").agg(
        F.count_if("__source").alias("source_count"), F.count_if(~F.col("__source")).alias("target_count"))
    return counted.where("__part is not null or source_count <> target_count").groupBy(*columns).agg(
        *[F.sum(c).alias(c) for c in ("source_count", "target_count")]).where("source_count <> target_count")
