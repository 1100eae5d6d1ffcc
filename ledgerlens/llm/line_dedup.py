"""Boilerplate lines: those that many sites share, such as menus, notices and licence texts.

A line's spread is the number of distinct sites it appears on; all pages of a
host are one site.  One
HyperLogLog sketch per line estimates it; sketches merge while rows are
aggregated, so a line found everywhere costs no more than another.  Lines
whose estimate is near the threshold are counted exactly.  Every boilerplate
line stays in the document with the smallest doc_id that holds it and goes
from all others, so no content is lost altogether.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import stored

LEAST_SITES = 5
SKETCH_SIZE = 12  # log2 of its registers: a standard error of 1.6 %


def _line_key(line: Column) -> Column:
    """A hash of the line without white space at its ends; NULL for a blank line."""
    bare = F.btrim(line, F.lit(" \t\x0b\f\r"))
    return F.when(bare != "", F.xxhash64(bare))


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, site, line): one row per line; the site is the source up to a slash, NULL one of its own."""
    site = F.concat(F.lit("site "), F.coalesce(F.substring_index("source", "/", 1), F.lit("")))
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), site.alias("site"),
                       F.explode(F.split("text", "\n")).alias("line")).withColumn(
        "line", _line_key(F.col("line"))).where("line is not null")


def boilerplate(lines: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """(line, first_id) for lines on ``least_sites`` sites or more; first_id is the smallest doc_id with the line."""
    margin = 1 + least_sites // 10  # six standard errors
    spread = stored(lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_SIZE)).alias("sites"),
        F.min("doc_id").alias("first_id")).where(F.col("sites") >= least_sites - margin), "spread")
    clear = spread.where(F.col("sites") > least_sites + margin)
    near = spread.where(F.col("sites") <= least_sites + margin)
    exact = lines.join(near.select("line"), "line", "left_semi").select("line", "site").distinct().groupBy("line").count()
    return clear.select("line", "first_id").union(near.join(
        exact.where(F.col("count") >= least_sites), "line").select("line", "first_id"))


def without_boilerplate(docs: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """``docs`` (doc_id, text, source) with boilerplate lines cut from ``text`` and their number in ``lines_cut``.

    All rows and other columns stay; a text may end up empty, and NULL stays
    NULL.  Documents without a doc_id never count as the first with a line.
    """
    own = stored(_lines(docs), "lines")
    found = own.join(boilerplate(own, least_sites), "line").where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
    cuts = found.groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("cut"))
    row, cut, lines = F.col("row"), F.col("cut"), F.split("row.text", "\n")
    left = F.filter(lines, lambda x: ~F.coalesce(F.array_contains(cut, _line_key(x)), F.lit(False)))
    # The row travels as one value, so its columns can have any name.
    joined = docs.select(F.struct(*docs.columns).alias("row")).join(
        cuts, row["doc_id"].eqNullSafe(F.col("doc_id")) & (F.xxhash64(row["text"]) == F.col("text_key")), "left").select(
        row, F.when(cut.isNotNull(), left).alias("left"))
    text = F.coalesce(F.array_join("left", "\n"), row["text"])
    return joined.select(*[(text if c == "text" else row[c]).alias(c) for c in docs.columns if c != "lines_cut"],
                         F.coalesce(F.size(lines) - F.size("left"), F.lit(0)).alias("lines_cut"))
