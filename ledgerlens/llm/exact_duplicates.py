"""Exact duplicates of incoming documents, against an immutable snapshot and among themselves.

Texts are equal when they are identical after each run of ASCII white space
becomes one space.  Texts are digested once; then only digests move:

* the snapshot's distinct digests are cut into buckets, and each bucket gets a
  static binary-fuse filter, built once for all later batches;
* incoming digests meet the filter of their bucket.  Most new texts end there;
* those that may be known join the exact digests, and the texts behind each
  match are compared byte for byte;
* duplicates within the batch are grouped apart.

Copies collapse to one row per digest before any of this, so a group of any
size is one row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .fuse_filter import FuseFilter, build, maybe_in
from ..sources.tables import stored

KEYS_PER_FILTER = 50_000


def normalised(text: Column) -> Column:
    """The text with one space for each run of ASCII white space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " ")


def digests(docs: DataFrame) -> DataFrame:
    """(doc_id, text_sha256, copies): the digest of each document; fully repeated rows are counted."""
    return docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256")).groupBy(
        "doc_id", "text_sha256").agg(F.count("*").alias("copies"))


def text_groups(digested: DataFrame) -> DataFrame:
    """(text_sha256, first_id, members) for each distinct text."""
    return digested.groupBy("text_sha256").agg(F.min("doc_id").alias("first_id"), F.sum("copies").alias("members"))


def _in_buckets(groups: DataFrame, buckets: int) -> DataFrame:
    return groups.select("text_sha256", F.xxhash64("text_sha256").alias("key")).withColumn(
        "bucket", F.pmod("key", F.lit(buckets)))


def _keys(table: pa.Table) -> np.ndarray:
    return table.column("key").to_numpy().view(np.uint64)


def snapshot_filters(groups: DataFrame, buckets: int) -> DataFrame:
    """(bucket, seed, segment, prints): one filter for each bucket of the snapshot's digests."""
    def built(table: pa.Table) -> pa.Table:
        own = build(np.unique(_keys(table)))
        return pa.table({"bucket": table.column("bucket").slice(0, 1), "seed": [own.seed], "segment": [own.segment],
                         "prints": [own.prints.tobytes()]})

    return _in_buckets(groups, buckets).select("bucket", "key").groupBy("bucket").applyInArrow(
        built, "bucket long, seed long, segment long, prints binary")


def maybe_known(groups: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The digests (text_sha256) that pass the snapshot's filters."""
    def screened(incoming: pa.Table, own: pa.Table) -> pa.Table:
        found = incoming.select(["text_sha256"])
        if not own.num_rows:
            return found.slice(0, 0)
        row = own.to_pylist()[0]
        known = FuseFilter(row["seed"], row["segment"], np.frombuffer(row["prints"], np.uint8))
        return found.filter(pa.array(maybe_in(_keys(incoming), known)))

    return _in_buckets(groups, buckets).groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(
        screened, "text_sha256 string")


def exact_duplicates(incoming: DataFrame, snapshot: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of both tables (doc_id, text).

    ``keep_id`` is the smallest doc_id of all documents with an equal text.
    Rows that repeat a doc_id and its text are all returned, one of them kept.
    A row without doc_id counts in its group and is kept only if no row of the
    group has one.  NULL equals the empty text.
    """
    known, new = (stored(digests(x), "digests") for x in (snapshot, incoming))
    known_groups, new_groups = (stored(text_groups(x), "groups") for x in (known, new))
    buckets = 1 + max(known_groups.count(), new_groups.count()) // KEYS_PER_FILTER
    filters = stored(snapshot_filters(known_groups, buckets), "filters")
    matches = stored(maybe_known(new_groups, filters, buckets).join(
        known_groups.select("text_sha256", F.col("first_id").alias("known_id")), "text_sha256").join(
        new_groups.select("text_sha256", F.col("first_id").alias("new_id")), "text_sha256"), "matches")
    equal = matches.join(_different_bytes(matches, incoming, snapshot), "text_sha256", "left_anti").select(
        "text_sha256", F.lit(True).alias("both"))
    parts = known_groups.withColumn("side", F.lit("known")).union(new_groups.withColumn("side", F.lit("new")))
    merged = parts.join(equal, "text_sha256", "left").withColumn(
        "side", F.when(F.col("both"), F.lit("both")).otherwise(F.col("side")))
    groups = stored(merged.groupBy("text_sha256", "side").agg(
        F.min("first_id").alias("keep_id"), F.sum("members").alias("group_size")), "groups")
    rows = known.withColumn("origin", F.lit("known")).union(new.withColumn("origin", F.lit("new")))
    return rows.join(groups, (rows["text_sha256"] == groups["text_sha256"]) & F.col("side").isin("both", F.col(
        "origin"))).select(
        "doc_id", "keep_id", "group_size", rows["text_sha256"],
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias(
            "kept"), "text_sha256")


def _different_bytes(matches: DataFrame, incoming: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The digests whose first texts on the two sides differ, although the digests agree."""
    def texts(docs: DataFrame, own: str) -> DataFrame:
        wanted = matches.select(F.col(own).alias("doc_id"), "text_sha256")
        found = docs.select("doc_id", "text").join(wanted, "doc_id").select(
            "text_sha256", normalised(F.col("text")).alias("text"))
        return found.where(F.sha2("text", 256) == F.col("text_sha256"))  # a doc_id may have other texts too

    return texts(incoming, "new_id").union(texts(snapshot, "known_id")).groupBy("text_sha256").agg(
        F.min("text").alias("low"), F.max("text").alias("high")).where("low <> high").select("text_sha256")
