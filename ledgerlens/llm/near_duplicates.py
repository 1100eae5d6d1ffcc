"""Near-duplicate documents by MinHash.

Documents are sets of five-word shingles; two are linked when their sets
overlap by at least 75 % (Jaccard).  The steps:

1. One pass over the texts gives each document its set size, a digest of the
   set, and a signature by one-permutation hashing: the hash range is cut into
   bins, each keeps its smallest shingle, and empty bins borrow from a bin that
   a fixed random order of their own finds first ("optimal densification").
2. Documents with equal sets are one class; only its representative goes on,
   so a group of copies of any size costs one row.
3. The bins form bands; representatives that agree in a whole band share a
   bucket.  Each bucket links its members to its smallest one: a star, whose
   edges grow with the members, not with their pairs.
4. Each edge is confirmed or refuted on the full sets, and the confirmed ones
   give first components.
5. Stars can miss a link between two members that are both unlike the centre.
   For buckets that still hold several components, an exact search completes
   the work: two sets that overlap by 75 % share one of their rarest shingles,
   so joining on those, with bounds on size and position, finds every
   remaining pair that can be linked across components, and few others.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import components
from ..sources.tables import stored
from .words import mix, powers, slices, windows, words

SHINGLE_WORDS = 5
PERCENT = 75
BANDS = 40
ROWS = 4  # bins of a band; a pair at 75 % misses all 40 bands once in 4 million


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Of each text the sorted distinct shingle hashes; a shorter text is one shingle, one without words none."""
    found = words(texts, lower=True)
    cuts = np.searchsorted(found.text, np.arange(len(texts) + 1))
    return [np.unique(windows(found.hash[a:b], min(SHINGLE_WORDS, b - a))) if b > a else found.hash[:0]
            for a, b in zip(cuts[:-1], cuts[1:])]


@lru_cache(maxsize=256)
def _search_order(bins: int, part: int) -> np.ndarray:
    """The bins that each empty bin tries, 64 at a time."""
    return np.random.default_rng(part).integers(0, bins, (bins, 64))


def signature(shingles: np.ndarray, bins: int = BANDS * ROWS) -> np.ndarray:
    """One-permutation MinHash of a non-empty sorted set, densified so that no bin is empty."""
    bin_of = ((shingles >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], bin_of[1:] != bin_of[:-1])))
    out, full = np.zeros(bins, np.uint64), np.zeros(bins, bool)
    out[bin_of[first]], full[bin_of[first]] = shingles[first], True
    empty, part = np.flatnonzero(~full), 0
    while len(empty):
        tried = _search_order(bins, part)[empty]
        hit = full[tried]
        found = hit.any(axis=1)
        out[empty[found]] = out[tried[found, hit[found].argmax(axis=1)]]
        empty, part = empty[~found], part + 1
    return out


def _sketches(batches):
    """Per document the size of its set, the set's digest (two numbers) and its band hashes."""
    weight = powers(ROWS + 1)[1:]
    for batch in batches:
        for start, stop in slices(batch.column("text")):
            part = batch.slice(start, stop - start)
            sets = shingle_sets(part.column("text"))
            size = np.array([len(s) for s in sets], np.int64)
            some = [s for s in sets if len(s)]
            bands = np.empty((0, BANDS), np.uint64)
            if some:
                bands = mix((np.array([signature(s) for s in some]).reshape(-1, BANDS, ROWS) * weight).sum(
                    axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            digests = [np.array([f(s).sum(dtype=np.uint64) for s in some], np.uint64)
                       for f in (lambda s: mix(s + weight[0]), lambda s: mix(s ^ weight[1]))]
            offsets = np.concatenate(([0], np.cumsum(np.where(size > 0, BANDS, 0))))
            empty = size == 0
            wide = [np.zeros(len(size), np.int64) for _ in digests]
            for w, d in zip(wide, digests):
                w[~empty] = d.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(size), *(pa.array(w, mask=empty) for w in wide),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(bands.reshape(-1).view(np.int64)))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _confirmed(batches):
    """The pairs whose full sets overlap enough."""
    for batch in batches:
        left, right = (shingle_sets(batch.column(c)) for c in ("text_a", "text_b"))
        common = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(left, right)], np.int64)
        union = np.array([len(a) + len(b) for a, b in zip(left, right)], np.int64) - common
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(
            pa.array((100 * common >= PERCENT * union) & (common > 0)))


def _all_shingles(batches):
    """One row for each shingle of each document."""
    for batch in batches:
        for start, stop in slices(batch.column("text"), 1 << 20):
            part = batch.slice(start, stop - start)
            sets = shingle_sets(part.column("text"))
            of = pa.array(np.repeat(np.arange(len(sets)), [len(s) for s in sets]))
            yield pa.RecordBatch.from_arrays(
                [part.column("node").take(of), part.column("component").take(of),
                 pa.array(np.repeat([len(s) for s in sets], [len(s) for s in sets]), pa.int64()),
                 pa.array(np.concatenate(sets).view(np.int64))], ["node", "component", "size", "shingle"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links lead to, the document's
    own included; ``kept`` marks the one document that stays.  NULL and empty
    texts, and texts of white space, have no shingles and no links.  Repeated
    rows each appear; rows without a doc_id join their class but never name it.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sketches = stored(docs.select("doc_id", "text").mapInArrow(
        _sketches, f"doc_id {id_type}, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches")
    classes = stored(sketches.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("node"), F.any_value("bands").alias("bands")), "classes")
    members = stored(_shared_buckets(classes), "buckets")
    texts = stored(docs.select(F.col("doc_id").alias("node"), "text").join(
        members.select("node").distinct(), "node", "left_semi"), "texts")

    stars = members.where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    first = stored(components(_confirm(stars, texts, id_type)), "components")
    rest = stored(components(_missed_links(members, texts, first, id_type)), "components")
    named = classes.join(first, "node", "left").withColumn("component", F.coalesce("component", "node")).join(
        rest.toDF("component", "merged"), "component", "left").select(
        "set_a", "set_b", F.coalesce("merged", "component").alias("component"))
    return sketches.join(stored(named, "classes"), ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce("component", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"))


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """(bucket, hub, node) for buckets of two members or more; the hub is the smallest."""
    buckets = classes.where("node is not null").select("node", F.explode("bands").alias("bucket"))
    hubs = buckets.groupBy("bucket").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
    return buckets.join(hubs.where("hub <> last").drop("last"), "bucket")


def _confirm(pairs: DataFrame, texts: DataFrame, id_type: str) -> DataFrame:
    """The pairs (a, b) that are links on their whole texts."""
    return pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a").select(
        "a", "b", "text_a", "text_b").mapInArrow(_confirmed, f"a {id_type}, b {id_type}")


def _missed_links(members: DataFrame, texts: DataFrame, found: DataFrame, id_type: str) -> DataFrame:
    """Links (a, b) between components, for documents of buckets that hold several components.

    With shingles in one common order, rarest first, sets of sizes m and n that
    are linked share a shingle among the first ``size - ceil(0.75 * size) + 1``
    of each, and what follows it must still suffice for the overlap.
    """
    placed = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_buckets = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    unsettled = placed.join(open_buckets.where("low <> high").select("bucket"), "bucket", "left_semi").select(
        "node", "component").distinct()
    rows = stored(texts.join(unsettled, "node").mapInArrow(
        _all_shingles, f"node {id_type}, component {id_type}, size long, shingle long"), "shingles")
    common = rows.groupBy("shingle").agg(F.count("*").alias("spread")).where("spread > 1")
    own = Window.partitionBy("node")
    ranked = rows.join(common, "shingle").withColumn(
        "place", F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("spread", "shingle")))
    leading = stored(ranked.where(f"place <= size - ceil({PERCENT} * size / 100) + 1").drop("spread"), "leading")
    a, b = (leading.select(*(F.col(c).alias(f"{c}_{x}") for c in leading.columns)) for x in "ab")
    pairs = a.join(b, (F.col("shingle_a") == F.col("shingle_b")) & F.expr(
        f"""node_a < node_b and component_a <> component_b
            and 100 * least(size_a, size_b) >= {PERCENT} * greatest(size_a, size_b)
            and {100 + PERCENT} * (1 + least(size_a - place_a, size_b - place_b)) >= {PERCENT} * (size_a + size_b)"""))
    links = _confirm(pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct(), texts, id_type)
    of = unsettled.select("node", "component")
    return links.join(of.toDF("a", "from"), "a").join(of.toDF("b", "to"), "b").select(
        F.col("from").alias("a"), F.col("to").alias("b"))
