"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Each document gets a 64-bit fingerprint in one pass.  Equal fingerprints become one, and the distinct ones go
into a hierarchical index in Gray order, where neighbours share long bit patterns:

1. Two fingerprints that differ in at most 3 bits agree in one of four quarters.  So each is filed four times,
   turned to have another quarter in front, and only those with the same front have to be compared.
2. The filed fingerprints are sorted by their rank in Gray code and cut into pages of bounded size.  A front that
   goes over several pages, as that of a very large group of near copies does, has an upper node for each, with the
   bits that all fingerprints below it share.  Nodes whose shared bits already differ too much are never opened.
3. Within a page the same is done with ever smaller groups of neighbours, down to single fingerprints.

A page gives one link for each fingerprint that it joins to another, not one for each pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..sources.tables import stored
from .components import components

SHINGLE_WORDS = 3
SEED = 42
MOST_BITS = 3
QUARTERS = MOST_BITS + 1  # of 16 bits each: one more than bits may differ
PAGE = 8192
FAN = 8  # nodes below each node of a page
OPENED = 1 << 14  # pairs of nodes to open at once; each gives FAN * FAN
_HASHED = 1 << 16  # shingles to hash at once


def fingerprint(text: bytes | None) -> int:
    """64 bits, each set if more than half of the shingles have it; 0 for a text without words."""
    found = (text or b"").lower().split()
    if not found:
        return 0
    plain, size = b" ".join(found), min(SHINGLE_WORDS, len(found))
    spaces = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)
    start, end = [0, *(spaces + 1).tolist()], [*spaces.tolist(), len(plain)][size - 1:]
    votes = np.zeros(64, np.int64)
    for i in range(0, len(end), _HASHED):
        hashes = [xxh64_intdigest(plain[a:b], SEED) for a, b in zip(start[i: i + _HASHED], end[i: i + _HASHED])]
        votes += np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(end), bitorder="little").view("<u8")[0])


def _fingerprints(batches):
    for batch in batches:
        prints = np.array([fingerprint(t.as_py()) for t in batch.column("text")], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "print"])


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` after linking a to b: the smallest member of each component."""
    while True:
        one, other = label[a], label[b]
        open_ = one != other
        if not open_.any():
            return label
        a, b, one, other = (x[open_] for x in (a, b, one, other))
        np.minimum.at(label, np.maximum(one, other), np.minimum(one, other))
        while (label[label] != label).any():
            label = label[label]


def grouped(prints: np.ndarray) -> np.ndarray:
    """For each fingerprint, in Gray order, the first one that links lead to; linked are those with an equal front."""
    levels = [(prints, prints)]  # of the fingerprints below a node: bits set in all, bits set in any
    while len(levels[-1][0]) > 1:
        starts = np.arange(0, len(levels[-1][0]), FAN)
        levels.append((np.bitwise_and.reduceat(levels[-1][0], starts), np.bitwise_or.reduceat(levels[-1][1], starts)))
    label, fan = np.arange(len(prints)), np.arange(FAN)
    todo = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, a, b = todo.pop()
        every, some = levels[level]
        apart = (every[a] & ~some[b]) | (every[b] & ~some[a])
        near = (np.bitwise_count(apart) <= MOST_BITS) & (apart >> np.uint64(64 - 64 // QUARTERS) == 0)
        a, b = a[near], b[near]
        if not level:
            label = _joined(label, a, b)
            continue
        for i in range(0, len(a), OPENED):
            left = np.repeat((a[i: i + OPENED, None] * FAN + fan), FAN, axis=1).ravel()
            right = np.tile(b[i: i + OPENED, None] * FAN + fan, FAN).ravel()
            own = (left <= right) & (right < len(levels[level - 1][0]))
            todo.append((level - 1, left[own], right[own]))
    return label


def _page_links(page: pa.Table) -> pa.Table:
    """One link for each fingerprint of a page that is not the first of its component."""
    page = page.sort_by("rank")
    label = grouped(page.column("turned").to_numpy().view(np.uint64))
    other, node = np.flatnonzero(label != np.arange(len(label))), page.column("node")
    return pa.table({"a": node.take(pa.array(other)), "b": node.take(pa.array(label[other]))})


def links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join the nodes of ``prints`` (print, node) as those of up to 3 differing bits do."""
    width = 64 // QUARTERS
    filed = prints.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(QUARTERS - 1)))).withColumn(
        "turned", F.expr(f"(print << (turn * {width})) | (print >>> ((64 - turn * {width}) % 64))")).withColumn(
        "rank", F.expr("aggregate(array(1, 2, 4, 8, 16, 32), turned, (r, step) -> r ^ shiftrightunsigned(r, step))"))
    filed = stored(filed.repartitionByRange("turn", "rank").sortWithinPartitions("turn", "rank").select(
        "turn", "rank", "turned", "node", F.expr(f"monotonically_increasing_id() div {PAGE}").alias("page")), "filed")
    front = F.shiftrightunsigned("turned", 64 - width).alias("front")
    upper = stored(filed.groupBy("turn", front, "page").agg(
        F.expr("bit_and(turned)").alias("every"), F.expr("bit_or(turned)").alias("some")), "upper")
    a, b = (upper.select("turn", "front", *(F.col(c).alias(f"{c}_{x}") for c in ("page", "every", "some"))) for x in "ab")
    across = a.join(b, ["turn", "front"]).where(f"""page_a < page_b and
        bit_count((every_a & ~some_b) | (every_b & ~some_a)) <= {MOST_BITS}""").select(
        "turn", "front", F.explode(F.array("page_a", "page_b")).alias("page"), "page_a", "page_b")
    both = filed.withColumn("front", front).join(across, ["turn", "front", "page"])
    units = filed.select("turn", F.lit(-1).cast("long").alias("front"), F.col("page").alias("page_a"),
                         F.col("page").alias("page_b"), "rank", "turned", "node").unionByName(both.drop("page"))
    node = prints.schema["node"].dataType.simpleString()
    return units.groupBy("turn", "front", "page_a", "page_b").applyInArrow(_page_links, f"a {node}, b {node}")


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``fingerprint`` is written as 16 hexadecimal digits; ``component_id`` is the smallest doc_id that links lead to,
    the row's own included.  Texts without words, NULL ones too, have the fingerprint zero and are linked like any
    other.  Repeated rows each appear.  A fingerprint that only rows without a doc_id have takes no part in links.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    prints = stored(docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        _fingerprints, f"doc_id {id_type}, print long"), "fingerprints")
    distinct = stored(prints.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("node")), "distinct")
    found = distinct.join(components(links(distinct)), "node", "left").select(
        "print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(stored(found, "components"), "print", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
