"""A Merkle manifest of a dataset: one digest that vouches for all rows, and a proof for each of them.

The rows of a group are the leaves of a binary tree, and the roots of the groups' trees are the leaves of
a last one.  Trees are worked out by time-forward processing.  A priority queue ordered by node label (level,
then place) hands each node the digests of its children, and takes its own digest for its parent.  Going
back through the labels, the queue hands each node what its proof has from there to the root.

A queue holds a block of at most 4096 neighbouring nodes.  Between blocks Spark's shuffle is the queue: a
round of blocks gives one node each to the next round, so three rounds suffice for 68 billion rows, and no
task ever holds more than a block.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import stored

BLOCK_LEVELS = 12
PROOF = "array<struct<before: string, after: string>>"
NODE = "tree string, place long, size long, digest string"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each with its length in front so that no two rows read alike; NULL is a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _nodes(digests: list[str], levels: int) -> tuple[list, str]:
    """(level, place, digests of the children) of every node above ``digests``, by label; and the topmost digest."""
    queue = [(1, place // 2, place, digest) for place, digest in enumerate(digests)]
    nodes = []
    while queue[0][0] <= levels:
        label, children = queue[0][:2], []
        while queue and queue[0][:2] == label:
            children.append(heappop(queue)[3])
        nodes.append((*label, children))
        heappush(queue, (label[0] + 1, label[1] // 2, label[1], sha256("".join(children).encode()).hexdigest()))
    return nodes, queue[0][3]


def _steps(nodes: list, above: tuple | None) -> list[tuple]:
    """The proof of each leaf below ``nodes``, as linked steps (before, after, further steps)."""
    queue = [(-nodes[-1][0], 0, above)] if nodes else [(0, 0, above)]
    for level, place, children in reversed(nodes):
        further = heappop(queue)[2]
        for i in range(len(children)):
            heappush(queue, (1 - level, -(2 * place + i), ("".join(children[:i]), "".join(children[i + 1:]), further)))
    return [heappop(queue)[2] for _ in range(len(queue))][::-1]


def _block(table: pa.Table) -> tuple[pa.Table, list, str]:
    """The rows of a block by place, the nodes above them, and the block's own digest."""
    table = table.sort_by("place")
    levels = min(BLOCK_LEVELS, (table.column("size")[0].as_py() - 1).bit_length())
    return table, *_nodes(table.column("digest").to_pylist(), levels)


def _block_root(table: pa.Table) -> pa.Table:
    table, _, digest = _block(table.select(["tree", "place", "size", "digest"]))
    tree, place, size = (table.column(c)[0].as_py() for c in ("tree", "place", "size"))
    return pa.table({"tree": [tree], "place": [place >> BLOCK_LEVELS], "size": [-(-size >> BLOCK_LEVELS)],
                     "digest": [digest]})


def _block_proofs(table: pa.Table, above: pa.Table) -> pa.Table:
    """The rows of a block with their proofs, given that of the block's root."""
    table, nodes, _ = _block(table)
    further = None
    for step in reversed(above.column("proof")[0].as_py()):
        further = (step["before"], step["after"], further)
    before, after, offsets = [], [], [0]
    for step in _steps(nodes, further):
        while step:
            before.append(step[0])
            after.append(step[1])
            step = step[2]
        offsets.append(len(before))
    steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
    subroot = pa.array([above.column("subroot")[0].as_py()] * len(table), pa.string())
    return table.select(["row", "digest", "tree", "place"]).append_column("subroot", subroot).append_column(
        "proof", pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), steps))


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` (tree, ...) with their ``place`` in their tree, from 0 by ``order``, and the tree's ``size``.

    Sorted partitions number their own rows; what lies before them is one number for each tree in a partition.
    """
    numbered = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn(
        "at", F.monotonically_increasing_id()), "leaves").withColumn("part", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = numbered.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"))
    return numbered.join(runs, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop(
        "at", "part", "shift")


def _rounds(leaves: DataFrame) -> list[DataFrame]:
    """The nodes that enter each round of blocks, then the root of each tree."""
    block = F.shiftright("place", BLOCK_LEVELS)
    levels = ((leaves.agg(F.max("size")).first()[0] or 1) - 1).bit_length()
    rounds = [leaves]
    for _ in range(max(1, -(-levels // BLOCK_LEVELS))):
        rounds.append(stored(rounds[-1].groupBy("tree", block.alias("block")).applyInArrow(_block_root, NODE), "nodes"))
    return rounds


def _proved(rounds: list[DataFrame], roots: DataFrame) -> DataFrame:
    """(row, digest, tree, place, subroot, proof) for the leaves, from (tree, place, subroot, proof) of the roots."""
    block = F.shiftright("place", BLOCK_LEVELS)
    for nodes in reversed(rounds[:-1]):
        nodes = nodes if "row" in nodes.columns else nodes.withColumn("row", F.lit(None).cast("struct<none: int>"))
        row = nodes.schema["row"].dataType.simpleString()
        roots = nodes.groupBy("tree", block.alias("block")).cogroup(roots.groupBy("tree", "place")).applyInArrow(
            _block_proofs, f"row {row}, digest string, tree string, place long, subroot string, proof {PROOF}")
    return roots


def manifest(rows: DataFrame, group: str = "lang") -> DataFrame:
    """``rows`` (doc_id, leaf, ``group``, ...) with ``subroot``, ``root`` and ``proof``.

    ``leaf`` is a row's digest (see ``leaf_digest``).  Within a group, leaves stand by doc_id, NULL first, then by
    leaf; groups stand in byte order, NULL first and a group of its own.  Two neighbours are hashed together, and
    one left over alone, until one digest is left: ``subroot`` for a group, ``root`` for the groups' subroots.
    ``proof`` has a step for each level, with the digests that stand before and after the row's own.

    Rows are neither lost nor merged, and other columns stay; former columns subroot, root and proof are replaced.
    An empty table gives no rows.
    """
    kept = rows.drop("subroot", "root", "proof")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = _placed(kept.select(tree.alias("tree"), F.struct(*kept.columns).alias("row"), F.col("leaf").alias("digest"),
                                 F.col("doc_id").alias("id")), ["id", "digest"]).drop("id")
    trees = _rounds(leaves)
    tops = _rounds(_placed(trees[-1].select(F.lit("").alias("tree"), F.struct("tree").alias("row"), "digest"), ["row"]))
    root = tops[-1].select("digest").first()
    start = tops[-1].select("tree", "place", F.lit(None).cast("string").alias("subroot"), F.array().cast(PROOF).alias("proof"))
    subroots = _proved(tops, start).select(
        F.col("row.tree").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "proof")
    return _proved(trees, subroots).select("row.*", "subroot", F.lit(root and root[0]).alias("root"), "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof; another one than the manifest's if the row has changed."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def checked(proved: DataFrame, found: str) -> DataFrame:
    """A manifest with what the digests in column ``found``, of the rows as they are now, lead to.

    ``folded_root`` is the root by the row's proof, ``verified`` whether it is the manifest's, and ``proof_sha256``
    a digest of the proof's own digests in order.
    """
    digests = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return proved.withColumns({"proof_sha256": F.sha2(digests, 256), "folded_root": folded(F.col(found), F.col("proof"))}
                              ).withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root")))
