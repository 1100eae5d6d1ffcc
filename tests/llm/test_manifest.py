"""The dataset manifest against a tree built node by node, over more rows than one block holds."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from ledgerlens.llm.manifest import checked, leaf_digest, manifest

SCHEMA = "doc_id long, text string, lang string, tree string, place long, proof string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def root_of(digests: list[str]) -> str:
    while len(digests) > 1:
        digests = [digest(*digests[i: i + 2]) for i in range(0, len(digests), 2)]
    return digests[0]


def written(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def rows_with_leaf(spark, rows):
    table = spark.createDataFrame([(*r, "x", 7, "y") for r in rows], SCHEMA)
    return table.withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("text")))


def test_roots_and_proofs(spark):
    rows = [(i, f"text {i}", "en") for i in range(9001)]
    rows += [(-1, None, None), (-2, "", None), (-3, "größe", "de"), (-4, "a", ""), (-4, "a", ""), (-4, "b", ""), (None, "c", "")]
    groups: dict = {}
    for doc_id, text, lang in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, digest(written(doc_id), written(text))))
    subroots = {lang: root_of([leaf for *_, leaf in sorted(own)]) for lang, own in groups.items()}
    root = root_of([subroots[lang] for lang in (None, "", "de", "en")])

    changed = F.when(F.col("doc_id") % 1000 == 5, "made up").otherwise(F.col("leaf"))
    found = checked(manifest(rows_with_leaf(spark, rows).withColumn("now", changed)), "now").collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.leaf, r.subroot, r.root) == (digest(written(r.doc_id), written(r.text)), subroots[r.lang], root)
        assert r.verified == (r.doc_id is None or r.doc_id < 0 or r.doc_id % 1000 != 5)
        assert r.proof_sha256 == digest(*[step.before + step.after for step in r.proof])
        assert (r.tree, r.place) == ("x", 7)


def test_one_row_is_its_own_root(spark):
    only = checked(manifest(rows_with_leaf(spark, [(1, "a", "en")])), "leaf").first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.proof == []


def test_no_rows(spark):
    assert manifest(rows_with_leaf(spark, [])).count() == 0
