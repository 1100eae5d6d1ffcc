"""The pipeline from documents to packed sequences, over extra columns with any name and over no documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from ledgerlens.llm import queries

CLASHING = ("_id", "_key", "_cut", "_left", "_site", "_host", "_path", "_evidence", "row", "own", "doc", "cut", "host", "path", "left")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} int" for c in CLASHING)


def prose(seed: int, words: int) -> str:
    """Made-up text."""
    pick = random.Random(seed)
    return " ".join(pick.choice("the river and a stone in amber light of north wind".split()) + pick.choice(["", "s", "ed"]) for _ in range(words))


@pytest.fixture
def root(spark, tmp_path):
    """Made-up documents: prose with a notice that six sites share, exact copies, and texts without letters."""
    texts = [prose(i, 80) + "\nAccept all" for i in range(12)] + [prose(3, 80), prose(4, 80), None, "", "12 ½"]
    rows = [(i, t, "en", f"h{i % 6}/p{i}", len(t or ""), *range(i, i + len(CLASHING))) for i, t in enumerate(texts)]
    labels = [(i, 1, 0) for i in range(4)]
    for name, table in (("documents", spark.createDataFrame(rows, SCHEMA)), ("labels", spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_stages_keep_every_column(spark, root):
    docs = before = spark.read.parquet(f"{root}/documents.parquet")
    extra = {r.doc_id: tuple(r[c] for c in CLASHING) for r in before.collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == before.columns
        rows = docs.collect()
        kept[name] = {r.doc_id for r in rows}
        assert len(rows) == len(kept[name]) and all(extra[r.doc_id] == tuple(r[c] for c in CLASHING) for r in rows)
    assert kept["language identification"] == kept["line dedup"] == set(range(14))
    assert kept["near duplicates"] == set(range(12))
    assert sum("Accept all" in r.text for r in rows) == 1 and all(r.n_chars == len(r.text) for r in rows)


def test_whole_pipeline(spark, root, tmp_path):
    pieces = corpus_pipeline.run(spark, root).collect()
    assert {r.doc_id for r in pieces} == set(range(12))
    for name in ("documents", "labels"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(str(tmp_path / "none" / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0


def test_held_out_documents_are_not_learnt_from(spark, sf001):
    rows = queries.score_texts(spark, sf001).collect()
    assert {r.train_tokens for r in rows} == {sum(r.n_tokens for r in rows if not r.held_out)}
    assert all(r.n_known == r.n_tokens for r in rows if not r.held_out) and any(r.n_known < r.n_tokens for r in rows if r.held_out)
