"""Each operator on small made-up rows against a brute-force statement of its result."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import (chat_format, exact_duplicates, fuse_filter, language_id, language_scores, line_dedup,
                            near_duplicates, packing, quality_classifier, quality_rules, sentence_pieces, token_ids)
from ledgerlens.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, kept string, component string"
WORD = re.compile("[^\x20\x09-\x0D]+")


def prose(seed: int, words: int) -> str:
    """Made-up text."""
    pick = random.Random(seed)
    return " ".join(pick.choice("alpha beta gamma delta river stone cloud field amber light north wind".split())
                    + pick.choice(["", "s", "ed", "ing", str(pick.randint(0, 99))]) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, and odd texts: NULL, empty, blank, very short, very long, unusual characters."""
    base = prose(1, 60)
    return [base, base, base.upper(), base.replace(" ", " \t"), base + " one more", prose(2, 60), None, "", " \n ", "one",
            "One", "two words", prose(3, 30_000), "naïve café — 日本語 🙂 ▁x", "<|endoftext|> 's don't", base]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with ids, clashing extra columns, a repeated row and one without an id."""
    rows = [(i, t, "en", f"site{i % 3}", "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, texts[5], None, None, None, None)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text: str | None) -> set:
    own = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(own[i: i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def test_near_duplicates_equal_brute_force(docs, texts, empty):
    sets = [shingles(t) for t in texts]
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    rows = near_duplicates.near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (
                len(sets[r.doc_id]), root[r.doc_id], root[r.doc_id] == r.doc_id), r
    assert [r.component_id for r in rows if r.doc_id is None] == [5]
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_duplicates_find_links_that_no_star_has(spark):
    # Made-up family: each text changes other words of one source, so many pairs lie near the threshold.
    source = [f"w{i}" for i in range(200)]
    family = []
    for i in range(60):
        own, pick = source[:], random.Random(i)
        for at in pick.sample(range(200), 4):
            own[at] = f"new{i}-{at}"
        family.append(" ".join(own))
    sets = [shingles(t) for t in family]
    root = list(range(len(sets)))
    for _ in range(10):
        for i, a in enumerate(sets):
            for j in range(i):
                if 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(family)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(root))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 100), (60, 50), (50, 60)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {50: 50, 60: 50}


@pytest.mark.parametrize("size", [0, 1, 2, 10, 5000])
def test_fuse_filter_holds_its_keys(size):
    keys = np.random.default_rng(size).integers(0, 2**63, 2 * size + 1000, dtype=np.uint64)
    table = fuse_filter.build(keys[:size])
    assert fuse_filter.maybe_in(keys[:size], table).all()
    assert fuse_filter.maybe_in(keys[size:], table).mean() < 0.03


def test_exact_duplicates_equal_brute_force(docs, texts, empty):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub("[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    early = docs.where("doc_id < 8")
    rows = exact_duplicates.exact_duplicates(docs.where("doc_id >= 8 or doc_id is null"), early).collect()
    assert len(rows) == len(texts) + 2 and sum(r.kept for r in rows) == len(groups)
    for r in rows:
        if r.doc_id is not None:
            own = re.sub("[\x20\x09-\x0D]+", " ", texts[r.doc_id] or "")
            extra = 2 if r.doc_id == 5 else 0
            assert (r.keep_id, r.group_size) == (min(groups[own]), len(groups[own]) + extra)
            assert r.text_sha256 == hashlib.sha256(own.encode()).hexdigest()
    assert exact_duplicates.exact_duplicates(empty, empty).count() == 0


def test_packing_keeps_every_token_once(docs, texts, empty):
    tokenizer = token_ids.word_tokenizer()
    expected = {i: tokenizer._tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    rows = packing.packed_sequences(docs.where("doc_id is not null").distinct()).collect()
    got, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        own = got.setdefault(r.doc_id, [])
        assert r.start == len(own) and r.doc_tokens == len(expected[r.doc_id])
        own.extend(np.frombuffer(r.ids, "<u4").tolist())
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
    assert got == expected
    for pieces in sequences.values():
        at = 0
        for offset, size in sorted(pieces):
            assert offset == at
            at += size
        assert at <= 4096
    assert packing.packed_sequences(empty).count() == 0


def test_special_tokens_count_only_as_written():
    tokenizer = token_ids.word_tokenizer()
    for text in ("<|ENDOFTEXT|> River", "a<|endoftext|>B <|EndOfText|>", "STONE <| x"):
        assert np.frombuffer(tokenizer.ids(text), "<u4").tolist() == tokenizer._tokenizer.encode(text, add_special_tokens=False).ids


def test_sentence_pieces_are_those_of_the_vocabulary_and_come_back(spark, docs, texts, empty, sf01):
    coder = sentence_pieces.piece_coder()
    for text in texts:
        assert coder.decode(np.frombuffer(coder.encode(text), np.int32).tolist()) == (text or "")
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    real = [r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").select("text").collect()]
    odd = ["  a  b ", " ", "x\ty\n\nz", "AAAA aaaa-----", "日本語 🙂é"]
    for text in [t for t in real + odd if t]:
        assert np.frombuffer(coder.encode(text), np.int32).tolist() == library.encode(text)
    coded = docs.withColumn("pieces", sentence_pieces.encoded(docs["text"]))
    assert coded.where(sentence_pieces.decoded(coded["pieces"]) != coded["text"]).count() == 0
    assert empty.select(sentence_pieces.encoded(empty["text"])).count() == 0


def test_pages_of_one_host_are_one_site(spark):
    # Made-up menu line on eight pages of one host, and a notice on five hosts.
    rows = [(i, f"own {i}\nmenu", "one.example/page%d" % i) for i in range(8)] + [(10 + i, f"own {i}\nnotice", f"h{i}/x") for i in range(5)]
    found = line_dedup.without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id for r in found if r.lines_cut} == {11, 12, 13, 14}


def test_boilerplate_goes_from_all_but_the_first_document(spark, empty):
    # Made-up pages: one notice on six sites, one line on four, blank and NULL texts.
    rows = [(i, f"own {i}\n Accept all \nonly {i % 4 if i < 4 else i}", "en", f"s{i}", "", "") for i in range(6)]
    rows += [(7, None, "en", "s0", "", ""), (8, "", "en", None, "", ""), (9, "Accept all", "en", "s1", "", "")]
    got = {r.doc_id: (r.text, r.lines_cut) for r in line_dedup.without_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[0] == (rows[0][1], 0) and got[7] == (None, 0) and got[8] == ("", 0) and got[9] == ("", 1)
    assert all(got[i] == (f"own {i}\nonly {i}", 1) for i in range(1, 6))
    assert line_dedup.without_boilerplate(empty).count() == 0


def test_chats_are_read_back_exactly(spark):
    # Made-up turns that hold the template's own marks, NULLs, and roles out of order.
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "a\\</s>\\[INST]\n"), (2, 0, "assistant", "x"),
            (2, None, None, None), (2, 1, "user", "")]
    chats = chat_format.formatted(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chat_format.read_back(chats).collect()}
    assert [tuple(t) for t in got[1].turns] == [r[2:] for r in rows[:2]] and got[1].learnt == rows[1][3] and got[1].valid
    assert [tuple(t) for t in got[2].turns] == [("assistant", "x"), ("user", ""), ("", "")] and not got[2].valid
    assert chats.where("conv_id = 1").first().text.count("</s>") == 2


def test_rules_keep_prose_and_reject_junk(spark, empty):
    # Made-up corpus: prose, and texts full of symbols or repeated words.
    good = [(i, prose(i, 50), None, None, "", "") for i in range(60)]
    bad = [(100 + i, " ".join(w + "###" for w in prose(i, 50).split()), None, None, "", "") for i in range(6)]
    bad += [(200 + i, "again " * 60, None, None, "", "") for i in range(3)] + [(300, None, None, None, "", "")]
    kept = {r.doc_id for r in quality_rules.rated(spark.createDataFrame(good + bad, DOCS)).where("kept").collect()}
    assert kept == {r[0] for r in good}
    assert quality_rules.rated(empty).count() == 0


def test_classifier_learns_from_labels_and_sites(spark, empty):
    # Made-up documents: half shout.
    rows = [(i, prose(i, 40).upper() + "!!" if i % 2 else prose(i, 40), None, "bad.example/x" if i % 2 else "good.example",
             "", "") for i in range(80)] + [(None, None, None, None, None, None)]
    labels = spark.createDataFrame([(i, (i + 1) % 2) for i in range(40)] + [(None, 1), (5, None)], "doc_id long, quality int")
    out = quality_classifier.with_quality(spark.createDataFrame(rows, DOCS), labels).collect()
    assert len(out) == 81 and all((r.quality > 0.5) == (r.doc_id % 2 == 0) for r in out if r.doc_id is not None)
    assert quality_classifier.with_quality(empty, labels.limit(0)).count() == 0


def test_languages_on_held_out_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").where("lang is not null and text is not null")
    model = language_id.language_model(docs.where("doc_id % 4 <> 2"))
    held_out = docs.where("doc_id % 4 = 2")
    found = held_out.select("lang", language_id.language(held_out["text"], model).alias("f"))
    assert found.where("lang = f.lang").count() > 0.97 * found.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 !",), ("½ ² Ⅷ",)], "text string")
    assert {r[0].lang for r in odd.select(language_id.language(odd["text"], model)).collect()} == {"und"}


def test_pipeline_keeps_texts_when_no_language_is_known(spark):
    rows = [(1, "river stone", None), (2, "日本語", None), (3, None, None), (4, "12 !", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(corpus_pipeline.identify_language(spark, docs, "").collect()) == rows[:2]


def test_pipeline_keeps_one_row_of_each_class(spark):
    # Made-up rows: repeated ones, copies without an id, and an id that stands for two texts.
    a, b, c, d = (prose(i, 60) for i in range(4))
    rows = [(1, a), (1, a), (2, b), (2, a + " more"), (None, c), (None, c), (3, d), (None, d), (None, None), (None, None)]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(
        map(str, [(1, a), (2, b), (None, c), (3, d), (None, None), (None, None)]))


def test_rare_languages_are_learnt_and_copies_count_once(spark):
    # Made-up corpus: one common language, one with three texts, and one text that fills a third of the rows.
    rows = [(f"river stone number {i}", "en") for i in range(40_000)] + [(f"żółć gęślą jaźń {i}", "pl") for i in range(3)]
    docs = spark.createDataFrame(rows + [("the same again", "en")] * 20_000, "text string, lang string")
    chosen = language_id.chosen_examples(docs).collect()
    assert sum(r.lang == "pl" for r in chosen) == 3 and 800 < len(chosen) < 1200
    assert len({(r.lang, r.text) for r in chosen}) == len(chosen)
    found = spark.createDataFrame([("żółć gęślą jaźń 9",)], "text string")
    assert found.select(language_id.language(found["text"], language_id.language_model(docs))["lang"]).first()[0] == "pl"


def test_word_probabilities_add_up_to_one(spark, docs, empty):
    learnt = docs.selectExpr("doc_id", "false as held_out", "text")
    counts, corpus = language_scores.count_words(learnt)
    _, pairs = language_scores.count_pairs(learnt, counts, corpus)
    texts = pa.array([r.text for r in docs.collect()])
    token, before, _ = language_scores._tokens(texts)
    single = Counter(token.tolist())
    after = Counter(zip(before.tolist(), token.tolist()))
    every = np.array([*single, (1 << 63) + 12345], np.uint64)  # and one that was never seen
    count = np.array([single[w] for w in every.tolist()])
    for context in [1 << 63 | 99, *sorted(single)[::97]]:
        n = np.array([after[context, w] for w in every.tolist()])
        chance = language_scores.pair_probability(
            corpus.numbered(every), corpus.numbered(np.full(len(every), context, np.uint64)), n, count, corpus, pairs)
        assert chance.sum() == pytest.approx(1, abs=1e-9)
    scored = language_scores.language_scores(docs.selectExpr("doc_id", "text = 'x' as held_out", "text")).collect()
    assert len(scored) == docs.count() and all(r.score < 0 for r in scored)
    assert language_scores.language_scores(empty.selectExpr("doc_id", "true as held_out", "text")).count() == 0


def test_scores_without_texts_to_learn_from(spark):
    # Made-up rows: nothing to learn from, a repeated row, and a NULL text.
    docs = spark.createDataFrame([(1, True, "a b"), (1, True, "a b"), (2, True, None)], "doc_id long, held_out boolean, text string")
    rows = language_scores.language_scores(docs.withColumn("bucket", F.lit("x"))).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.base_score, r.score) for r in rows) == [(1, 3, 0, 0, 0)] * 2 + [(2, 1, 0, 0, 0)]


def test_scores_use_pairs_after_rare_words(spark):
    # Made-up corpus of more than 200,000 words, so that words seen once or twice are rare.
    pick = random.Random(5)
    texts = [" ".join(f"w{int(pick.paretovariate(0.6)) % 100_000}" for _ in range(1000)) for _ in range(230)]
    tokens = [[*t.split(), None] for t in texts]
    learnt = tokens[:220]
    single = Counter(w for t in learnt for w in t)
    pairs = Counter(p for t in learnt for p in zip([None, *t], t))
    total, model = sum(single.values()), language_scores
    of_one, of_pair = (model.discounts(Counter(c.values())) for c in (single, pairs))
    kept = {w: n * (of_one[n] if n <= 5 else 1) for w, n in single.items()}
    unseen = max(total - sum(kept.values()), total / (total + 1)) / total
    alone = {w: (1 - unseen) * k / sum(kept.values()) for w, k in kept.items()}
    after = {}
    for (a, b), n in pairs.items():
        own = after.setdefault(a, [0, 0, 0])
        for i, x in enumerate((n, n * (of_pair[n] if n <= 5 else 1), alone[b])):
            own[i] += x

    def chance(a, b):
        if a not in after:
            return alone.get(b, unseen)
        n, held, base = after[a]
        left = max(n - held, n / (n + 1)) / n
        k = pairs[a, b]
        return (1 - left) * k * (of_pair[k] if k <= 5 else 1) / held if k else (
            left / max(1 - base, unseen) * alone.get(b, unseen))

    docs = spark.createDataFrame([(i, i >= 220, t) for i, t in enumerate(texts)], "doc_id long, held_out boolean, text string")
    rows = model.language_scores(docs).collect()
    assert len(rows) == 230
    for r in rows:
        own = tokens[r.doc_id]
        assert r.score == pytest.approx(sum(np.log10(chance(a, b)) for a, b in zip([None, *own], own)), rel=1e-9)
        assert r.n_known == sum(w in single for w in own)
