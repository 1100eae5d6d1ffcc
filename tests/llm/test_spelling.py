"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import re
from collections import Counter

from ledgerlens.llm.spelling import spelling_variants

SCHEMA = "doc_id long, text string, word string, n string"


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(texts: list) -> set:
    found = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in found.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(own, key=lambda v: (-counts[v], v), default=None) for w, own in near.items()}
    form = {w: v if v and counts[v] >= 5 * counts[w] else None for w, v in form.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_variants_equal_brute_force(spark):
    # Made-up misspellings: chains of forms, equal letters in a row, ties, an accent, and a capital that is no A-Z.
    words = {"balance": 700, "ballance": 100, "balllance": 20, "blllance": 5, "balanse": 30, "ledger": 5, "ledges": 5,
             "lodger": 4, "ledgers": 25, "señores": 40, "senores": 6, "Élevée": 9, "élevée": 50, "aaaaaa": 30, "aaaaaaa": 6,
             "short": 99, "Balance": 3}
    texts = [" ".join([w] * n) for w, n in words.items()] + [None, "", "123 ×÷", "balance-balance_balance" + " account" * 70_000]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    got = [tuple(r) for r in spelling_variants(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_variants(texts)
    assert {r[2] for r in got if r[0] in ("balllance", "blllance")} == {"balance"}


def test_texts_without_words(spark):
    assert spelling_variants(spark.createDataFrame([(1, None, "x", "y"), (2, "a b", "x", "y")], SCHEMA)).count() == 0
