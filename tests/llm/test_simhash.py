"""SimHash groups against all pairs, with a group of near copies that fills several pages."""

from __future__ import annotations

import random

import numpy as np
from xxhash import xxh64_intdigest

from ledgerlens.llm.simhash import MOST_BITS, PAGE, fingerprint, links, similar_documents
from ledgerlens.llm.components import components


def plain_fingerprint(text: str | None) -> int:
    found = (text or "").encode().lower().split()
    size = min(3, len(found))
    hashes = [xxh64_intdigest(b" ".join(found[i: i + size]), 42) for i in range(len(found) - size + 1)] if found else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reached(prints: np.ndarray) -> list[int]:
    """For each fingerprint the first one that links lead to."""
    root = np.arange(len(prints))
    while True:
        new = np.array([root[np.bitwise_count(prints ^ p) <= MOST_BITS].min() for p in prints])
        new = new[new]
        if (new == root).all():
            return root.tolist()
        root = new


def test_documents_equal_brute_force(spark):
    pick = random.Random(3)
    base = [f"word{pick.randint(0, 500)}" for _ in range(400)]
    texts = [" ".join(base), " \t".join(base).upper(), " ".join([*base, "more"]), None, "", " \n", "one", "One", "two words",
             "naïve café 日本語 🙂", " ".join(base * 60)]
    texts += [" ".join(base[:i] + ["other"] + base[i + 1:]) for i in range(0, 400, 20)]
    prints = [plain_fingerprint(t) for t in texts]
    assert prints == [fingerprint(t and t.encode()) for t in texts]
    root = smallest_reached(np.array(prints, np.uint64))
    # Made-up extra columns with names that the operator uses, a repeated row and one without an id.
    rows = [(i, t, "a", "b") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], (None, texts[0], None, None)], "doc_id long, text string, print string, node string")
    found = similar_documents(docs).collect()
    assert len(found) == len(texts) + 2
    for r in found:
        i = r.doc_id or 0
        assert (r.fingerprint, r.component_id) == (f"{prints[i]:016x}", root[i])
    assert similar_documents(docs.limit(0)).count() == 0


def test_large_group_over_several_pages(spark):
    # Made-up fingerprints: most of them around one centre, the others anywhere.
    pick = random.Random(5)
    centre = pick.getrandbits(64)
    near = {centre ^ sum(1 << b for b in pick.sample(range(64), pick.choice([2, 4, 5]))) for _ in range(PAGE + 2000)}
    prints = np.array([*near, *(pick.getrandbits(64) for _ in range(500))], np.uint64)
    table = spark.createDataFrame([(int(p), i) for i, p in enumerate(prints.view(np.int64))], "print long, node long")
    found = links(table)
    assert found.count() <= 12 * len(prints)
    root = {r.node: r.component for r in components(found).collect()}
    assert [root.get(i, i) for i in range(len(prints))] == smallest_reached(prints)
