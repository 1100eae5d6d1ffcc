"""Scores of texts by a Katz backoff model of word pairs.

The model gives a word after a known predecessor its discounted relative
frequency, and shares what the discounts free among all other words in
proportion to their own probability.  Good-Turing counts set the discounts; the
backoff weights are sums over all pairs, so the probabilities after any
predecessor add up to one, words never seen included (as one class).

Three passes over the texts, each with one shuffle by buckets of words:

1. Words are counted.  Those that make up at least a 100,000th of all tokens
   would fill a bucket; there can be no more than 100,000 of them, so every
   task knows their counts, and they travel as small numbers.
2. Pairs are counted in the bucket of their rare word.  This gives the pair
   discounts, the sums of each frequent predecessor, and the frequent pairs.
   Buckets of rare predecessors are lent the counts of the rare words there.
3. Every token is sent to the bucket of its rare predecessor, or else of
   itself.  The bucket holds all occurrences of its pairs, counts those that
   are learnt from, and returns a sum for each text.

No table of pairs is kept: it would take as much room as the texts.  Lists of
numbers travel packed, and shuffle files go as soon as a pass is over.
"""

from __future__ import annotations

from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ..session import shuffle_partitions
from ..sources.tables import stored
from .words import BASE, mix, slices, words

RARE = np.uint64(1 << 63)  # set in every word's hash, which makes it a negative number beside those of frequent words
END = RARE | np.uint64(1)  # stands for the end of a text, and for what precedes its first word
LEAST_SHARE = 100_000  # a frequent word or pair holds at least one in so many tokens
CONTEXT_RANGE = 1024  # frequent predecessors whose sums travel in one row
BUCKET_BYTES = 16 << 20  # text whose tokens one bucket holds
HIGHEST_DISCOUNTED = 5
WORDS, PAIRS, SUMS, LENT = range(4)  # what a row of counts holds
SUM_COLUMNS = HIGHEST_DISCOUNTED + 2  # of a predecessor: pairs by count, all its tokens, its words' own probability


class Unigrams(NamedTuple):
    """Discounts by count, the factor that makes all probabilities one, and that of an unseen word."""

    discounts: np.ndarray
    factor: float
    unseen: float

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, self.factor * discounted(counts, self.discounts), self.unseen)


class Corpus(NamedTuple):
    """What every task knows: sizes, and the frequent words, sorted, with their counts."""

    buckets: int
    tokens: int
    all_tokens: int
    kinds: int
    unigrams: Unigrams
    words: np.ndarray
    counts: np.ndarray

    def numbered(self, word: np.ndarray) -> np.ndarray:
        """Frequent words as their place in the list, rare ones as their negative hash."""
        at = _find(self.words, word)
        return np.where(at >= 0, at, word.view(np.int64))

    def count(self, word: np.ndarray, known: tuple) -> np.ndarray:
        """How often numbered words are learnt from; ``known`` has the bucket's own (word, count), sorted."""
        out = np.zeros(len(word), np.int64)
        out[word >= 0] = self.counts[word[word >= 0]]
        at = _find(known[0], word)
        return np.where(at >= 0, known[1][at] if len(known[1]) else 0, out)


class Pairs(NamedTuple):
    """Discounts of pairs, factor and backoff weight of each frequent predecessor, and frequent pairs with counts."""

    discounts: np.ndarray
    factor: np.ndarray
    backoff: np.ndarray
    keys: np.ndarray
    counts: np.ndarray


def discounts(of_count: dict[int, int]) -> np.ndarray:
    """What is left of counts 0 to 5, given how many n-grams have each count: Katz's Good-Turing ratios.

    Where too few n-grams make these ratios senseless, an absolute discount takes their place.
    """
    n = [of_count.get(r, 0) for r in range(HIGHEST_DISCOUNTED + 2)]
    out = np.ones(HIGHEST_DISCOUNTED + 1)
    if all(n[1:]):
        tail = (HIGHEST_DISCOUNTED + 1) * n[-1] / n[1]
        ratio = [((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail) if tail != 1 else 0
                 for r in range(1, HIGHEST_DISCOUNTED + 1)]
        if all(0 < x < 1 for x in ratio):
            out[1:] = ratio
            return out
    cut = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
    out[1:] = [(r - cut) / r for r in range(1, HIGHEST_DISCOUNTED + 1)]
    return out


def discounted(counts: np.ndarray, table: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= HIGHEST_DISCOUNTED, table[np.minimum(counts, HIGHEST_DISCOUNTED)], 1.0)


def weights(n: np.ndarray, kept: np.ndarray, base: np.ndarray, unseen: float) -> tuple[np.ndarray, np.ndarray]:
    """Factor and backoff weight of predecessors, from the sums over the pairs that follow them; 1 where there are none."""
    some = np.maximum(n, 1)
    left = np.maximum(n - kept, n / (n + 1)) / some
    return np.where(n > 0, (1 - left) / np.where(n > 0, kept, 1), 1), np.where(n > 0, left / np.maximum(1 - base, unseen), 1)


def _find(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted number in a sorted list, or -1."""
    if not len(known):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return np.where(known[at] == wanted, at, -1)


def _runs(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``key``, and where each distinct value begins in it."""
    order = np.argsort(key)
    own = key[order]
    return order, np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1]))[:len(own)])


def _sum(values: np.ndarray, order: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values[order], first) if len(first) else values[:0]


def _pair_keys(word: np.ndarray, context: np.ndarray) -> np.ndarray:
    return mix(word.astype(np.int64).view(np.uint64) + context.astype(np.int64).view(np.uint64) * BASE)


def packed(values: np.ndarray) -> bytes:
    """Numbers compressed by place of their bytes, so that small or sorted ones take little room."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(column: pa.Array | pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    """The numbers of each row."""
    size = np.dtype(kind).itemsize
    planes = (pa.decompress(x[8:], int.from_bytes(x[:8], "little"), "zstd", asbytes=True) for x in column.to_pylist())
    return [np.ascontiguousarray(np.frombuffer(p, np.uint8).reshape(size, -1).T).reshape(-1).view(kind) for p in planes]


def _all(table: pa.Table | pa.RecordBatch, column: str, kind: type = np.int64) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *unpacked(table.column(column), kind)])


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a batch the tokens, their predecessors and the texts they belong to, each text closed by END."""
    found = words(texts, lower=True)
    ends = np.searchsorted(found.text, np.arange(len(texts)), "right")
    token = np.insert(found.hash | RARE, ends, END)
    owner = np.insert(found.text, ends, np.arange(len(texts)))
    before = np.concatenate(([END], token[:-1])) if len(token) else token
    return token, before, owner


def _parts(rows):
    """Of Arrow batches (held_out, text, ...): pieces of bounded size, with their tokens and which of these are learnt from."""
    for batch in rows:
        for a, b in slices(batch.column("text"), row_size=256):  # so at most 16,384 texts
            part = batch.slice(a, b - a)
            learnt = ~pc.fill_null(part.column("held_out"), False).to_numpy(zero_copy_only=False).astype(bool)
            token, before, owner = _tokens(part.column("text"))
            yield part, token, before, owner, learnt[owner]


_COUNTS = pa.schema([("kind", pa.int32()), ("bucket", pa.int64()), ("word", pa.binary()), ("context", pa.binary()),
                     ("n", pa.binary()), ("held", pa.binary()), ("of_count", pa.list_(pa.int64()))])
_COUNT_TYPES = "kind int, bucket long, word binary, context binary, n binary, held binary, of_count array<long>"


def _row(kind: int, bucket: int, of_count: np.ndarray | None = None, **columns: np.ndarray) -> pa.RecordBatch:
    values = {"kind": kind, "bucket": bucket, "of_count": of_count} | {k: packed(v) for k, v in columns.items()}
    return pa.RecordBatch.from_pydict({name: [values.get(name)] for name in _COUNTS.names}, schema=_COUNTS)


def _by_bucket(bucket: np.ndarray, order: np.ndarray):
    """(bucket, its rows in the given order)."""
    order = order[np.argsort(bucket[order], kind="stable")]
    numbers, first = np.unique(bucket[order], return_index=True)
    return zip(numbers.tolist(), np.split(order, first[1:])) if len(order) else ()


def _bucket(key: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(key.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def _of_count(n: np.ndarray) -> np.ndarray:
    """The sum of all counts, how many there are, and how many of each from 1 to 6."""
    return np.concatenate(([n.sum(), (n > 0).sum()], np.bincount(np.minimum(n, 7), minlength=8)[1:7]))


def _totals(counts: DataFrame, size: int = HIGHEST_DISCOUNTED + 3) -> list[int]:
    return [x or 0 for x in counts.agg(*(F.sum(F.col("of_count")[i]) for i in range(size))).first()]


@contextmanager
def _shuffles_freed(spark: SparkSession):
    """Queries that end in here remove their shuffle files at once, not when the driver next collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def count_words(docs: DataFrame) -> tuple[DataFrame, Corpus]:
    """A stored table of word counts by bucket, and what every task has to know of it."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(shuffle_partitions(docs.sparkSession), -(-size // BUCKET_BYTES))

    def counted(batches):
        for _, token, _, _, learnt in _parts(batches):
            order, first = _runs(token)
            word, n, both = token[order][first], _sum(learnt.astype(np.int64), order, first), np.diff(np.append(first, len(token)))
            for number, own in _by_bucket(_bucket(word, buckets), np.arange(len(word))):
                yield _row(WORDS, number, word=word[own], n=n[own], held=both[own] - n[own])

    def merged(table: pa.Table) -> pa.Table:
        word = _all(table, "word", np.uint64)
        order, first = _runs(word)
        n, held = (_sum(_all(table, c), order, first) for c in ("n", "held"))
        stats = np.append(_of_count(n), held.sum())
        return pa.Table.from_batches([_row(WORDS, table.column("bucket")[0].as_py(), stats, word=word[order][first], n=n, held=held)])

    counts = stored(docs.select("held_out", "text").mapInArrow(counted, _COUNT_TYPES).groupBy("bucket").applyInArrow(
        merged, _COUNT_TYPES), "words")
    tokens, kinds, *of_count, held = _totals(counts, HIGHEST_DISCOUNTED + 4)
    of_count = dict(enumerate(of_count, 1))

    def frequent(batches):
        for batch in batches:
            word, n, held = _all(batch, "word", np.uint64), _all(batch, "n"), _all(batch, "held")
            often = (n + held) * LEAST_SHARE >= everything
            yield pa.RecordBatch.from_pydict({"word": word[often].view(np.int64), "n": n[often]})

    everything, table = tokens + held, discounts(of_count)
    common = counts.select("word", "n", "held").mapInArrow(frequent, "word long, n long").toArrow()
    word = common.column("word").to_numpy().view(np.uint64)
    order = np.argsort(word)
    lost = sum(of_count[r] * r * (1 - table[r]) for r in range(1, HIGHEST_DISCOUNTED + 1))
    unseen = max(lost, tokens / (tokens + 1)) / tokens if tokens else 1.0
    return counts, Corpus(buckets, tokens, everything, kinds, Unigrams(table, (1 - unseen) / max(tokens - lost, 1e-9), unseen),
                          word[order], common.column("n").to_numpy()[order])


def _known(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The bucket's words, as negative numbers, and their counts, sorted."""
    word, n = _all(table, "word"), _all(table, "n")
    order = np.argsort(word)
    return word[order], n[order]


def count_pairs(docs: DataFrame, counts: DataFrame, corpus: Corpus) -> tuple[DataFrame, Pairs]:
    """The counts of rare words lent to buckets of rare predecessors, and what every task has to know of pairs."""
    buckets, size = corpus.buckets, len(corpus.words)

    def counted(batches):
        for _, token, before, _, learnt in _parts(batches):
            word, context = corpus.numbered(token), corpus.numbered(before)
            key = _pair_keys(word, context)
            order, first = _runs(key)
            n, both = _sum(learnt.astype(np.int64), order, first), np.diff(np.append(first, len(key)))
            word, context, key = (x[order][first] for x in (word, context, key))
            bucket = _bucket(np.where(word < 0, word.view(np.uint64), key), buckets)
            for number, own in _by_bucket(bucket, np.lexsort((context, word))):
                yield _row(PAIRS, number, word=word[own], context=context[own], n=n[own], held=both[own] - n[own])

    def summed(table: pa.Table, single: pa.Table) -> pa.Table:
        word, context = _all(table, "word"), _all(table, "context")
        order, first = _runs(_pair_keys(word, context))
        n, held = (_sum(_all(table, c), order, first) for c in ("n", "held"))
        word, context = word[order][first], context[order][first]
        count = corpus.count(word, _known(single))
        hot = (n + held) * LEAST_SHARE >= corpus.all_tokens
        out = [_row(PAIRS, 0, _of_count(n), word=word[hot], context=context[hot], n=n[hot])]

        seen = (n > 0) & (context >= 0)
        sums = np.zeros((size, SUM_COLUMNS))
        few = seen & (n <= HIGHEST_DISCOUNTED)
        np.add.at(sums, (context[few], n[few] - 1), 1)
        for i, x in ((-2, n), (-1, corpus.unigrams.probability(count))):
            sums[:, i] = np.bincount(context[seen], x[seen], minlength=size)
        there = np.flatnonzero(sums[:, -2])
        out += [_row(SUMS, number, context=there[own], n=sums[there[own]].T.reshape(-1))
                for number, own in _by_bucket(there // CONTEXT_RANGE, np.arange(len(there)))]

        lent = np.flatnonzero((word < 0) & (context < 0) & (count > 0))
        order, first = _runs(_pair_keys(word[lent], _bucket(context[lent], buckets)))
        lent = lent[order[first]]  # once for each bucket
        out += [_row(LENT, number, word=word[lent[own]], n=count[lent[own]])
                for number, own in _by_bucket(_bucket(context[lent], buckets), np.argsort(word[lent]))]
        return pa.Table.from_batches(out)

    def added(table: pa.Table) -> pa.Table:
        parts = [x.reshape(SUM_COLUMNS, -1).T for x in unpacked(table.column("n"), np.float64)]
        context, at = np.unique(_all(table, "context"), return_inverse=True)
        sums = np.zeros((len(context), SUM_COLUMNS))
        np.add.at(sums, at, np.concatenate(parts))
        return pa.table({"context": context, "sums": pa.array(list(sums), pa.list_(pa.float64()))})

    pairs = stored(docs.select("held_out", "text").mapInArrow(counted, _COUNT_TYPES).groupBy("bucket").cogroup(
        counts.groupBy("bucket")).applyInArrow(summed, _COUNT_TYPES), "pairs")
    table = discounts(dict(enumerate(_totals(pairs)[2:], 1)))
    found = pairs.where(F.col("kind") == SUMS).groupBy("bucket").applyInArrow(
        added, "context long, sums array<double>").toArrow()
    sums = np.zeros((size, SUM_COLUMNS))
    if found.num_rows:
        sums[found.column("context").to_numpy()] = pc.list_flatten(found.column("sums")).to_numpy().reshape(-1, SUM_COLUMNS)
    n, base = sums[:, -2], sums[:, -1]
    kept = n - sums[:, :HIGHEST_DISCOUNTED] @ (np.arange(1, HIGHEST_DISCOUNTED + 1) * (1 - table[1:]))
    hot = pairs.where(F.col("kind") == PAIRS).select("word", "context", "n").toArrow()
    key = _pair_keys(_all(hot, "word"), _all(hot, "context"))
    order = np.argsort(key)
    return pairs.where(F.col("kind") == LENT), Pairs(
        table, *weights(n, kept, base, corpus.unigrams.unseen), key[order], _all(hot, "n")[order])


def pair_probability(word: np.ndarray, context: np.ndarray, n: np.ndarray, count: np.ndarray,
                     corpus: Corpus, pairs: Pairs) -> np.ndarray:
    """The model's probability of each distinct pair, given all pairs of every rare predecessor that occurs."""
    alone, kept = corpus.unigrams.probability(count), discounted(n, pairs.discounts)
    factor, backoff = np.ones(len(word)), np.ones(len(word))
    rare = context < 0
    factor[~rare], backoff[~rare] = pairs.factor[context[~rare]], pairs.backoff[context[~rare]]
    _, at = np.unique(context[rare], return_inverse=True)
    sums = (np.bincount(at, x[rare]) for x in (n, kept, np.where(n > 0, alone, 0)))
    own = weights(*sums, corpus.unigrams.unseen)
    factor[rare], backoff[rare] = own[0][at], own[1][at]
    return np.where(n > 0, factor * kept, backoff * alone)


def language_scores(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, base_score, score, train_tokens) for every row of ``docs``.

    ``docs`` has doc_id, held_out and text; the model learns from all texts that
    are not held out, and scores every text.  ``score`` is log10 of the
    probability of the whole text and its end; ``base_score`` that of words
    counted one by one with one added to each count.  A NULL text counts as the
    empty text, a NULL in held_out as false.  Repeated rows are learnt from and
    scored each; other columns are left out.
    """
    with _shuffles_freed(docs.sparkSession):
        counts, corpus = count_words(docs)
        lent, pairs = count_pairs(docs, counts, corpus)
    buckets, kind = corpus.buckets, docs.schema["doc_id"].dataType
    sums, meta = ("known", "base", "score"), ("ids", "held_out", "n_tokens")
    schema = pa.schema([("bucket", pa.int64()), ("part", pa.int64()), ("word", pa.binary()), ("context", pa.binary()),
                        ("text", pa.binary()), *((c, pa.binary()) for c in sums), ("ids", pa.list_(to_arrow_type(kind))),
                        ("held_out", pa.list_(pa.bool_())), ("n_tokens", pa.list_(pa.int64()))])
    types = (f"bucket long, part long, word binary, context binary, text binary, known binary, base binary, score binary, "
             f"ids array<{kind.simpleString()}>, held_out array<boolean>, n_tokens array<long>")

    def row(bucket: int, part: int, lists: dict | None = None, **columns: np.ndarray) -> pa.RecordBatch:
        values = {"bucket": bucket, "part": part} | (lists or {}) | {k: packed(v) for k, v in columns.items()}
        return pa.RecordBatch.from_pydict({name: [values.get(name)] for name in schema.names}, schema=schema)

    def per_text(text: np.ndarray, word: np.ndarray, count: np.ndarray, log: np.ndarray, own: np.ndarray, size: int) -> dict:
        """Sums by text; known words and base only of the tokens in ``own``."""
        base = np.log10((count + 1) / (corpus.tokens + corpus.kinds + 1))
        return {"known": np.bincount(text[own], count[own] > 0, minlength=size).astype(np.int32),
                "base": np.bincount(text[own], base[own], minlength=size), "score": np.bincount(text, log, minlength=size)}

    def sent(batches):
        for i, (part, token, before, owner, learnt) in enumerate(_parts(batches)):
            name = (TaskContext.get().partitionId() << 32) + i
            word, context = corpus.numbered(token), corpus.numbered(before)
            # What every task knows is added up here: frequent words by themselves, and frequent pairs.
            key = _pair_keys(word, context)
            at = _find(pairs.keys, key)
            hot, common = (at >= 0) & (context >= 0) & (word >= 0), word >= 0
            count, log = corpus.count(word, (word[:0], word[:0])), np.zeros(len(word))
            log[hot] = np.log10(pair_probability(word[hot], context[hot], pairs.counts[at[hot]], count[hot], corpus, pairs))
            yield row(name % buckets, name, {
                "ids": part.column("doc_id").to_pylist(), "held_out": part.column("held_out").to_pylist(),
                "n_tokens": np.bincount(owner, minlength=len(part))}, **per_text(owner, word, count, log, common, len(part)))
            bucket = _bucket(np.where(context < 0, context, np.where(word < 0, word, key.view(np.int64))), buckets)
            marked = (2 * owner + learnt).astype(np.uint16)
            order = np.lexsort((np.where(context < 0, word, context), np.where(context < 0, context, word), context < 0))
            for number, own in _by_bucket(bucket, order[~hot[order]]):
                yield row(number, name, word=word[own], context=context[own], text=marked[own])

    def answered(rows: pa.Table, known: pa.Table) -> pa.Table:
        asked = pc.is_null(rows.column("ids"))
        own, out = rows.filter(asked), [rows.filter(pc.invert(asked)).cast(schema)]
        word, context, texts = _all(own, "word"), _all(own, "context"), unpacked(own.column("text"), np.uint16)
        if not len(word):
            return out[0]
        marked = np.concatenate(texts)
        order, first = _runs(_pair_keys(word, context))
        n = _sum((marked & 1).astype(np.int64), order, first)
        kinds, contexts = word[order][first], context[order][first]
        count = corpus.count(kinds, _known(known))
        log = np.log10(pair_probability(kinds, contexts, n, count, corpus, pairs))
        at = np.empty(len(word), np.int64)
        at[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(word))))
        start = 0
        for part, text in zip(own.column("part").to_pylist(), texts):
            here, start = slice(start, start + len(text)), start + len(text)
            there, text = np.unique(text >> 1, return_inverse=True)  # a bucket answers only for the texts that asked it
            out.append(pa.Table.from_batches([row(0, part, text=there, **per_text(
                text, word[here], count[at[here]], log[at[here]], word[here] < 0, len(there)))]))
        return pa.concat_tables(out)

    def added(rows: pa.Table) -> pa.Table:
        first = rows.filter(pc.is_valid(rows.column("ids")))
        rest = rows.filter(pc.is_null(rows.column("ids")))
        text, size = _all(rest, "text", np.uint16), len(pc.list_flatten(first.column("ids")))
        known, base, score = (_all(first, c, t) + np.bincount(text, _all(rest, c, t), minlength=size)
                              for c, t in zip(sums, (np.int32, np.float64, np.float64)))
        return pa.table({"doc_id": pc.list_flatten(first.column("ids"))} | {
            c: pc.list_flatten(first.column(c)) for c in meta[1:]} | {
            "n_known": known.round().astype(np.int64), "base_score": base, "score": score})

    return docs.select("doc_id", "held_out", "text").mapInArrow(sent, types).groupBy("bucket").cogroup(
        counts.unionByName(lent).groupBy("bucket")).applyInArrow(answered, types).groupBy("part").applyInArrow(
        added, f"doc_id {kind.simpleString()}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    ).withColumn("train_tokens", F.lit(corpus.tokens).cast("long"))
