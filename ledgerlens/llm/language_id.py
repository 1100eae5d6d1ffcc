"""Language of a text in two steps: first the family, then the language within it.

Both steps use linear support vector machines, one for each pair of classes,
on the frequencies of hashed three-byte sequences.  Telling families apart
first leaves each later machine only the small differences between close
relatives.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import slices, text_bytes

FEATURES = 4096
EXAMPLES = 1000  # distinct texts to learn each language from, about; all of them if it has fewer
UNDETERMINED = "und"
# Close relatives by language code; a language not listed is a family of its own.
FAMILIES = {"en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic", "no": "germanic",
            "fr": "romance", "es": "romance", "it": "romance", "pt": "romance", "ro": "romance", "ca": "romance",
            "ru": "slavic", "uk": "slavic", "pl": "slavic", "cs": "slavic", "sk": "slavic", "bg": "slavic"}
_LETTER = regex.compile(r"\p{L}")
_FOLDED = np.array([b + 32 if 65 <= b < 91 else b if 97 <= b < 123 or b > 127 else 32 for b in range(256)], np.uint32)


class Choice(NamedTuple):
    """Classes, and for each pair of them the weights of the machine that tells the first from the second."""

    names: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray


class LanguageModel(NamedTuple):
    family: Choice
    languages: dict[str, Choice]


def profiles(texts: pa.Array) -> np.ndarray:
    """Unit vectors of the three-byte sequences of each text; case and everything but letters is ignored."""
    data, offsets = text_bytes(texts)
    byte = _FOLDED[data]
    out = np.zeros((len(texts), FEATURES), np.float32)
    if len(byte) > 2:
        code = ((byte[:-2] << 16 | byte[1:-1] << 8 | byte[2:]) * np.uint32(2654435761)) >> np.uint32(20)
        owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
        own = (owner[:-2] == owner[2:]) & ((byte[:-2] != 32) | (byte[1:-1] != 32)) & ((byte[1:-1] != 32) | (byte[2:] != 32))
        out = np.bincount(owner[:-2][own] * FEATURES + code[own], minlength=out.size).reshape(out.shape).astype(np.float32)
    out = np.sqrt(out)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def fit_machine(x: np.ndarray, own: np.ndarray, positive: np.ndarray, cost: float = 10.0, rounds: int = 15) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by dual coordinate descent.

    It learns from the rows ``own`` of ``x``, without a copy of them.
    """
    sign = np.where(positive, 1.0, -1.0)
    weights, dual = np.zeros(x.shape[1], np.float32), np.zeros(len(own))
    order = np.random.default_rng(1)
    for _ in range(rounds):
        for i in order.permutation(len(own)):
            row = x[own[i]]
            slope = sign[i] * (weights @ row) - 1 + dual[i] / (2 * cost)
            new = max(0.0, dual[i] - slope / (1 + 1 / (2 * cost)))
            weights += np.float32((new - dual[i]) * sign[i]) * row
            dual[i] = new
    return weights


def _fit_choice(x: np.ndarray, rows: np.ndarray, names: np.ndarray) -> Choice:
    known = sorted(set(names[rows].tolist()))
    pairs = list(combinations(range(len(known)), 2))
    weights = [fit_machine(x, own, names[own] == known[a]) for a, b in pairs
               for own in [rows[np.isin(names[rows], [known[a], known[b]])]]]
    return Choice(known, pairs, np.array(weights, np.float32).reshape(-1, x.shape[1]))


def fit_languages(x: np.ndarray, languages: np.ndarray) -> LanguageModel:
    families = np.array([FAMILIES.get(name, name) for name in languages.tolist()], object)
    return LanguageModel(_fit_choice(x, np.arange(len(x)), families), {
        name: _fit_choice(x, np.flatnonzero(families == name), languages) for name in set(families.tolist())})


def _chosen(x: np.ndarray, choice: Choice) -> tuple[np.ndarray, np.ndarray]:
    """Index of the class that wins most against the others, and its share of the wins."""
    wins = np.full((len(x), len(choice.names)), 1e-9)
    for (a, b), weights in zip(choice.pairs, choice.weights):
        win = 1 / (1 + np.exp(-4 * (x @ weights)))
        wins[:, a] += win
        wins[:, b] += 1 - win
    best = wins.argmax(axis=1)
    return best, wins[np.arange(len(x)), best] / wins.sum(axis=1)


def predict(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """A language and a score from 0 to 1 for each text; ``und`` and 0 for one without letters."""
    names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
    written = np.array([bool(t and _LETTER.search(t)) for t in texts.to_pylist()], bool)
    if written.any() and model.family.names:
        x = profiles(texts)
        family, sure = _chosen(x, model.family)
        for i, name in enumerate(model.family.names):
            own = np.flatnonzero(written & (family == i))
            language, within = _chosen(x[own], model.languages[name])
            names[own] = np.array(model.languages[name].names, object)[language]
            scores[own] = sure[own] * within
    return names.tolist(), scores


def chosen_examples(examples: DataFrame) -> DataFrame:
    """(lang, key, text): for each language about EXAMPLES distinct texts, taken by their hash ``key``."""
    rows = examples.where("text is not null and lang is not null").select("lang", F.xxhash64("text").alias("key"), "text")
    share = rows.groupBy("lang").agg((EXAMPLES / F.approx_count_distinct("key")).alias("share"))
    drawn = rows.join(F.broadcast(share), "lang").where(F.pmod("key", F.lit(1 << 30)) < F.col("share") * (1 << 30))
    return drawn.groupBy("lang", "key").agg(F.min("text").alias("text"))


def language_model(examples: DataFrame) -> LanguageModel:
    """Learn from rows (text, lang); those without text or lang are left out.

    Every language is learnt, however rare.  What is gathered grows with the
    number of languages, not with that of the texts.
    """
    def vectors(batches):
        for batch in batches:
            for a, b in slices(batch.column("text"), row_size=FEATURES):
                x = profiles(batch.column("text").slice(a, b - a))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v.tobytes() for v in x], pa.binary()), *(batch.column(c).slice(a, b - a) for c in ("lang", "key"))],
                    ["x", "lang", "key"])

    found = chosen_examples(examples).mapInArrow(vectors, "x binary, lang string, key long").toArrow()
    found = found.take(pc.sort_indices(found.select(["lang", "key"]), [("lang", "ascending"), ("key", "ascending")]))
    x = np.empty((found.num_rows, FEATURES), np.float32)
    for i, vector in enumerate(found.column("x")):
        x[i] = np.frombuffer(vector.as_buffer(), np.float32)
    languages = np.array(found.column("lang").to_pylist(), object)
    del found
    return fit_languages(x, languages)


def language(text: Column, model: LanguageModel) -> Column:
    """A struct (lang, score) for each text, whole texts of any length."""
    def predicted(texts: pa.Array) -> pa.Array:
        parts = [predict(texts.slice(a, b - a), model) for a, b in slices(texts, row_size=FEATURES)]
        return pa.StructArray.from_arrays(
            [pa.array([n for p in parts for n in p[0]], pa.string()),
             pa.array(np.concatenate([p[1] for p in parts]) if parts else [], pa.float64())], ["lang", "score"])

    return F.arrow_udf(predicted, "lang string, score double")(text)
