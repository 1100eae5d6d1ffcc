"""Counts that describe how a text is written, one pass over whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .words import slices, windows, words

REPEAT_WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_echoes", "n_distinct",
          "n_upper", "n_lower", "n_shouts", "n_marked", "n_bare"]
_SYMBOLS, _UPPER, _LOWER, _SHOUTS, _LETTERS = (np.isin(np.arange(256), list(x)) for x in (
    b"#*$%&|<>", range(65, 91), range(97, 123), b"!?",
    [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))


def _repeated(hashes: np.ndarray) -> int:
    """Words inside windows of eight that the text holds twice or more."""
    own, at, count = np.unique(windows(hashes, REPEAT_WINDOW), return_inverse=True, return_counts=True)
    if len(own) == len(at):
        return 0
    edges = np.zeros(len(hashes) + 1, np.int64)
    first = np.flatnonzero(count[at] > 1)
    np.add.at(edges, first, 1)
    np.add.at(edges, first + REPEAT_WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def _counted(texts: pa.Array) -> dict[str, np.ndarray]:
    found = words(texts, lower=False)
    data, offsets, size = found.data, found.offsets, len(texts)
    cuts = np.searchsorted(found.text, np.arange(size + 1))

    def total(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])

    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[found.start] += 1
    np.subtract.at(in_word, found.end, 1)
    letters = np.cumsum(in_word[:-1]).astype(bool) & ((data & 0xC0) != 0x80)
    out = {"n_words": np.diff(cuts), "word_chars": total(letters), "n_symbols": total(_SYMBOLS[data]),
           "n_upper": total(_UPPER[data]), "n_lower": total(_LOWER[data]), "n_shouts": total(_SHOUTS[data])}
    for name, flags, wanted in (("n_marked", _SYMBOLS, True), ("n_bare", _LETTERS, False)):
        before = np.concatenate(([0], np.cumsum(flags[data])))
        own = (before[found.end] > before[found.start]) == wanted
        out[name] = np.bincount(found.text[own], minlength=size)
    per_text = np.zeros((5, size), np.int64)
    for i, text in enumerate(texts.to_pylist()):
        own = found.hash[cuts[i]: cuts[i + 1]]
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\v\f")]
        per_text[:, i] = (len(lines), len(lines) - len(set(lines)), _repeated(own), (own[1:] == own[:-1]).sum(),
                          len(np.unique(own)))
    return out | dict(zip(["n_lines", "n_dup_lines", "n_repeat_words", "n_echoes", "n_distinct"], per_text))


def _style(texts: pa.Array) -> pa.Array:
    parts = [_counted(texts.slice(a, b - a)) for a, b in slices(texts)]
    columns = [np.concatenate([p[c] for p in parts]) if parts else np.empty(0, np.int64) for c in COUNTS]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], COUNTS)


def style(text: Column) -> Column:
    """A struct of ``COUNTS`` for each text; NULL counts as the empty text.

    n_words: words; word_chars: their characters; n_symbols: any of #*$%&|<>;
    n_lines: lines with a word, of which n_dup_lines equal an earlier one;
    n_repeat_words: words in eight-word windows that occur twice or more;
    n_echoes: words equal to the one before; n_distinct: distinct words;
    n_upper, n_lower: letters A-Z and a-z; n_shouts: exclamation and question marks;
    n_marked: words that hold a symbol; n_bare: words without letter or digit.
    """
    return F.arrow_udf(_style, ", ".join(f"{c} long" for c in COUNTS))(text)
