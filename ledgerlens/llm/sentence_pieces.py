"""Text to sentence pieces and back.

All pieces of a vocabulary form one Aho-Corasick automaton.  A single pass over
the text finds every piece that ends at each position, shorter ones through the
output links, and settles the last piece there: a Viterbi search without
trying substrings.

The scores of these vocabularies are the order in which neighbouring pieces are
merged, so they can't be added up.  Instead a piece may follow another only if
merging the two by themselves would leave them as they are.  At each position
that holds for one piece alone, and the pieces found are those of merging the
whole text.  Characters outside the vocabulary become bytes, so every text comes
back exactly.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"  # how vocabularies write a space
CACHED_WORDS = 800_000  # checked before each text
NO_PIECE = float("-inf")
LETTERS = "A-Za-z\u00C0-\u024F"  # of Latin scripts


class _Known(dict):
    """What a function gives for each key met so far."""

    def __init__(self, function):
        super().__init__()
        self._function = function

    def __missing__(self, key):
        own = self[key] = self._function(key)
        return own


class PieceCoder:
    """Encodes and decodes with the pieces and scores of a SentencePiece model file.

    A space is set before each text that is not empty, as these models expect.  The sign ▁ in a text is no space to
    it, but becomes its bytes, so that it comes back too.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self._automaton, self._bytes, self._texts, self._scores = ahocorasick.Automaton(), {}, [], {}
        inner_space = False
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self._bytes[int(piece[1:-1], 16)] = i
                self._texts.append(bytes([int(piece[1:-1], 16)]))
                continue
            text = piece.replace(SPACE, " ")
            plain = not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
            self._texts.append(text.encode() if plain else b"")
            if plain:
                self._automaton.add_word(text, (text, i))
                self._scores[text] = model.get_score(i)
                inner_space = inner_space or " " in text.lstrip(" ")
        self._automaton.make_automaton()
        # If no piece has a space after a letter, the pieces of a text are those of its words.  If none mixes letters
        # with other signs either, they are those of runs of letters and of other signs, which repeat more often.
        mixes = re.compile(f"[{LETTERS}][^{LETTERS}]|[^{LETTERS} ][{LETTERS}]").search
        self._words = re.compile(
            r"(?s).+" if inner_space else r" *[^ ]+| +" if any(map(mixes, self._scores))
            else f" *[{LETTERS}]+| *[^{LETTERS} ]+| +").findall
        self._known = _Known(lambda word: array("i", self.best_pieces(word)).tobytes())
        self._follows = _Known(lambda pair: self._merged(pair[0] + pair[1]) == list(pair))

    def _merged(self, text: str) -> list[str]:
        """A short text merged step by step: always the neighbours with the best score, the first of equals."""
        parts = list(text)
        scores = [self._scores.get(a + b, NO_PIECE) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > NO_PIECE:
            i = scores.index(best)
            parts[i: i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            for at in range(max(i - 1, 0), min(i + 1, len(scores))):
                scores[at] = self._scores.get(parts[at] + parts[at + 1], NO_PIECE)
        return parts

    def best_pieces(self, text: str) -> list[int]:
        """The pieces that merging leaves of a text."""
        last: list = [("", -1)] + [None] * len(text)

        def settle(upto: int) -> None:
            """Characters up to ``upto`` that end no piece stand for themselves, as bytes."""
            for i in range(upto, 0, -1):
                if last[i] is not None:
                    break
                last[i] = (text[i - 1], -1)

        follows = self._follows
        for end, piece in self._automaton.iter(text):
            if last[end + 1] is None:
                if last[end] is None:
                    settle(end)
                before = last[end + 1 - len(piece[0])][0]
                if not before or follows[before, piece[0]]:
                    last[end + 1] = piece
        settle(len(text))
        out, at = [], len(text)
        while at:
            piece, i = last[at]
            at -= len(piece)
            out.extend([i] if i >= 0 else [self._bytes[b] for b in reversed(piece.encode())])
        return out[::-1]

    def encode(self, text: str | None) -> bytes:
        """Piece ids as 32-bit numbers; none for NULL and empty texts."""
        if len(self._known) >= CACHED_WORDS:
            self._known.clear()
        if len(self._follows) >= CACHED_WORDS:
            self._follows.clear()
        return b"".join(map(self._known.__getitem__, self._words(" " + text))) if text else b""

    def decode(self, pieces: list[int]) -> str:
        return b"".join([self._texts[i] for i in pieces])[1:].decode()


@lru_cache(maxsize=2)
def piece_coder(folder: str | None = None, name: str = "piece_bpe_32k.model") -> PieceCoder:
    """The coder of a model file in ``folder``, by default the one that TOKENIZER_DIR names; one per process."""
    return PieceCoder(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def encoded(text: Column, folder: str | None = None) -> Column:
    """The piece ids of each text; an empty list for NULL and empty texts."""
    def encode(texts: pa.Array) -> pa.Array:
        coder = piece_coder(folder)
        ids = [coder.encode(t.as_py()) for t in texts]
        offsets = np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids]))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return F.arrow_udf(encode, "array<int>")(text)


def decoded(pieces: Column, folder: str | None = None) -> Column:
    """The text of each list of piece ids."""
    def decode(lists: pa.Array) -> pa.Array:
        coder = piece_coder(folder)
        return pa.array([coder.decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in lists], pa.string())

    return F.arrow_udf(decode, "string")(pieces)
