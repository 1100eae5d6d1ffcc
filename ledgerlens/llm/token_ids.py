"""Token ids of whole texts by a word-level BPE tokenizer file, with each distinct word encoded once.

White space never joins tokens in this kind of vocabulary, so the ids of a
text are those of its words in order.  A process keeps the words it has met in
a table of bounded size.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

CACHED_WORDS = 400_000
# Words of these characters need no Unicode normalisation, and lower-casing keeps their length.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


class WordTokenizer:
    """``ids(text)``: the little-endian unsigned 32-bit ids of a text, without special tokens added."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._words: dict[bytes, bytes] = {}
        self._parts: dict[str, bytes] = {}
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters = {c: level.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}

    def ids(self, text: str | None) -> bytes:
        data, known = (text or "").encode(), self._words
        found = data.lower().split()
        if b"<|" in data:  # a special token counts only as it is written
            found = [w if b"<|" in w else w.lower() for w in data.split()]
        try:
            return b"".join([known[w] for w in found])
        except KeyError:
            out = []
            for word in found:
                if (own := known.get(word)) is None:
                    if len(known) >= CACHED_WORDS:
                        known.clear()
                    own = known[word] = self._encode(word.decode())
                out.append(own)
            return b"".join(out)

    def _encode(self, word: str) -> bytes:
        """A word with special tokens or unusual characters takes the tokenizer's full course."""
        if "<|" in word or not _PLAIN.fullmatch(word):
            return np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join([self._part(x) for x in _PARTS.findall(word.lower())])

    def _part(self, part: str) -> bytes:
        own = self._parts.get(part)
        if own is None:
            if len(self._parts) >= CACHED_WORDS:
                self._parts.clear()
            tokens = self._model.tokenize(part.translate(self._letters))
            own = self._parts[part] = np.array([t.id for t in tokens], "<u4").tobytes()
        return own


@lru_cache(maxsize=2)
def word_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> WordTokenizer:
    """The tokenizer of a file in ``folder``, by default the one that TOKENIZER_DIR names; one per process."""
    return WordTokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
