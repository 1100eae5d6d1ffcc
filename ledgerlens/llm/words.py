"""Words and their hashes for whole Arrow batches of texts, in numpy.

A word is a run of bytes other than ASCII white space (space and the codes 9
to 13).  Each word gets a 64-bit hash, so that later steps sort, compare and
count numbers instead of strings.  All functions take whole texts of any
length; NULL counts as the empty text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWERED = np.arange(256)
_LOWERED[65:91] += 32


class Words(NamedTuple):
    """The words of a batch in order: hash, index of the text, first and past-the-end byte."""

    hash: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def mix(value: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    for _ in range(2):
        value = (value ^ (value >> np.uint64(32))) * _FACTOR
    return value ^ (value >> np.uint64(32))


def powers(count: int) -> np.ndarray:
    """1, b, b^2, ... modulo 2^64."""
    out = np.full(max(1, count), BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a batch and the offsets at which its texts begin and end."""
    filled = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset: filled.offset + len(filled) + 1]
    if not len(filled) or filled.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(filled) + 1, np.int64)
    return np.frombuffer(filled.buffers()[2], np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array, lower: bool) -> Words:
    """All words of a batch; ``lower`` makes A-Z equal to a-z in the hashes."""
    data, offsets = text_bytes(texts)
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)  # a text begins here
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    if not len(start):
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), none, none, none, data, offsets)
    length = end - start
    first = np.cumsum(length) - length
    values = (_BYTE_VALUES[_LOWERED] if lower else _BYTE_VALUES)[data[inside]]
    values *= powers(int(length.max()))[np.arange(len(values)) - np.repeat(first, length)]
    return Words(mix(np.add.reduceat(values, first)), np.searchsorted(offsets, start, "right") - 1, start, end,
                 data, offsets)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` successive words of one text; none if it is shorter."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:count].copy()
    for i in range(1, size):
        out *= BASE
        out += hashes[i: i + count]
    return mix(out)


def slices(texts: pa.Array, size: int = 4 << 20, row_size: int = 0):
    """Ranges (start, stop) of about ``size`` bytes, so that memory stays bounded; each row adds ``row_size``."""
    length = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + row_size
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(length) // size)) + 1).tolist(), len(texts)]
    return [(a, b) for a, b in zip(cuts[:-1], cuts[1:]) if b > a]
