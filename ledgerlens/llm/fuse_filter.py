"""Static binary-fuse filters: approximate key sets of about nine bits a key.

A filter is built once over distinct 64-bit keys and never changes.  It
answers "maybe" for every key it holds and for one in 256 others.  Each key
maps to one slot in each of three neighbouring segments, and the slots'
fingerprints XOR to the key's own (Graf and Lemire, 2022).
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from .words import mix


class FuseFilter(NamedTuple):
    seed: int
    segment: int
    prints: np.ndarray


def _slots(keys: np.ndarray, seed: int, segment: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots of each key, and its fingerprint."""
    value = mix(keys + np.uint64(seed))
    first = ((value >> np.uint64(32)) * np.uint64(length - 2 * segment) >> np.uint64(32)).astype(np.int64)
    inner = segment - 1
    second = (first + segment) ^ ((value >> np.uint64(18)).astype(np.int64) & inner)
    third = (first + 2 * segment) ^ (value.astype(np.int64) & inner)
    return np.array([first, second, third]), (value ^ (value >> np.uint64(41))).astype(np.uint8)


def build(keys: np.ndarray) -> FuseFilter:
    """A filter of the given distinct unsigned 64-bit keys; there may be none."""
    count = len(keys)
    size = max(count, 2)
    segment = 2 ** max(2, math.floor(math.log(size) / math.log(3.33) + 2.25))
    room = size * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(size))
    for seed in range(1, 1000):
        length = (max(1, math.ceil(room * (1 + 0.02 * (seed // 4)) / segment) - 2) + 2) * segment
        slots, prints = _slots(keys, seed, segment, length)
        order = _peel(slots, length)
        if order is not None:
            table = np.zeros(length, np.uint8)
            for peeled, own in reversed(order):
                table[own] = prints[peeled] ^ np.bitwise_xor.reduce(table[slots[:, peeled]], axis=0)
            return FuseFilter(seed, segment, table)
    raise ValueError("the keys are not distinct")


def _peel(slots: np.ndarray, length: int) -> list | None:
    """Keys in rounds, each with a slot that no key of its own or a later round shares; None if some remain."""
    load = np.bincount(slots.reshape(-1), minlength=length)
    owner = np.zeros(length, np.int64)  # the sum of the keys at a slot: of a single one, the key itself
    for row in slots:
        np.add.at(owner, row, np.arange(slots.shape[1]))
    order, left, free = [], slots.shape[1], np.flatnonzero(load == 1)
    while len(free):
        peeled, at = np.unique(owner[free], return_index=True)
        order.append((peeled, free[at]))
        left -= len(peeled)
        touched = slots[:, peeled]
        for row in touched:
            np.subtract.at(load, row, 1)
            np.subtract.at(owner, row, peeled)
        free = np.unique(touched[load[touched] == 1])
    return None if left else order


def maybe_in(keys: np.ndarray, table: FuseFilter) -> np.ndarray:
    """Whether each key may be in the filter; False is certain."""
    slots, prints = _slots(keys, table.seed, table.segment, len(table.prints))
    return np.bitwise_xor.reduce(table.prints[slots], axis=0) == prints
