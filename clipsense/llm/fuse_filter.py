"""Static binary-fuse filters: a byte or so for each key tells whether a key may be in a set.

Layout and hashing follow Graf and Lemire, "Binary Fuse Filters: Fast and
Smaller Than Xor Filters" (2022).
"""

from __future__ import annotations

from itertools import count
from math import ceil, floor, log
from typing import NamedTuple

import numpy as np


class FuseFilter(NamedTuple):
    """A filter that never misses a key of its set and takes about 1 in 256 other keys for one."""

    seed: int
    segment: int
    slots: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.slots):
            return np.zeros(len(keys), bool)
        places, marks = places_of(keys, self.seed, self.segment, len(self.slots))
        return np.bitwise_xor.reduce(self.slots[places], axis=0) == marks


def places_of(keys: np.ndarray, seed: int, segment: int, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots of each key, in neighbouring segments, and the byte that they add up to."""
    h = keys.astype(np.uint64) + np.uint64(seed)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h = (h ^ (h >> np.uint64(33))) * np.uint64(factor)
    h ^= h >> np.uint64(33)
    first = (h >> np.uint64(32)) * np.uint64(slots - 2 * segment) >> np.uint64(32)
    inside = np.uint64(segment - 1)
    second = first + np.uint64(segment) ^ (h >> np.uint64(18)) & inside
    third = first + np.uint64(2 * segment) ^ h & inside
    return np.stack([first, second, third]).astype(np.int64), (h ^ h >> np.uint64(32)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> FuseFilter:
    """A filter over 64-bit keys; repeated keys count once.

    A key that is alone in one of its slots can be given any mark there, so such
    keys are set aside, all of one pass together, which leaves others alone in
    theirs. Marks are then written in reverse. With an unlucky seed some keys
    stay entangled, and the next seed is tried.
    """
    keys = np.unique(keys)
    if not len(keys):
        return FuseFilter(0, 4, np.zeros(0, np.uint8))
    size = log(max(2, len(keys)))
    segment = 1 << min(18, max(2, floor(size / log(3.33) + 2.25)))
    wanted = len(keys) * max(1.125, 0.875 + 0.25 * log(1e6) / size)
    slots = (max(1, ceil(wanted / segment) - 2) + 2) * segment
    for seed in count():
        places, marks = places_of(keys, seed, segment, slots)
        users = np.bincount(places.ravel(), minlength=slots)
        owner = np.zeros(slots, np.int64)
        np.bitwise_xor.at(owner, places, np.arange(len(keys)))
        passes, left = [], len(keys)
        alone = np.flatnonzero(users == 1)
        while len(alone):
            rows, at = np.unique(owner[alone], return_index=True)
            passes.append((rows, alone[at]))
            left -= len(rows)
            freed = places[:, rows]
            np.subtract.at(users, freed, 1)
            np.bitwise_xor.at(owner, freed, rows)
            freed = np.unique(freed)
            alone = freed[users[freed] == 1]
        if not left:
            break
    table = np.zeros(slots, np.uint8)
    for rows, own in reversed(passes):
        table[own] = marks[rows] ^ np.bitwise_xor.reduce(table[places[:, rows]], axis=0)
    return FuseFilter(seed, segment, table)
