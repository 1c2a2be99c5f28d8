"""A minimal perfect hash: distinct numbers to 0..n-1 without gaps."""

from __future__ import annotations

import numpy as np

#: Slots per waiting key and level; more slots mean fewer levels and a larger table.
_ROOM = 2


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(2 * level + 1)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers the given distinct keys.

    Each level has slots for all keys that still wait. A key that has its slot
    to itself stays there; the others go on to the next level. A key's number
    is the count of taken slots before its own. The keys are kept in the order
    of their numbers, so that a number that was never given is recognised.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        waiting, placed = keys.astype(np.uint64), [np.zeros(0, np.uint64)]
        taken = 0
        while len(waiting):
            size = _ROOM * len(waiting)
            slots = _slots(waiting, len(self.levels), size)
            alone = np.bincount(slots, minlength=size) == 1
            number = np.where(alone, np.cumsum(alone) - 1 + taken, -1).astype(np.int32)
            stays = alone[slots]
            placed.append(waiting[stays][np.argsort(slots[stays])])
            self.levels.append(number)
            taken += int(alone.sum())
            waiting = waiting[~stays]
        self.keys = np.concatenate(placed)

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of every key; -1 for a key that was not given."""
        keys = keys.astype(np.uint64)
        found, waiting = np.full(len(keys), -1), np.arange(len(keys))
        for level, number in enumerate(self.levels):
            here = number[_slots(keys[waiting], level, len(number))]
            found[waiting[here >= 0]] = here[here >= 0]
            waiting = waiting[here < 0]
        right = found >= 0
        right[right] = self.keys[found[right]] == keys[right]
        return np.where(right, found, -1)
