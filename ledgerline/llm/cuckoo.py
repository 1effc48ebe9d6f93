"""A cuckoo filter over 64-bit keys, worked on with whole arrays at once.

Each key has a 16-bit mark and two buckets of four slots that may hold it. A
full pair of buckets pushes an old mark to its other bucket. Marks can be taken
out again, so a filter follows deletions; a key that was never added is
reported as present in about one of 8,000 cases.
"""

from __future__ import annotations

import numpy as np

from ledgerline.llm.packed import mix

SLOTS = 4
FILL = 0.8
MAX_MOVES = 400


class CuckooFilter:
    def __init__(self, slots: np.ndarray):
        self.slots = slots  # (buckets, SLOTS) of marks; 0 is free

    @classmethod
    def sized_for(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, keys) / (SLOTS * FILL)))))
        return cls(np.zeros((buckets, SLOTS), dtype=np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.slots.tobytes()

    def has_room(self, keys: int) -> bool:
        return np.count_nonzero(self.slots) + keys <= self.slots.size * FILL

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        h = mix(keys ^ np.uint64(0xA0761D6478BD642F))
        marks = np.maximum(h & np.uint64(0xFFFF), np.uint64(1)).astype(np.uint16)
        first = (h >> np.uint64(16)).astype(np.int64) & (len(self.slots) - 1)
        return marks, first, self._other(marks, first)

    def _other(self, marks: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(marks.astype(np.uint64)).astype(np.int64) & (len(self.slots) - 1))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(keys)
        return ((self.slots[first] == marks[:, None]) | (self.slots[second] == marks[:, None])).any(axis=1)

    def add(self, keys: np.ndarray) -> None:
        """Add distinct keys; the caller sees to it that there is room."""
        marks, bucket, other = self._places(keys)
        for move in range(MAX_MOVES):
            for choice in (0, 1):
                left = self._fill(marks, (bucket, other)[choice])
                marks, bucket, other = marks[left], bucket[left], other[left]
            if not len(marks):
                return
            # Push out one mark of each full bucket and find it a place in the next round.
            full, at = np.unique(bucket, return_index=True)
            out = self.slots[full, move % SLOTS].copy()
            self.slots[full, move % SLOTS] = marks[at]
            marks[at], bucket[at], other[at] = out, self._other(out, full), full
        raise OverflowError("cuckoo filter is full")

    def _fill(self, marks: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        """Put marks into free slots of their buckets; which ones are left over."""
        left = np.ones(len(marks), dtype=bool)
        for slot in range(SLOTS):
            waiting = np.flatnonzero(left)
            waiting = waiting[self.slots[bucket[waiting], slot] == 0]
            _, at = np.unique(bucket[waiting], return_index=True)
            self.slots[bucket[waiting[at]], slot] = marks[waiting[at]]
            left[waiting[at]] = False
        return left

    def remove(self, keys: np.ndarray) -> None:
        """Take out distinct keys that were added before."""
        for mark, first, second in zip(*self._places(keys)):
            for bucket in (first, second):
                at = np.flatnonzero(self.slots[bucket] == mark)
                if len(at):
                    self.slots[bucket, at[0]] = 0
                    break
