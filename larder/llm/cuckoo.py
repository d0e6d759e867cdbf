"""A cuckoo filter over 64-bit hashes: set membership in two bytes a member,
with deletions. It may say yes to a stranger, never no to a member."""

from __future__ import annotations

import numpy as np

SLOTS = 4
ROUNDS = 200


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return x ^ (x >> np.uint64(27))


class CuckooFilter:
    """``table[bucket, slot]`` holds 16-bit fingerprints, 0 for a free slot. A
    fingerprint may lie in either of two buckets, and each follows from the
    other and the fingerprint, so members can be moved and removed without
    their hashes. Members must be distinct."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def build(cls, hashes: np.ndarray) -> CuckooFilter:
        """A filter of ``hashes``, at most about 80 % full."""
        buckets = 1 << max(2, int(np.ceil(np.log2(max(len(hashes), 1) / (0.8 * SLOTS) + 1))))
        while True:
            made = cls(np.zeros((buckets, SLOTS), np.uint16))
            if made.insert(hashes):
                return made
            buckets *= 2

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = _mix(hashes.astype(np.uint64))
        mark = (mixed >> np.uint64(48)).astype(np.uint16)
        return np.where(mark == 0, np.uint16(1), mark), (mixed & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, mark: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ (_mix(mark.astype(np.uint64) + np.uint64(0x5BD1)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def insert(self, hashes: np.ndarray) -> bool:
        """Add members all at once; False when the filter is too full, after
        which it must be built anew."""
        mark, bucket = self._places(hashes)
        for turn in range(ROUNDS):
            for slot in range(SLOTS):
                free = np.flatnonzero(self.table[bucket, slot] == 0)
                _, first = np.unique(bucket[free], return_index=True)
                taken = free[first]
                self.table[bucket[taken], slot] = mark[taken]
                left = np.ones(len(mark), bool)
                left[taken] = False
                mark, bucket = mark[left], bucket[left]
            if not len(mark):
                return True
            if turn % 2 == 0:
                bucket = self._other(mark, bucket)
                continue
            # Both buckets are full: one newcomer a bucket throws a member out.
            _, first = np.unique(bucket, return_index=True)
            slot = (mark[first].astype(np.int64) + turn) % SLOTS
            thrown = self.table[bucket[first], slot]
            self.table[bucket[first], slot] = mark[first]
            mark[first] = thrown
            bucket = self._other(mark, bucket)
        return False

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        mark, bucket = self._places(hashes)
        other = self._other(mark, bucket)
        return (self.table[bucket] == mark[:, None]).any(1) | (self.table[other] == mark[:, None]).any(1)

    def remove(self, hashes: np.ndarray) -> None:
        """Take out members. Only hashes that were inserted may be given."""
        for mark, bucket in zip(*self._places(hashes), strict=True):
            for at in (bucket, int(self._other(np.array([mark]), np.array([bucket]))[0])):
                slot = np.flatnonzero(self.table[at] == mark)
                if len(slot):
                    self.table[at, slot[0]] = 0
                    break

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())
