"""A minimal perfect hash over 128-bit keys, and a count table indexed by it.

Implements Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017).
Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys are
rehashed into a smaller array at the next level. A key's slot is its rank: the number of set bits
before its own. This takes about 3.3 bits per key. Each key is a row of two uint64 values.
"""

from typing import NamedTuple

import numpy as np

from tillmark.llm.arrays import mix64, lengths_to_offsets

_BITS_PER_PENDING_KEY = 2


class PerfectHash(NamedTuple):
    """A one-to-one mapping from a fixed set of ``n`` keys to ``0 .. n - 1``."""

    level_offsets: np.ndarray
    words: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash from ``keys``, which must be distinct."""
        levels = []
        while len(keys):
            size = 64 * -(-_BITS_PER_PENDING_KEY * len(keys) // 64)
            bit_indices = _hash_to_slots(keys, len(levels), size)
            is_unique = np.bincount(bit_indices, minlength=size) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[bit_indices]]
        words = np.concatenate([np.empty(0, "<u8"), *levels])
        return cls.of(lengths_to_offsets([len(level) for level in levels]), words)

    @classmethod
    def of(cls, level_offsets: np.ndarray, words: np.ndarray) -> "PerfectHash":
        """Create a hash from its bit arrays. Ranks are derived from the bits, not serialized."""
        return cls(level_offsets, words, lengths_to_offsets(np.bitwise_count(words)))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, n_words in enumerate(np.diff(self.level_offsets)):
            bit_indices = _hash_to_slots(keys[pending], level, 64 * int(n_words))
            word_indices = self.level_offsets[level] + bit_indices // 64
            bit_masks = np.uint64(1) << (bit_indices % 64).astype(np.uint64)
            found = (self.words[word_indices] & bit_masks) > 0
            rank_in_word = np.bitwise_count(
                self.words[word_indices] & (bit_masks - np.uint64(1))
            )
            slots[pending[found]] = (self.ranks[word_indices] + rank_in_word)[found]
            pending = pending[~found]
        return slots


class CountTable(NamedTuple):
    """A key-to-count lookup table that stores only each key's second half, as a fingerprint."""

    index: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> "CountTable":
        """Build the table, capping counts at the maximum uint32 value."""
        index = PerfectHash.build(keys)
        order = np.argsort(index.slots(keys))
        return cls(
            index, keys[order, 1], np.minimum(counts[order], 2**32 - 1).astype("<u4")
        )

    def to_bytes(self) -> list[bytes]:
        """Serialize the table to the four buffers that :meth:`from_bytes` expects."""
        arrays = (
            self.index.level_offsets,
            self.index.words,
            self.fingerprints,
            self.counts,
        )
        return [array.tobytes() for array in arrays]

    @classmethod
    def from_bytes(cls, buffers: list[bytes]) -> "CountTable":
        dtypes = "<i8", "<u8", "<u8", "<u4"
        level_offsets, words, fingerprints, counts = map(np.frombuffer, buffers, dtypes)
        return cls(PerfectHash.of(level_offsets, words), fingerprints, counts)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the count for each key, or 0 for an unknown key."""
        slots = self.index.slots(keys)
        counts = np.zeros(len(keys), np.int64)
        matches = np.flatnonzero(slots >= 0)
        matches = matches[self.fingerprints[slots[matches]] == keys[matches, 1]]
        counts[matches] = self.counts[slots[matches]]
        return counts


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        mix64(mix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1]) % np.uint64(size)
    ).astype(np.int64)
