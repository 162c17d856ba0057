"""A minimal perfect hash function for 64-bit keys (BBHash; Limasset et al., SEA 2017).

Each level is a bit array. A key that hashes to a position without colliding sets that bit, and colliding keys
move on to the next, smaller level. A key's slot is the rank of its bit: the number of set bits before it.
Lookups visit fewer than two levels on average, regardless of the number of keys.
"""

from typing import NamedTuple

import numpy as np

from filmloom.llm.arrays import lengths_to_offsets, mix64

BITS_PER_KEY = 2
WORD_BITS = 64
NO_SLOT = -1


def _hash_to_positions(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    return (mix64(keys, level) % np.uint64(num_words * WORD_BITS)).astype(np.int64)


class PerfectHash(NamedTuple):
    """All levels packed into 64-bit ``words``, with the set-bit count before each word and per-level word offsets."""

    words: np.ndarray
    bits_before: np.ndarray
    levels: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a hash function that maps ``n`` distinct keys one-to-one onto slots 0 to ``n - 1``."""
        if len(np.unique(keys)) < len(keys):
            raise ValueError("keys must be distinct")
        levels = []
        while len(keys):
            words = -(-BITS_PER_KEY * len(keys) // WORD_BITS)
            positions = _hash_to_positions(keys, len(levels), words)
            is_singleton = np.bincount(positions, minlength=words * WORD_BITS) == 1
            levels.append(np.packbits(is_singleton, bitorder="little").view("<u8"))
            keys = keys[~is_singleton[positions]]
        words = np.concatenate([np.zeros(0, "<u8"), *levels])
        bits_before = lengths_to_offsets(
            np.bitwise_count(words).astype(np.int64)
        ).astype("<u4")
        return cls(
            words,
            bits_before,
            lengths_to_offsets(np.array([len(level) for level in levels], np.int64)),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to an arbitrary slot or ``NO_SLOT``."""
        slots = np.full(len(keys), NO_SLOT)
        pending_idx = np.arange(len(keys))
        for level, (start, stop) in enumerate(zip(self.levels, self.levels[1:])):
            if not len(pending_idx):
                break
            word_idx, bit_idx = np.divmod(
                _hash_to_positions(keys[pending_idx], level, int(stop - start)),
                WORD_BITS,
            )
            words = self.words[start + word_idx]
            bit_mask = np.uint64(1) << bit_idx.astype(np.uint64)
            is_set = words & bit_mask != 0
            rank = self.bits_before[start + word_idx] + np.bitwise_count(
                words & (bit_mask - np.uint64(1))
            )
            slots[pending_idx[is_set]] = rank[is_set]
            pending_idx = pending_idx[~is_set]
        return slots
