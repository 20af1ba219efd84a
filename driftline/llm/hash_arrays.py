"""Hash tables from 64-bit keys to numeric values, backed by sorted arrays for vectorized lookups."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

# 2^64 divided by the golden ratio. It is odd, so multiplying by it never makes two keys collide.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15).view(np.int64)

HashArrays = tuple[np.ndarray, dict[str, np.ndarray]]


def mix_hash(keys: np.ndarray) -> np.ndarray:
    """Hash each key so that every output bit depends on all input bits."""
    mixed = keys * MULTIPLIER
    mixed = (mixed ^ ((mixed >> 32) & 0xFFFFFFFF)) * MULTIPLIER
    return mixed ^ ((mixed >> 32) & 0xFFFFFFFF)


def sort_by_hash(keys: np.ndarray, values: Mapping[str, np.ndarray]) -> HashArrays:
    """Build the `SortedHashTable` arguments for distinct `keys`, as plain arrays that can be broadcast.

    Each array ends with a sentinel entry that terminates probing and gives missing keys the value zero.
    """
    hashes = keys * MULTIPLIER
    order = np.argsort(hashes)
    sorted_values = {
        name: np.insert(column[order], len(keys), 0, axis=0)
        for name, column in values.items()
    }
    return np.append(hashes[order], np.iinfo(np.int64).max), sorted_values


class SortedHashTable:
    """Lookup table over sorted hashes. Hashes are uniform, so the high bits locate an entry within a probe or two."""

    def __init__(self, hashes: np.ndarray, values: Mapping[str, np.ndarray]) -> None:
        self.values = values
        self._hashes = hashes
        self._bits = len(hashes).bit_length() + 1
        bucket_sizes = np.bincount(self._bucket(hashes) + 1, minlength=1 << self._bits)
        self._starts = np.cumsum(bucket_sizes, dtype=np.int32)

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self._bits)) + (1 << (self._bits - 1))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index into `values`, or -1 if the key is missing."""
        query_hashes = keys * MULTIPLIER
        indices = self._starts[self._bucket(query_hashes)].astype(np.int64)
        pending = np.flatnonzero(self._hashes[indices] != query_hashes)
        while pending.size:
            is_missing = self._hashes[indices[pending]] > query_hashes[pending]
            indices[pending[is_missing]] = -1
            pending = pending[~is_missing]
            indices[pending] += 1
            pending = pending[self._hashes[indices[pending]] != query_hashes[pending]]
        return indices


def build_hash_index(keys: np.ndarray) -> SortedHashTable:
    """Build a table whose `no` value is each key's one-based position in `keys`."""
    return SortedHashTable(*sort_by_hash(keys, {"no": np.arange(1, len(keys) + 1)}))
