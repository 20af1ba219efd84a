"""A size-bounded Bloom filter for dropping keys that are absent from a table before a shuffle.

There are no false negatives. The false positive rate rises as the filter fills, which affects performance only.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftright

_MAX_BLOCKS = 1 << 20
_KEYS_PER_BLOCK = 3
# Three 6-bit fields of the key each select one bit in a 64-bit block. The higher bits select the block.
_BIT_SHIFTS, _BLOCK_SHIFT = (0, 6, 12), 18


def broadcast_key_filter(keys: DataFrame) -> Broadcast[np.ndarray]:
    """Build and broadcast a Bloom filter from materialized rows whose `key` is a uniformly distributed 64-bit hash."""
    n_blocks = min(_MAX_BLOCKS, 1 << (keys.count() // _KEYS_PER_BLOCK).bit_length())
    block_index = (
        shiftright("key", _BLOCK_SHIFT).bitwiseAND(n_blocks - 1).alias("block")
    )
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
    )
    nonzero_blocks = (
        keys.groupBy(block_index).agg(bit_or(bitmask).alias("bits")).toArrow()
    )
    blocks = np.zeros(n_blocks, np.int64)
    blocks[nonzero_blocks["block"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(blocks)


def might_contain(blocks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that may be in the filter."""
    bitmasks = reduce(
        np.bitwise_or, (1 << ((keys >> shift) & 63) for shift in _BIT_SHIFTS)
    )
    return (blocks[(keys >> _BLOCK_SHIFT) & (len(blocks) - 1)] & bitmasks) == bitmasks
