"""A blocked Bloom filter of bounded size, built by Spark and tested in tasks.

Each key sets four bits inside one 256-bit block, so a test touches a single
cache line. The greatest number of blocks is a parameter and bounds what is sent to
the driver and to each task, however many keys there are: more keys only mean
more false hits, which an exact join behind the filter removes. For fewer keys
the filter is folded to a smaller one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.storage import shuffles_removed

# 2^16 blocks of 32 bytes: 2 MB, under 1 % false hits up to 1.4 million keys.
BLOCK_BITS = 16
# A filter is folded while fewer of its bits are set: then at most twice as many are,
# and one key in 600 is a false hit.
FOLDED_BELOW = 0.1


class BlockedBloom:
    """``words`` has four 64-bit words per block."""

    def __init__(self, words: np.ndarray):
        self.words = words

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """For each 64-bit key whether it may have been added (never wrongly no)."""
        keys = keys.astype(np.int64, copy=False).view(np.uint64)
        block = (keys >> np.uint64(24)) & np.uint64(len(self.words) - 1)
        found = np.ones(len(keys), bool)
        for i in range(4):
            bit = (keys >> np.uint64(6 * i)) & np.uint64(63)
            found &= (self.words[block, i] >> bit) & np.uint64(1) == 1
        return found


def build_bloom(keys: DataFrame, column: str, block_bits: int = BLOCK_BITS) -> BlockedBloom:
    """The filter of a column of well-mixed 64-bit hashes.

    Spark ORs the bits of each block; at most ``2 ** block_bits`` rows of five
    numbers reach the driver. Null keys are skipped.
    """
    block = F.expr(f"shiftrightunsigned(`{column}`, 24) & {(1 << block_bits) - 1}L")
    bits = [F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(`{column}`, {6 * i}) & 63 as int))")) for i in range(4)]
    with shuffles_removed(keys.sparkSession):
        rows = keys.where(F.col(column).isNotNull()).groupBy(block.alias("block")).agg(*bits).toArrow()
    words = np.zeros((1 << block_bits, 4), np.int64)
    at = rows.column(0).to_numpy()
    for i in range(4):
        words[at, i] = rows.column(i + 1).to_numpy()
    while len(words) > 1 << BLOCK_BITS and np.bitwise_count(words.view(np.uint64)).mean() < 64 * FOLDED_BELOW:
        # A key's block in the smaller filter is given by the lower bits of its block here.
        words = words[: len(words) // 2] | words[len(words) // 2 :]
    return BlockedBloom(words.view(np.uint64))
