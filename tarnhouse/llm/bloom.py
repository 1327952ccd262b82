"""A size-limited Bloom filter, built with Spark and probed with NumPy."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    lit,
    shiftright,
    shiftrightunsigned,
)

# Cap the filter at 2^23 64-bit words (64 MB), regardless of how many hashes are inserted.
MAX_ADDRESS_BITS = 23
# The high bits of a hash select a word; the 6-bit groups at these offsets select the bits within that word.
_SHIFTS = (0, 6, 12, 18)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter for well-mixed 64-bit hashes: no false negatives, and 1 in 10,000 false positives until full."""

    words: np.ndarray
    address_bits: int

    @classmethod
    def of(
        cls, df: DataFrame, column: str, max_address_bits: int = MAX_ADDRESS_BITS
    ) -> "BloomFilter":
        """Build a filter from a column of hashes."""
        address_bits = min(df.count().bit_length() + 1, max_address_bits)
        one = lit(1).cast("long")
        bit_positions = [
            shiftright(column, shift).bitwiseAND(63).cast("int") for shift in _SHIFTS
        ]
        mask = reduce(
            Column.bitwiseOR,
            [call_function("shiftleft", one, position) for position in bit_positions],
        )
        address = shiftrightunsigned(column, 64 - address_bits).alias("address")
        nonzero_words = df.groupBy(address).agg(bit_or(mask).alias("bits")).toArrow()
        words = np.zeros(1 << address_bits, np.int64)
        words[nonzero_words["address"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint64), address_bits)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each unsigned hash for membership. False means it is definitely not in the set."""
        masks = reduce(
            np.bitwise_or, (np.uint64(1) << (hashes >> shift & 63) for shift in _SHIFTS)
        )
        return self.words[hashes >> 64 - self.address_bits] & masks == masks
