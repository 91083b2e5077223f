"""A blocked Bloom filter stored as a DataFrame, and an exact membership test built on it.

Each value hashes to one block of eight 64-bit words and sets one bit in every word (Putze,
Sanders and Singler, 2007). Building is thus a grouped ``bit_or``, and a probe reads a single row.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from bidwright.llm.frames import unused_name
from bidwright.sources.scratch import stage

BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS
# Gives a false positive rate of about 0.1%.
BITS_PER_VALUE = 16

# Caps the broadcast bit array at 64 MiB. Larger sets get more false positives, no false negatives.
MAX_BLOCKS = 1 << 20


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter stored as its non-empty blocks (``block``, ``words``) and total block count."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(
        cls, df: DataFrame, column: str, bits_per_value: float
    ) -> "BlockedBloomFilter":
        """Build a filter from a column of distinct, non-null values."""
        n_blocks = min(
            max(math.ceil(df.count() * bits_per_value / BLOCK_BITS), 1), MAX_BLOCKS
        )
        block = _block(col(column), n_blocks).alias("block")
        words = array(*(bit_or(mask) for mask in _bit_masks(col(column))))
        return cls(stage(df.groupBy(block).agg(words.alias("words"))), n_blocks)

    def probe(self, df: DataFrame, column: str, output: str) -> DataFrame:
        """Add ``output``, which is false only if the value is null or definitely not in the set."""
        block_col = unused_name("block")
        words_col = unused_name("words")
        value = col(column)
        blocks_df = broadcast(self.blocks.toDF(block_col, words_col))
        joined_df = df.join(
            blocks_df, _block(value, self.n_blocks) == col(block_col), "left"
        )
        checks = (
            col(words_col)[i].bitwiseAND(mask) != 0
            for i, mask in enumerate(_bit_masks(value))
        )
        might_contain = reduce(
            and_, checks, value.isNotNull() & col(words_col).isNotNull()
        )
        return joined_df.withColumn(output, might_contain).drop(block_col, words_col)


def add_membership_flag(
    df: DataFrame,
    column: str,
    members: DataFrame,
    output: str,
    bits_per_value: float = BITS_PER_VALUE,
) -> DataFrame:
    """Add ``output``, an exact flag for whether ``column`` is in the one-column table ``members``.

    Only rows that pass the Bloom filter are shuffled for the hash join that removes false
    positives; adaptive query execution handles skewed keys. Null is never a member, and
    ``members`` may contain duplicates.
    """
    member_col = unused_name("member")
    members = stage(members.toDF(member_col).dropna().distinct())
    probed_df = BlockedBloomFilter.build(members, member_col, bits_per_value).probe(
        df, column, output
    )
    condition = col(column) == col(member_col)
    verified_df = probed_df.filter(col(output)).join(
        members.hint("shuffle_hash"), condition, "left"
    )
    verified_df = verified_df.withColumn(output, col(member_col).isNotNull()).drop(
        member_col
    )
    return probed_df.filter(~col(output)).union(verified_df)


def _block(value: Column, n_blocks: int) -> Column:
    return pmod(xxhash64(value), lit(n_blocks))


def _bit_masks(value: Column) -> list[Column]:
    """Return a single-bit mask per word, each positioned by six bits of a second hash."""
    hashed = xxhash64(lit("bits"), value)
    one = lit(1).cast("bigint")
    shifts = (
        shiftright(hashed, 6 * i).bitwiseAND(63).cast("int") for i in range(BLOCK_WORDS)
    )
    return [call_function("shiftleft", one, shift) for shift in shifts]
