"""Join a corpus to a lookup table that matches only some rows, without shuffling the rest."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, coalesce, col, count, lit

from bidwright.llm.bloom import (
    BITS_PER_VALUE,
    BLOCK_BITS,
    MAX_BLOCKS,
    BlockedBloomFilter,
)
from bidwright.llm.frames import unused_name

BROADCAST_ENTRIES_KEY = "spark.bidwright.broadcastEntries"

# Below four bits per key, the largest Bloom filter has too many false positives to justify a scan.
MAX_FILTERED_KEYS = MAX_BLOCKS * BLOCK_BITS // 4


def sparse_join(
    df: DataFrame,
    join_key: str,
    lookup_df: DataFrame,
    how: Literal["inner", "left", "left_anti"],
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Join ``prepare(df)`` on ``join_key`` to the first column of a staged ``lookup_df``.

    The lookup key column is dropped from the result. ``lookup_df`` must have one row per key, and
    its values must be of bounded size or arrays of such values. A small table is broadcast. For a
    larger one, a Bloom filter of its keys is broadcast and only rows that pass it are shuffled. A
    table that would saturate the filter falls back to a sort-merge join. All three strategies
    return the same rows, and null keys never match.

    ``prepare`` is an expensive row-wise transformation that must not modify ``join_key``. It runs
    after the Bloom filter splits the rows and before any shuffle, so it is applied once per row
    even when ``df`` is scanned twice.
    """
    lookup_key = unused_name("key")
    might_match_col = unused_name("possible")
    lookup_df = lookup_df.toDF(lookup_key, *lookup_df.columns[1:])

    def prepare_and_join(left: DataFrame, right: DataFrame) -> DataFrame:
        # Catalyst would push a native anti-join below the filter, which would shuffle every row.
        joined_df = prepare(left).join(
            right, col(join_key) == col(lookup_key), how.removesuffix("_anti")
        )
        if how == "left_anti":
            return joined_df.filter(col(lookup_key).isNull()).drop(*right.columns)
        return joined_df.drop(lookup_key)

    n_keys, n_entries = _size(lookup_df)
    if n_entries <= _get_broadcast_threshold(df.sparkSession):
        return prepare_and_join(df, broadcast(lookup_df))
    if n_keys > MAX_FILTERED_KEYS:
        return prepare_and_join(df, lookup_df.hint("merge"))

    probed_df = BlockedBloomFilter.build(lookup_df, lookup_key, BITS_PER_VALUE).probe(
        df, join_key, might_match_col
    )
    joined_candidates_df = prepare_and_join(
        probed_df.filter(col(might_match_col)).drop(might_match_col),
        lookup_df.hint("merge"),
    )
    if how == "inner":
        return joined_candidates_df
    unmatched_df = prepare(
        probed_df.filter(~col(might_match_col)).drop(might_match_col)
    )
    return joined_candidates_df.unionByName(unmatched_df, allowMissingColumns=True)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum number of entries (rows plus array elements) in a broadcast table."""
    return int(spark.conf.get(BROADCAST_ENTRIES_KEY, "1000000"))


def _size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the entry count (rows plus array elements)."""
    array_cols = [name for name, dtype in df.dtypes if dtype.startswith("array")]
    entries_per_row = sum(
        (coalesce(array_size(name), lit(0)) for name in array_cols), lit(1)
    )
    n_rows, n_entries = df.agg(count("*"), F.sum(entries_per_row)).first()
    return n_rows, n_entries or 0
