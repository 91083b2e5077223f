"""Joins and helpers that mitigate data skew by spreading hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, struct

# Operators apply skew handling to at most this many of the largest keys, which bounds what they
# collect and broadcast. Any other key is processed unsplit, and accounts for under 1/MAX_HOT_KEYS
# of the work.
MAX_HOT_KEYS = 50_000


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with one row per key, allowing Spark to split hot keys.

    Adaptive query execution splits a skewed join only if both sides come straight from a shuffle
    and nothing downstream relies on its partitioning. A plain join to a ``groupBy`` result reuses
    that aggregation's shuffle and so is never split. Null-safe equality hashes the keys
    differently, which forces the join to use its own shuffles. It also means that null keys match:
    filter them out of ``lookup_df`` if they must not. Spark still broadcasts a small lookup table.
    """
    aliases = {key: f"_table_{key}" for key in on}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores ahead of costly per-row work if it has too few splits."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so that they are evaluated only once.

    Catalyst inlines a projected expression into any filter that it pushes below the projection,
    but does not do so for the output of a generator.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(fields)))
