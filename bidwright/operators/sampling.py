"""Deterministic samples, splits and folds of exact size."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftright

from bidwright.functions.draws import (
    HASH_BITS,
    digest_to_fraction,
    hash_to_integer,
    seeded_md5,
    hash_to_uniform,
)
from bidwright.operators.running import (
    count_preceding,
    count_in_group,
    with_running_aggregates,
)
from bidwright.session import get_slice_rows

HISTOGRAM_BITS = 13


def exact_sample(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Sample exactly ``fraction`` of the rows, rounded to the nearest row.

    The sample is the rows with the smallest seeded hashes. Histograms of the hashes narrow down
    the cutoff, so only the few rows near it are sorted and the rest are never shuffled.
    ``df`` must be unique on ``keys`` and should be staged.
    """
    hashed = df.withColumn("_draw", hash_to_integer(keys, seed, "sample"))
    total = df.count()
    rows_needed = math.floor(total * Fraction(str(fraction)) + Fraction(1, 2))
    boundary_df = hashed
    count = total
    lower_bound = 0
    bits = HASH_BITS
    while bits and count > get_slice_rows(df.sparkSession):
        bits = max(bits - HISTOGRAM_BITS, 0)
        histogram = boundary_df.groupBy(shiftright("_draw", bits)).count().collect()
        for bucket, count in sorted(histogram):
            lower_bound = bucket << bits
            if count >= rows_needed:
                break
            rows_needed -= count
        boundary_df = hashed.filter(
            f"_draw >= {lower_bound} AND _draw < {lower_bound + (1 << bits)}"
        )
    boundary_sample = boundary_df.orderBy("_draw", *keys).limit(rows_needed)
    return (
        hashed.filter(f"_draw < {lower_bound}")
        .unionByName(boundary_sample)
        .drop("_draw")
    )


def stratified_split(
    df: DataFrame,
    stratum_col: str,
    keys: Sequence[str],
    test_fraction: float,
    min_rows: int,
    seed: int,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Drop strata with fewer than ``min_rows`` rows and add a ``split`` of 'train' or 'test'.

    In each stratum, the ``test_fraction`` of rows (rounded up) with the smallest MD5 hashes are
    'test'. ``df`` should be staged unless stratum ``sizes`` are given; see
    ``with_running_aggregates``.
    """
    test_ratio = Fraction(test_fraction).limit_denominator(1_000_000)
    digest = seeded_md5(keys, seed)
    ranked = with_running_aggregates(
        df,
        [stratum_col],
        [digest, *keys],
        {"_before": count_preceding(), "_size": count_in_group()},
        share=digest_to_fraction(digest),
        sizes=sizes,
        shuffle_first=True,
    )
    is_test = f"_before * {test_ratio.denominator} < _size * {test_ratio.numerator}"
    return ranked.filter(f"_size >= {min_rows}").selectExpr(
        "* EXCEPT (_before, _size)", f"IF({is_test}, 'test', 'train') AS split"
    )


def assign_stratified_folds(
    df: DataFrame,
    stratum_cols: Sequence[str],
    keys: Sequence[str],
    num_folds: int,
    seed: int,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add ``fold``, assigned round-robin in a seeded random order within each stratum.

    A stratum's folds differ in size by at most one row. ``df`` should be staged unless stratum
    ``sizes`` are given; see ``with_running_aggregates``.
    """
    ranked = with_running_aggregates(
        df.withColumn("_draw", hash_to_uniform(keys, seed, "fold")),
        stratum_cols,
        ["_draw", *keys],
        {"_before": count_preceding()},
        share=col("_draw"),
        sizes=sizes,
    )
    return ranked.selectExpr(
        "* EXCEPT (_draw, _before)", f"int(_before % {num_folds}) AS fold"
    )
