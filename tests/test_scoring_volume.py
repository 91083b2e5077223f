"""Tests for how large recommender models and features are distributed to scoring tasks."""

import json

import pyarrow as pa
from pyspark.sql.functions import transform
from bidwright.operators.pairing import tiled_product
from bidwright.sources.scratch import stage
from tests.support import get_shuffle_columns, to_sorted_tuples


def test_joining_labels_does_not_reshuffle_factors(spark, as_if_huge):
    def compute_outer_product(left_factors, right_factors):
        return transform(
            left_factors, lambda x: transform(right_factors, lambda y: x * y)
        )

    left_df = stage(
        spark.range(9).selectExpr("'a' AS code", "id AS supplier", "id + 1 AS factor")
    )
    right_df = stage(
        spark.range(7).selectExpr("'a' AS code", "id AS purchase", "id + 2 AS factor")
    )
    labels_df = spark.range(5).selectExpr(
        "'a' AS code", "id AS supplier", "id AS purchase", "id < 2 AS mark"
    )
    pairs_df = tiled_product(
        left_df,
        right_df,
        "code",
        "supplier",
        "purchase",
        stage(labels_df),
        compute_outer_product,
    )
    assert sum("factor" in columns for columns in get_shuffle_columns(pairs_df)) == 2
    assert not any(
        {"lefts", "rights"} & columns for columns in get_shuffle_columns(pairs_df)
    )
    assert to_sorted_tuples(
        pairs_df.select("supplier", "purchase", "product", "mark")
    ) == [
        (s, p, (s + 1) * (p + 2), s < 2 if s == p < 5 else None)
        for s in range(9)
        for p in range(7)
    ]
