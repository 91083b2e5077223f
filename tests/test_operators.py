"""Tests for generic operators against brute-force results, with and without hot-key splitting."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from bidwright.operators import running as running_module
from bidwright.operators.asof import as_of_join
from bidwright.operators.changes import diff_snapshots
from bidwright.operators.pairing import grouped_join, tiled_join
from bidwright.operators.running import (
    max_preceding,
    count_preceding,
    count_in_group,
    with_running_aggregates,
    sum_preceding,
)
from bidwright.operators.sampling import (
    assign_stratified_folds,
    exact_sample,
    stratified_split,
)
from bidwright.operators.statistics import (
    binned_density_curve,
    density_curve,
    remove_outliers_iteratively,
    three_sigma_filter,
)
from bidwright.session import SLICE_ROWS
from bidwright.sources.tables import small_table
from tests.support import settings, to_sorted_tuples

HEAVY_TAILED_SAMPLES = np.random.default_rng(3).standard_cauchy(3000)


@pytest.fixture(params=["50000", "9"], ids=["whole", "sliced"])
def either_layout(request, spark):
    with settings(spark, {SLICE_ROWS: request.param}):
        yield


def numbers(spark, values):
    return small_table(spark, [(value,) for value in values], {"value": "double"})


def assert_running_aggregates(spark, share=None):
    rng = random.Random(1)
    groups = [None, 1, 1, 1, 1, 2, 2, *range(3, 10)]
    rows = [
        (rng.choice(groups), position, rng.choice([None, 1, 5, 9]))
        for position in range(160)
    ]
    df = small_table(spark, rows, {"group": "int", "place": "int", "value": "int"})
    aggregates = {
        "rank": count_preceding(),
        "size": count_in_group(),
        "total": sum_preceding(col("value")),
        "highest": max_preceding(col("value")),
    }
    expected = set()
    for group, position, value in rows:
        group_rows = [row for row in rows if row[0] == group]
        preceding = [row[2] for row in group_rows if row[1] < position]
        non_null = [x for x in preceding if x is not None]
        stats = (
            len(preceding),
            len(group_rows),
            sum(non_null),
            max(non_null, default=None),
        )
        expected.add((group, position, value, *stats))
    result = to_sorted_tuples(
        with_running_aggregates(df, ["group"], ["place"], aggregates, share)
    )
    assert len(result) == len(rows) and set(result) == expected


def test_running_aggregates_match_brute_force(spark, either_layout):
    assert_running_aggregates(spark)
    assert_running_aggregates(spark, share=col("place") / 160)


def test_running_aggregates_are_exact_when_hot_keys_exceed_limit(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(running_module, "MAX_HOT_KEYS", 1)
    assert_running_aggregates(spark)


@pytest.mark.parametrize(
    ("count", "drawn"), [(0, 0), (2, 0), (3, 1), (12, 2), (100_003, 20_001)]
)
def test_sample_has_exact_size(spark, either_layout, count, drawn):
    sample = to_sorted_tuples(exact_sample(spark.range(count), ["id"], 0.2, seed=42))
    assert len(sample) == len(set(sample)) == drawn


def test_sample_is_uniform_and_depends_only_on_keys_and_seed(spark):
    df = spark.range(20_000)
    sample = to_sorted_tuples(exact_sample(df, ["id"], 0.2, seed=42))
    with settings(spark, {SLICE_ROWS: "1"}):
        assert (
            to_sorted_tuples(exact_sample(df.repartition(7), ["id"], 0.2, seed=42))
            == sample
        )
    assert to_sorted_tuples(exact_sample(df, ["id"], 0.2, seed=43)) != sample
    bucket_counts = Counter(key // 1000 for (key,) in sample)
    assert all(abs(count - 200) < 2.5 * 1000**0.5 for count in bucket_counts.values())


def test_split_drops_small_strata_and_rounds_up_holdout_size(spark, either_layout):
    sizes = [4, 5, 6, 35, 36]
    rows = [(size, key) for size in sizes for key in range(size)]
    df = small_table(spark, rows, {"stratum": "int", "key": "int"})
    split_rows = to_sorted_tuples(
        stratified_split(df, "stratum", ["key", "stratum"], 0.2, 5, seed=42)
    )
    assert len(split_rows) == sum(sizes[1:])
    holdout_counts = Counter(
        stratum for stratum, _, split in split_rows if split == "test"
    )
    assert holdout_counts == {5: 1, 6: 2, 35: 7, 36: 8}


def test_folds_are_balanced_and_independent_of_partitioning(spark):
    df = spark.range(503).selectExpr("id", "int(id % 10 = 0) AS label")
    assignments = to_sorted_tuples(
        assign_stratified_folds(df, ["label"], ["id"], 4, seed=42)
    )
    with settings(spark, {SLICE_ROWS: "20"}):
        assert (
            to_sorted_tuples(
                assign_stratified_folds(
                    df.repartition(5), ["label"], ["id"], 4, seed=42
                )
            )
            == assignments
        )
    sizes = Counter((label, fold) for _, label, fold in assignments)
    assert [sizes[1, fold] for fold in range(4)] == [13, 13, 13, 12]
    assert [sizes[0, fold] for fold in range(4)] == [113] * 4


def test_tiled_join_returns_each_pair_once_with_its_label(spark, either_layout):
    left = [
        (key, id_)
        for key, count in (("hot", 20), ("a", 2), ("b", 1))
        for id_ in range(count)
    ]
    right = [
        (key, id_)
        for key, count in (("hot", 31), ("a", 3), ("c", 1))
        for id_ in range(count)
    ]
    labels = {
        ("hot", 3, 30): True,
        ("hot", 3, 1): False,
        ("a", 0, 2): True,
        ("hot", 99, 1): True,
    }
    pairs_df = tiled_join(
        small_table(spark, left, {"key": "string", "x": "bigint"}),
        small_table(spark, right, {"key": "string", "y": "bigint"}),
        "key",
        "x",
        "y",
        small_table(
            spark,
            [(*pair, label) for pair, label in labels.items()],
            {"key": "string", "x": "bigint", "y": "bigint", "mark": "boolean"},
        ),
    )
    expected = [
        (a, x, y, labels.get((a, x, y))) for a, x in left for b, y in right if a == b
    ]
    assert to_sorted_tuples(pairs_df) == sorted(expected)


def test_grouped_join_keeps_labeled_pairs_in_one_partition_per_group(
    spark, either_layout
):
    left_df = spark.range(24).selectExpr(
        "least(id, 3) AS key", "id % 5 AS team", "id AS x"
    )
    right_df = spark.range(2, 40).selectExpr(
        "IF(id = 39, 9, least(id DIV 2, 3)) AS key", "id AS y"
    )
    label_rows = [(3, 3, 30, True), (3, 3, 7, False), (1, 1, 2, True), (3, 99, 7, True)]
    schema = {"key": "bigint", "x": "bigint", "y": "bigint", "mark": "boolean"}
    labels_df = small_table(spark, [*label_rows, (2, 2, 99, False)], schema)
    expected_df = tiled_join(left_df, right_df, "key", "x", "y", labels_df)
    pairs_df = grouped_join(left_df, right_df, "key", "x", "y", labels_df, "team", 3)
    assert to_sorted_tuples(pairs_df.select(*expected_df.columns)) == to_sorted_tuples(
        expected_df
    )
    assert pairs_df.select("team", spark_partition_id()).distinct().count() == 5


def test_as_of_join_matches_latest_record_at_or_before_event(spark, either_layout):
    rng = random.Random(2)
    events = [(id_, rng.choice([None, 1, 2]), rng.randrange(20)) for id_ in range(60)]
    records = [
        (rng.choice([None, 1]), rng.randrange(5, 20), value) for value in range(40)
    ]
    joined_df = as_of_join(
        small_table(spark, events, {"id": "int", "key": "int", "moment": "int"}),
        small_table(spark, records, {"key": "int", "moment": "int", "value": "int"}),
        ["key"],
        "moment",
        "id",
        "value",
    )

    def get_value_as_of(event_key, event_ts):
        matches = [
            (ts, value)
            for key, ts, value in records
            if key == event_key and ts <= event_ts
        ]
        return max(matches, default=(None, None))[1]

    assert to_sorted_tuples(joined_df) == [
        (id_, key, ts, get_value_as_of(key, ts)) for id_, key, ts in events
    ]


def test_diff_snapshots_detects_inserts_updates_and_deletes(spark):
    schema = {"key": "int", "value": "int"}
    old_df = small_table(spark, [(1, None), (2, None), (3, 5), (4, None)], schema)
    new_df = small_table(spark, [(1, None), (2, 0), (3, None), (5, None)], schema)
    assert to_sorted_tuples(diff_snapshots(old_df, new_df, ["key"])) == [
        (2, 0, "updated"),
        (3, None, "updated"),
        (4, None, "deleted"),
        (5, None, "inserted"),
    ]


def test_three_sigma_filter_excludes_bounds_and_requires_two_distinct_values(spark):
    boundary_values = [-3.0, 3.0] + [0.0] * 17
    assert (
        to_sorted_tuples(
            three_sigma_filter(numbers(spark, [*boundary_values, None]), "value")
        )
        == [(0,)] * 17
    )
    assert three_sigma_filter(numbers(spark, [0.1] * 7), "value").isEmpty()


@pytest.mark.parametrize(
    "values",
    [
        [5.0],
        [1.0] * 30 + [1e6],
        HEAVY_TAILED_SAMPLES,
        1e6 + HEAVY_TAILED_SAMPLES / 1000,
    ],
    ids=["single", "constant_after_one_pass", "two_heavy_tails", "all_in_one_bucket"],
)
def test_iterative_outlier_removal_matches_numpy_reference(spark, values):
    filtered_df, summaries = remove_outliers_iteratively(
        numbers(spark, values), "value"
    )
    inliers, expected = np.array(values), []
    while not expected or expected[-1][0] > len(inliers):
        expected.append((len(inliers), pytest.approx(inliers.mean())))
        if inliers.min() < inliers.max():
            inliers = inliers[abs(inliers - inliers.mean()) < 3 * inliers.std(ddof=1)]
    assert [(summary.count, summary.mean) for summary in summaries] == expected
    assert sorted(value for (value,) in to_sorted_tuples(filtered_df)) == sorted(
        inliers
    )


def counted_density_curve(rows, column):
    return density_curve(rows.groupBy(column).count(), column)


@pytest.mark.parametrize(
    ("curve", "tolerance"),
    [(counted_density_curve, 1e-12), (binned_density_curve, 1e-4)],
)
def test_density_curve_matches_gaussian_kde(spark, curve, tolerance):
    values = np.random.default_rng(4).lognormal(size=2000).round(3)
    _, x, density = np.array(to_sorted_tuples(curve(numbers(spark, values), "value"))).T
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    assert x == pytest.approx(
        np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200)
    )
    expected = np.exp(-0.5 * ((x[:, None] - values) / bandwidth) ** 2).mean(axis=1)
    expected /= bandwidth * np.sqrt(2 * np.pi)
    assert abs(density - expected).max() < tolerance * expected.max()
    assert curve(numbers(spark, [2.0, 2.0]), "value").isEmpty()
