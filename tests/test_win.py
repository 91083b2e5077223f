"""Tests for the win predictor: holdout accuracy, target leakage and persisted state."""

import json

import numpy as np
import pytest
from bidwright.models.win import BoostSettings, TrainingSet
from bidwright.models.win_rates import fit_win_rates
from bidwright.queries import features
from bidwright.session import SLICE_ROWS
from bidwright.sources.scratch import stage
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    roc_auc,
    settings,
    get_shuffle_columns,
    to_sorted_tuples,
)

FAST_BOOST_SETTINGS = BoostSettings(n_estimators=5, depth=4)


def create_synthetic_bids(spark, start, end):
    """Generate bids with a win probability of 80% for even supplier IDs and 20% for odd ones."""
    return spark.range(start, end).selectExpr(
        "id AS purchase",
        "IF(id % 3 = 0, 0, id % 50) AS supplier",
        "int(pmod(xxhash64(id), 5) < IF(id % 3 = 0 OR id % 2 = 0, 4, 1)) AS is_winner",
        "IF(id % 7 = 0, NULL, id % 11 - 5D) AS price",
        "int(NULL) AS forsmallbiz",
        "nullif(int(id % 13), 0) AS month",
        "IF(id % 17 = 0, 'nan_nan', string(id)) AS reg_code",
        "1L AS purchase_size",
        "0 AS flag_won",
        "0L AS n_unique_okpd2",
    )


def test_model_learns_supplier_effect_despite_null_and_noisy_features(spark):
    model = TrainingSet.of(create_synthetic_bids(spark, 0, 2000)).fit(
        FAST_BOOST_SETTINGS
    )
    scored_pdf = model.score(create_synthetic_bids(spark, 2000, 3000)).toPandas()
    oracle_auc = roc_auc(scored_pdf.is_winner, 1 - scored_pdf.supplier % 2)
    assert roc_auc(scored_pdf.is_winner, scored_pdf.probability) > oracle_auc - 0.03


def test_invalid_stored_settings_are_ignored_and_logged(caplog):
    stored_settings = {"depth": 99.0, "n_estimators": 7.0, "learning_rate": None}
    assert BoostSettings.from_stored(stored_settings) == BoostSettings(n_estimators=7)
    assert "depth: 99.0" in caplog.text and "learning_rate" in caplog.text


def test_win_rate_encoding_has_no_target_leakage(spark):
    bids_df = spark.range(40).selectExpr(
        "id AS purchase",
        "id AS supplier",
        "string(id) AS reg_code",
        "int(id % 2) AS is_winner",
    )
    rates, encoded_df = fit_win_rates(bids_df, overall=0.5, seed=42)
    assert to_sorted_tuples(
        encoded_df.select("supplier_rate", "reg_code_rate").distinct()
    ) == [(0.5, 0.5)]
    assert (
        rates.encode(bids_df)
        .where("(supplier_rate > 0.5) != (is_winner = 1)")
        .isEmpty()
    )


def test_high_cardinality_win_rates_are_not_broadcast_despite_small_files(spark):
    def encode_bids():
        rates, encoded_df = fit_win_rates(
            create_synthetic_bids(spark, 0, 300), overall=0.5, seed=42
        )
        return encoded_df.unionByName(
            rates.encode(create_synthetic_bids(spark, 300, 400))
        )

    broadcast_df = encode_bids()
    with settings(spark, {SLICE_ROWS: "100"}):
        shuffled_df = encode_bids()
    assert "Broadcast" in get_executed_plan(
        broadcast_df
    ) and "Broadcast" not in get_executed_plan(shuffled_df)
    assert_rows_equal(shuffled_df, broadcast_df)


def test_win_rate_joins_do_not_shuffle_duplicate_key_columns(spark, as_if_huge):
    bids_df = stage(create_synthetic_bids(spark, 0, 300))
    encoded_df = fit_win_rates(bids_df, overall=0.5, seed=42)[0].encode(bids_df)
    bid_shuffles = [
        columns for columns in get_shuffle_columns(encoded_df) if "price" in columns
    ]
    assert len(bid_shuffles) == 2 and all(
        columns <= set(encoded_df.columns) for columns in bid_shuffles
    )
    encoded_pdf = encoded_df.toPandas()
    outcomes = encoded_pdf.groupby("supplier").is_winner
    expected = (outcomes.transform("sum") + 5) / (outcomes.transform("size") + 10)
    assert np.allclose(encoded_pdf.supplier_rate, expected)


@pytest.mark.parametrize(("rows_per_core", "tasks_per_core"), [(100, 1), (250, 3)])
def test_training_uses_fewest_partitions_within_row_limit(
    spark, monkeypatch, rows_per_core, tasks_per_core
):
    monkeypatch.setattr("bidwright.models.win.MIN_ROWS_PER_TASK", 10)
    monkeypatch.setattr("bidwright.models.win.MAX_ROWS_PER_TASK", 100)
    cores = spark.sparkContext.defaultParallelism
    with settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        examples_df = TrainingSet.of(
            create_synthetic_bids(spark, 0, rows_per_core * cores)
        ).examples
    assert examples_df.rdd.getNumPartitions() == tasks_per_core * cores
    assert examples_df.count() == rows_per_core * cores
