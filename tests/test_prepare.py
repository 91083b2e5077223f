"""Tests for the data preparation job and its startup validation."""

import gzip
from dataclasses import replace
from pathlib import Path

import pytest

from bidwright.config import SplitConfig, load_config
from bidwright.jobs import prepare
from bidwright.jobs.dashboard import publish_dashboard
from bidwright.models.vectorizer import Vectorizer
from bidwright.plans.splitting import chunk_holdout_purchases, merge_purchase_chunks
from bidwright.queries import features, metrics
from bidwright.queries.inputs import QueryInputs
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    settings,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def prepared(spark, small_dir):
    return prepare.prepare_datasets(spark, QueryInputs(spark, small_dir).config())


def test_packed_vectors_are_compact_and_match_vectorizer_output(
    spark, prepared, small_dir
):
    inputs = QueryInputs(spark, small_dir)
    stored_df = prepared.read("purchase_vectors")
    documents_df = inputs.purchases.join(stored_df, "purchase", "left_semi").selectExpr(
        "*", "1L AS bids"
    )
    vectorizer = Vectorizer.load(spark, f"{prepared.path}/vectorizer")
    assert_rows_equal(
        stored_df,
        vectorizer.transform(documents_df, inputs.table("word_forms")).drop("bids"),
    )
    assert (
        prepared.manifest["tables"]["purchase_vectors"]["bytes"]
        < 200 * stored_df.count()
    )


def test_vectors_are_added_to_bids_after_last_shuffle(prepared, as_if_huge):
    bids_df = prepared.vectors.added_to(prepared.read("train_data", vectors=False))
    _, plan_before_last_shuffle = get_executed_plan(bids_df).split("Exchange", 1)
    assert "vectorized" not in plan_before_last_shuffle
    assert_rows_equal(
        bids_df, prepared.spark.read.parquet(f"{prepared.path}/train_data"), tolerance=0
    )


def corrupt_part_file(directory):
    # Simulate a truncated Parquet file.
    next(Path(directory).glob("part-*")).write_bytes(b"PAR1")


def test_example_config_matches_defaults():
    config = load_config(Path(__file__).parent.parent / "config.example.toml")
    paths = (config.purchases, config.participations, config.output, config.word_forms)
    assert config == type(config)(*paths)
    with pytest.raises(ValueError):
        replace(config, sample_share=0)
    with pytest.raises(ValueError):
        SplitConfig(min_bids=1)


def test_long_purchase_list_round_trips_through_bounded_chunks(spark, as_if_huge):
    chunks_df = chunk_holdout_purchases(
        spark.range(100).selectExpr("1L AS supplier", "99 - id AS purchase")
    )
    assert sorted(len(row.purchases) for row in chunks_df.collect()) == [4] + [16] * 6
    assert to_sorted_tuples(merge_purchase_chunks(chunks_df)) == [(1, list(range(100)))]
