"""Tests for the physical plan properties required to handle large and skewed data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from bidwright.operators.pairing import _find_hot_keys, tiled_join
from bidwright.operators.running import count_preceding, with_running_aggregates
from bidwright.plans.features import with_purchase_size
from bidwright.plans.text import build_latest_term_lists, term_counts, build_term_lists
from bidwright.queries import cleaning, metrics
from bidwright.session import SLICE_ROWS
from bidwright.sources.schemas import TABLES
from bidwright.sources.scratch import stage
from bidwright.sources.stored import KeyedTable
from bidwright.sources.tables import small_table
from tests.support import (
    get_executed_plan,
    settings,
    get_shuffle_columns,
    to_sorted_tuples,
)

HIGH_PARALLELISM_CONF = {
    SLICE_ROWS: "400",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


def create_skewed_df(spark, key_col):
    df = spark.range(90_000, numPartitions=4)
    return stage(
        df.selectExpr(
            f"IF(id % 3 = 0, 0, id % 5000) AS {key_col}", "xxhash64(id) AS id"
        )
    )


def largest_task_share(df):
    counts = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


def test_purchase_size_lookup_uses_skew_join(spark):
    with settings(spark, HIGH_PARALLELISM_CONF):
        assert "skew=true" in get_executed_plan(
            with_purchase_size(create_skewed_df(spark, "purchase"))
        )


def test_keyed_table_aggregates_hot_key_before_join(spark, tmp_path):
    schema = {"purchase": "bigint", "id": "bigint"}
    table = KeyedTable(spark, str(tmp_path), schema, list(schema))
    with settings(spark, HIGH_PARALLELISM_CONF):
        df = create_skewed_df(spark, "purchase")
        table.replace(df)
        matched_df = table.matching(df, ["purchase"])
        assert "skew=true" in get_executed_plan(
            matched_df.groupBy("purchase").agg(F.max("id"))
        )
        counts_df = table.totals(df.filter("purchase < 2"), ["purchase"], "count(*)")
        plan = get_executed_plan(counts_df)
        assert plan.index("Join") < plan.index("partial_count")
        assert to_sorted_tuples(counts_df) == [(0, 30_012), (1, 12)]


def test_ranking_distributes_hot_key_across_partitions(spark):
    with settings(spark, HIGH_PARALLELISM_CONF):
        ranked_df = with_running_aggregates(
            create_skewed_df(spark, "key"), ["key"], ["id"], {"rank": count_preceding()}
        )
        assert largest_task_share(ranked_df.filter("rank >= 0")) < 0.12


def test_tiled_join_distributes_single_key_across_partitions(spark):
    with settings(spark, HIGH_PARALLELISM_CONF):
        left_df, right_df = (
            stage(spark.range(400).selectExpr("1 AS key", f"id AS {c}")) for c in "xy"
        )
        assert largest_task_share(tiled_join(left_df, right_df, "key", "x", "y")) < 0.12


def test_unmatched_hot_key_is_salted(spark):
    with settings(spark, HIGH_PARALLELISM_CONF):
        df = create_skewed_df(spark, "key")
        (salt_grid,) = _find_hot_keys(df.filter("key = 7"), df, "key").collect()
    assert salt_grid.key == 0 and salt_grid["_columns"] > 1000


def test_clean_bids_prunes_text_columns_and_parses_each_id_once(spark, small_dir):
    plan = get_executed_plan(cleaning.clean_bids(spark, small_dir))
    assert "item_descriptions" not in plan and "SortAggregate" not in plan
    assert plan.count("regexp_extract(supplier") == 1


def test_terms_are_not_shuffled_unless_dictionary_exceeds_broadcast_limit(
    spark, monkeypatch, as_if_huge
):
    text_exprs = [
        "'desk desks lamp' AS purchase_name",
        "'' AS okpd2_names",
        "'' AS item_descriptions",
    ]
    documents_df = stage(
        spark.range(9).selectExpr("id AS purchase", "1L AS bids", *text_exprs)
    )
    word_form_rows = [("desk", "desk", "NOUN"), ("desks", "desk", "NOUN")]
    word_forms_df = small_table(spark, word_form_rows, TABLES["word_forms"])

    def build_term_lists_df():
        return build_term_lists(
            term_counts(documents_df.repartition("purchase"), word_forms_df)
        )

    assert len(get_shuffle_columns(build_term_lists_df())) == 1
    assert to_sorted_tuples(build_term_lists_df()) == [
        (purchase, 1, ["desk"], [2]) for purchase in range(9)
    ]
    monkeypatch.setattr("bidwright.plans.text.DICTIONARY_BROADCAST_BYTES", 100)
    assert "Broadcast" not in get_executed_plan(build_term_lists_df())
    assert to_sorted_tuples(build_term_lists_df()) == [
        (purchase, 1, ["desk"], [2]) for purchase in range(9)
    ]


def test_top_k_limit_is_applied_before_shuffle(spark, small_dir):
    plan = get_executed_plan(metrics.top_five_from_scores(spark, small_dir))
    assert "row_number(), 5, Partial" in plan


@pytest.mark.parametrize("is_small", [True, False])
def test_latest_term_lists_avoid_shuffling_text_with_small_dictionary(
    spark, monkeypatch, is_small
):
    if not is_small:
        monkeypatch.setattr("bidwright.plans.text.DICTIONARY_BROADCAST_BYTES", 100)
    text_schema = dict.fromkeys(
        ["purchase_name", "okpd2_names", "item_descriptions"], "string"
    )
    rows = [
        (1, 1, "sofabed", None, None),
        *[(1, 2, "Desk desks", "buy", "unknown desk")] * 2,
        (2, 3, "desk", "", ""),
        (2, 4, None, None, None),
        (3, 5, "", "SOFABED", "desk"),
        (4, 6, "desk", "", ""),
    ]
    versions_df = small_table(
        spark, rows, {"purchase": "bigint", "record_id": "bigint"} | text_schema
    )
    nouns = [
        ("desk", "desk", "NOUN"),
        ("desks", "desk", "NOUN"),
        ("sofabed", "Sofa-bed", "NOUN"),
    ]
    word_forms_df = small_table(
        spark, [*nouns, ("buy", "buy", "VERB")], TABLES["word_forms"]
    )
    weights_df = spark.range(1, 4).selectExpr("id AS purchase", "2 * id AS bids")
    term_lists_df = build_latest_term_lists(versions_df, weights_df, word_forms_df)
    assert [
        (*keys, dict(zip(terms, counts)))
        for *keys, terms, counts in to_sorted_tuples(term_lists_df)
    ] == [
        (1, 2, {"desk": 3}),
        (2, 4, {}),
        (3, 6, {"bed": 1, "desk": 1, "sofa": 1}),
    ]
    assert (
        "partial_max_by(purchase_name" in get_executed_plan(term_lists_df)
    ) != is_small
