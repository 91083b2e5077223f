"""Jobs that build new datasets or recommendations from a delivery (a batch of raw records).

Delivery ids start at 1 and must increase with each new delivery.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from bidwright.config import Config
from bidwright.jobs.incremental import BidStore
from bidwright.jobs.ingest import accept_delivery
from bidwright.jobs.prepare import commit_datasets, read_raw
from bidwright.jobs.recommend import RECOMMENDED, RecommenderJobs
from bidwright.jobs.workspace import Datasets, Workspace
from bidwright.models.vectorizer import Vectorizer
from bidwright.operators.running import count_preceding, with_running_aggregates
from bidwright.plans.cleaning import (
    BID_KEY,
    PURCHASE_FACTS_SCHEMA,
    clean_purchases,
    get_latest_outcomes,
)
from bidwright.sources.schemas import FIELDS_BY_KIND, TABLES
from bidwright.sources.scratch import scratch_scope, stage
from bidwright.sources.tables import read_checked


def open_bid_store(spark: SparkSession, config: Config) -> BidStore:
    """Open the workspace's bid store, bootstrapping it from the configured inputs if empty."""
    store = BidStore(spark, f"{config.output}/bid_store", texts=True)
    if store.bids.read().isEmpty():
        with scratch_scope(spark):
            store.merge(*(read_raw(spark, config, kind)[0] for kind in FIELDS_BY_KIND))
    return store


def prepare_from_delivery(
    config: Config, lines: DataFrame, delivery_id: int = 1
) -> Datasets:
    """Merge a delivery into the bid store and prepare new datasets from all stored bids."""
    with scratch_scope(lines.sparkSession):
        store = open_bid_store(lines.sparkSession, config)
        merged = stage(store.merge_delivery(lines, delivery_id))

        def count_changes() -> dict[str, int]:
            return dict(merged.groupBy("change").count().collect())

        latest_purchases = store.purchases.read().withColumn("record_id", lit(0))
        return commit_datasets(
            config, merged.drop("change"), latest_purchases, count_changes
        )


def recommend_new_purchases(
    config: Config, lines: DataFrame, delivery_id: int = 1
) -> DataFrame:
    """Rank delivered purchases absent from the raw inputs for every supplier, without retraining.

    Recommended rows are written to 'new_recommendations'. ``target`` indicates whether the supplier
    is already known to have bid; it is for evaluation only and does not affect the ranking.
    """
    spark = lines.sparkSession
    workspace = Workspace(spark, config.output)
    purchases, participations = accept_delivery(
        lines, f"{config.output}/deliveries/{delivery_id}"
    )
    base_purchases, base_bids = (
        read_raw(spark, config, kind)[0] for kind in FIELDS_BY_KIND
    )
    new_purchases = stage(
        clean_purchases(purchases).join(
            clean_purchases(base_purchases), "purchase", "anti"
        )
    )

    vectorizer = Vectorizer.load(spark, f"{workspace.datasets().path}/vectorizer")
    word_forms = read_checked(spark, config.word_forms, TABLES["word_forms"])
    vectors = vectorizer.transform(
        new_purchases.selectExpr("*", "1L AS bids"), word_forms
    )
    scored = stage(
        RecommenderJobs(workspace).score_purchases(
            new_purchases.select(*PURCHASE_FACTS_SCHEMA), vectors
        )
    )

    order_by = [desc("probability"), "purchase"]
    ranked = with_running_aggregates(
        scored, ["supplier"], order_by, {"better": count_preceding()}
    )
    outcomes = get_latest_outcomes(
        base_bids.union(participations.select(*base_bids.columns))
    )
    positive_labels = outcomes.selectExpr(*BID_KEY, "1 AS target")
    result = stage(
        ranked.join(positive_labels, BID_KEY, "left").selectExpr(
            "supplier",
            "purchase",
            "nvl(target, 0) AS target",
            "probability",
            RECOMMENDED,
            "better + 1 AS rank",
        )
    )
    workspace.store_for_suppliers("new_recommendations", result.filter("recommended"))
    return result
