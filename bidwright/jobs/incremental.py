"""Tables updated incrementally from new, late-arriving and corrected rows.

Each step derives its writes from stored state and commits independently. Steps are idempotent, so
an interrupted run can be completed by rerunning it.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bidwright.jobs.ingest import accept_delivery
from bidwright.operators.changes import diff_snapshots
from bidwright.plans import cleaning
from bidwright.plans.cleaning import (
    BID_SCHEMA,
    BID_KEY,
    OUTCOME_SCHEMA,
    PURCHASE_SCHEMA,
    PURCHASE_FACTS_SCHEMA,
    RECORD_ID_SCHEMA,
)
from bidwright.plans.features import FEATURE_SCHEMA
from bidwright.session import run_concurrently
from bidwright.sources.schemas import TABLES, Schema
from bidwright.sources.scratch import stage
from bidwright.sources.stored import KeyedTable

# The initial load uses delivery 0, so rows from any later delivery take precedence.
SOURCE_VERSION: Schema = {"delivery": "int"} | RECORD_ID_SCHEMA


def quarantine_table(spark: SparkSession, folder: str, source_table: str) -> KeyedTable:
    """Return the quarantine for ``source_table``: one row per invalid record, with ``reason``."""
    schema = TABLES[source_table] | {"reason": "string"}
    return KeyedTable(
        spark, f"{folder}/quarantine/{source_table}", schema, ["record_id"]
    )


class PurchaseStore:
    """Stores the latest version of each purchase with its source ``record_id``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.purchases = KeyedTable(
            spark, f"{folder}/current", PURCHASE_SCHEMA | RECORD_ID_SCHEMA, ["purchase"]
        )
        self.quarantine = quarantine_table(spark, folder, "purchases")

    def load(self, raw_purchases: DataFrame) -> DataFrame:
        """Upsert raw purchases and return the table with ``change``: inserted, replaced or kept."""
        self.quarantine.upsert(cleaning.get_invalid_purchases(raw_purchases))
        previous_versions = self.purchases.read().selectExpr(
            "purchase", "record_id AS earlier"
        )
        self.purchases.upsert_newer(
            cleaning.get_latest_purchases(raw_purchases), list(RECORD_ID_SCHEMA)
        )
        return (
            self.purchases.read()
            .join(previous_versions, "purchase", "left")
            .selectExpr(
                "* EXCEPT (earlier)",
                """CASE WHEN earlier IS NULL THEN 'inserted' WHEN earlier < record_id THEN 'replaced'
                    ELSE 'kept' END AS change""",
            )
        )


class BidStore:
    """Stores the current bids and the purchases and outcomes they are derived from.

    Outcomes without a matching purchase are retained and become bids once it arrives. With
    ``texts``, all purchase columns are stored so that datasets can be prepared from the store.
    """

    def __init__(self, spark: SparkSession, folder: str, texts: bool = False):
        self.spark = spark
        self.folder = folder
        self._notice = PURCHASE_SCHEMA if texts else PURCHASE_FACTS_SCHEMA
        purchase_schema = self._notice | SOURCE_VERSION
        outcome_schema = OUTCOME_SCHEMA | SOURCE_VERSION
        self.purchases = KeyedTable(
            spark, f"{folder}/purchases", purchase_schema, ["purchase"]
        )
        self._outcomes = KeyedTable(
            spark, f"{folder}/outcomes", outcome_schema, BID_KEY
        )
        self.bids = KeyedTable(spark, f"{folder}/bids", BID_SCHEMA, BID_KEY)

    def merge(
        self,
        raw_purchases: DataFrame,
        raw_participations: DataFrame,
        delivery_id: int = 0,
    ) -> DataFrame:
        """Upsert raw rows and return the inserted or updated bids with a ``change`` column."""
        purchases = cleaning.get_latest_purchases(raw_purchases).select(
            *self._notice, "record_id"
        )
        outcomes = cleaning.get_latest_outcomes(raw_participations)

        def upsert(table: KeyedTable, df: DataFrame) -> DataFrame:
            versions = stage(df.withColumn("delivery", lit(delivery_id)))
            table.upsert_newer(versions, list(SOURCE_VERSION))
            return versions.select("purchase")

        tasks = [
            partial(upsert, self.purchases, purchases),
            partial(upsert, self._outcomes, outcomes),
        ]
        affected_keys = DataFrame.union(*run_concurrently(self.spark, tasks))
        tables = (self._outcomes, self.purchases, self.bids)
        outcomes, purchases, existing_bids = run_concurrently(
            self.spark,
            [partial(table.matching, affected_keys, ["purchase"]) for table in tables],
        )
        changes = stage(
            diff_snapshots(
                existing_bids, cleaning.join_bids(outcomes, purchases), BID_KEY
            )
        )
        self.bids.upsert(changes)
        return changes

    def merge_delivery(self, lines: DataFrame, delivery_id: int = 1) -> DataFrame:
        """Validate and merge delivered records; ``delivery_id`` must increase with each delivery.

        Returns all stored bids with ``change``: inserted, updated or unchanged.
        """
        raw_tables = accept_delivery(lines, f"{self.folder}/deliveries/{delivery_id}")
        changes = self.merge(*raw_tables, delivery_id).select(*BID_KEY, "change")
        return (
            self.bids.read()
            .join(changes, BID_KEY, "left")
            .fillna({"change": "unchanged"})
        )


class FeatureStore:
    """Stores the training features.

    A new bid can move any of its supplier's bids across the train/test split, which changes the
    size of other purchases. Features are therefore fully recomputed, and only changes are written.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.features = KeyedTable(spark, folder, FEATURE_SCHEMA, BID_KEY)

    def refresh(self, features: DataFrame) -> DataFrame:
        """Sync the table to ``features`` and return the changed rows with a ``change`` column."""
        new_snapshot = features.selectExpr(*FEATURE_SCHEMA)
        changes = stage(diff_snapshots(self.features.read(), new_snapshot, BID_KEY))
        if not changes.isEmpty():
            self.features.upsert(changes, deleted="change = 'deleted'")
        return changes
