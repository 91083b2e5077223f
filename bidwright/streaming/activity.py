"""Streaming jobs that maintain counts and lookups. Each batch recomputes only affected groups."""

from pyspark.sql import DataFrame, SparkSession

from bidwright.operators.skew import skew_aware_join
from bidwright.plans import cleaning, features, requests
from bidwright.plans.cleaning import (
    BID_KEY,
    OUTCOME_SCHEMA,
    PURCHASE_FACTS_SCHEMA,
    RECORD_ID_SCHEMA,
)
from bidwright.plans.features import SUPPLIER_CUSTOMER_KEY
from bidwright.plans.requests import SESSION_USER_KEY, SUPPLIER_REQUEST_FILTER
from bidwright.sources.schemas import TABLES
from bidwright.sources.scratch import stage
from bidwright.sources.stored import KeyedTable
from bidwright.streaming.base import RunningTotals, StreamJob, deduplicate_stream_keys

PURCHASE_SIZE_SCHEMA = {
    "purchase": "bigint",
    "purchase_size": "bigint",
    "winners": "bigint",
}
MONTH_SCHEMA = {"year": "int", "month": "int"}
PAIR_BID_SCHEMA = (
    OUTCOME_SCHEMA | {"customer": "bigint", "publish_date": "date"} | RECORD_ID_SCHEMA
)
PAIR_HISTORY_SCHEMA = {
    **dict.fromkeys(
        [*SUPPLIER_CUSTOMER_KEY, "bids", "wins", "last_purchase"], "bigint"
    ),
    "flag_won": "int",
}
LOADED_MODEL_SCHEMA = {
    **dict.fromkeys([*SESSION_USER_KEY, "trained", "served", "refused"], "bigint"),
    "loaded": "boolean",
}


class PurchaseSizeStream(StreamJob):
    """Maintains bidder and winner counts per purchase."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._outcomes = KeyedTable(
            spark, f"{folder}/outcomes", OUTCOME_SCHEMA | RECORD_ID_SCHEMA, BID_KEY
        )
        self._sizes = KeyedTable(
            spark, f"{folder}/sizes", PURCHASE_SIZE_SCHEMA, ["purchase"]
        )

    def changes(self, participations: DataFrame) -> DataFrame:
        return participations.drop("loaded_at")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        outcomes = stage(cleaning.get_latest_outcomes(batch_df))
        self._outcomes.upsert_newer(outcomes, list(RECORD_ID_SCHEMA))
        agg_exprs = ["count(*) AS purchase_size", "sum(is_winner) AS winners"]
        self._sizes.upsert(self._outcomes.totals(outcomes, ["purchase"], *agg_exprs))

    def result(self) -> DataFrame:
        return self._sizes.read()


class MonthlyActivityStream(StreamJob):
    """Maintains bid and distinct supplier counts per publication month."""

    def __init__(self, spark: SparkSession, folder: str, purchases: DataFrame):
        super().__init__(spark, folder)
        self._purchases = stage(
            purchases.select(*PURCHASE_FACTS_SCHEMA).filter("publish_date IS NOT NULL")
        )
        key_schema = MONTH_SCHEMA | {"supplier": "bigint"}
        aggregates = {"bids": ("bigint", "sum")}
        self._suppliers = RunningTotals(
            spark, f"{folder}/suppliers", key_schema, aggregates
        )
        totals_schema = MONTH_SCHEMA | {"bids": "bigint", "suppliers": "bigint"}
        self._months = KeyedTable(
            spark, f"{folder}/months", totals_schema, list(MONTH_SCHEMA)
        )

    def changes(self, participations: DataFrame) -> DataFrame:
        return deduplicate_stream_keys(
            cleaning.get_valid_participations(participations), BID_KEY
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        dated_bids = skew_aware_join(
            batch_df, self._purchases, ["purchase"], "inner"
        ).selectExpr(
            "year(publish_date) AS year",
            "month(publish_date) AS month",
            "supplier",
            "1 AS bids",
        )
        new_bids = stage(dated_bids)
        self._suppliers.add(new_bids, batch_id)
        agg_exprs = ["sum(bids) AS bids", "count(supplier) AS suppliers"]
        self._months.upsert(
            self._suppliers.table.totals(new_bids, list(MONTH_SCHEMA), *agg_exprs)
        )

    def result(self) -> DataFrame:
        return self._months.read()


class PairHistoryStream(StreamJob):
    """Maintains a lookup table of bid history per supplier-customer pair."""

    def __init__(self, spark: SparkSession, folder: str, purchases: DataFrame):
        super().__init__(spark, folder)
        self._purchases = stage(
            purchases.select(*PURCHASE_FACTS_SCHEMA).filter("customer IS NOT NULL")
        )
        self._bids = KeyedTable(
            spark,
            f"{folder}/bids",
            PAIR_BID_SCHEMA,
            [*SUPPLIER_CUSTOMER_KEY, "purchase"],
        )
        self._pairs = KeyedTable(
            spark, f"{folder}/pairs", PAIR_HISTORY_SCHEMA, SUPPLIER_CUSTOMER_KEY
        )

    def changes(self, participations: DataFrame) -> DataFrame:
        return participations.drop("loaded_at")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        outcomes = cleaning.get_latest_outcomes(batch_df)
        bids = stage(
            cleaning.join_bids(outcomes, self._purchases, RECORD_ID_SCHEMA).select(
                *PAIR_BID_SCHEMA
            )
        )
        self._bids.upsert_newer(bids, list(RECORD_ID_SCHEMA))
        self._pairs.upsert(
            features.pair_history(self._bids.matching(bids, SUPPLIER_CUSTOMER_KEY))
        )

    def result(self) -> DataFrame:
        return self._pairs.read()


class LoadedModelStream(StreamJob):
    """Tracks which recommenders each service session has loaded, and how they were used.

    Requests are retained because a late-arriving training request changes earlier results.
    """

    def __init__(self, spark: SparkSession, folder: str, supplier_directory: DataFrame):
        super().__init__(spark, folder)
        self._directory = supplier_directory
        request_key = [*SESSION_USER_KEY, "request_id"]
        self._calls = KeyedTable(
            spark, f"{folder}/requests", TABLES["api_requests"], request_key
        )
        self._loaded = KeyedTable(
            spark, f"{folder}/loaded", LOADED_MODEL_SCHEMA, SESSION_USER_KEY
        )

    def changes(self, api_requests: DataFrame) -> DataFrame:
        return api_requests.filter(SUPPLIER_REQUEST_FILTER)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._calls.upsert(batch_df.distinct())
        affected_requests = self._calls.matching(batch_df, SESSION_USER_KEY)
        self._loaded.upsert(requests.loaded_models(affected_requests, self._directory))

    def result(self) -> DataFrame:
        return self._loaded.read()
