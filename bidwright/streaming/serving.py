"""Streaming jobs for supplier matching and scoring of new bids."""

from pyspark.sql import DataFrame, SparkSession

from bidwright.jobs.win import PREDICTION
from bidwright.models.win import WinModel, score_or_empty
from bidwright.operators.pairing import tiled_join
from bidwright.operators.skew import skew_aware_join
from bidwright.plans.cleaning import BID_SCHEMA
from bidwright.plans.features import (
    History,
    build_scoring_features,
    parse_new_bids,
    with_month_and_code,
)
from bidwright.sources.scratch import stage
from bidwright.sources.stored import AppendTable, KeyedTable
from bidwright.streaming.base import StreamJob, deduplicate_stream_keys

MATCH_SCHEMA = {"supplier": "bigint", "purchase": "bigint", "reg_code": "string"}
NEW_BID_SCHEMA = {"row_index": "bigint"} | {
    name: BID_SCHEMA[name] for name in BID_SCHEMA if name != "is_winner"
}
SCORE_SCHEMA = {
    **dict.fromkeys(["row_index", "purchase", "supplier", "purchase_size"], "bigint"),
    "probability": "double",
    "prediction": "int",
}


class MatchStream(StreamJob):
    """Matches each new purchase once to suppliers with past bids in its region and class."""

    def __init__(self, spark: SparkSession, folder: str, train_df: DataFrame):
        super().__init__(spark, folder)
        self._codes = stage(train_df.select("supplier", "reg_code").distinct())
        self._matches = AppendTable(spark, f"{folder}/matches", MATCH_SCHEMA)

    def changes(self, bids: DataFrame) -> DataFrame:
        return deduplicate_stream_keys(
            with_month_and_code(parse_new_bids(bids)), ["purchase", "reg_code"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        supplier_codes = skew_aware_join(
            self._codes,
            batch_df.select("reg_code").distinct(),
            ["reg_code"],
            "left_semi",
        )
        matches = tiled_join(
            stage(supplier_codes), batch_df, "reg_code", "supplier", "purchase"
        )
        self._matches.append(matches, batch_id)

    def result(self) -> DataFrame:
        return self._matches.read()


class ScoringStream(StreamJob):
    """Scores new bids with a trained model and rescores a purchase when it gains bidders."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: WinModel | None,
        train_df: DataFrame,
    ):
        super().__init__(spark, folder)
        self._model = model
        self._history = History.of(train_df).staged()
        self._bids = KeyedTable(
            spark, f"{folder}/bids", NEW_BID_SCHEMA, ["purchase", "row_index"]
        )
        self._scores = KeyedTable(
            spark, f"{folder}/predictions", SCORE_SCHEMA, ["row_index"]
        )

    def changes(self, bids: DataFrame) -> DataFrame:
        return parse_new_bids(bids).selectExpr(*NEW_BID_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._bids.upsert(batch_df)
        features_df = build_scoring_features(
            self._bids.matching(batch_df, ["purchase"]), self._history
        )
        scored_df = score_or_empty(self._model, features_df).selectExpr("*", PREDICTION)
        # Stage the scores because range partitioning reads the input twice on a table's first write.
        self._scores.upsert(stage(scored_df.select(*SCORE_SCHEMA)))

    def result(self) -> DataFrame:
        return self._scores.read()
