"""Model registry with one current entry per supplier recommender and per win model."""

import datetime
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bidwright.models.win import STORED_SETTINGS, BoostSettings, WinModel
from bidwright.operators.skew import skew_aware_join
from bidwright.plans.saves import (
    ENTRY_KEY,
    get_latest_entries,
    parse_entry_params,
    filter_recommender_entries,
)
from bidwright.sources.schemas import Schema, to_cast_exprs
from bidwright.sources.scratch import scratch_scope, stage
from bidwright.sources.stored import KeyedTable
from bidwright.sources.tables import small_table
from bidwright.sources.versions import VersionedFolder

SAVE_KEY: Schema = {"model": "string", "supplier": "bigint", "save_id": "bigint"}
SAVE: Schema = SAVE_KEY | {"saved_at": "timestamp_ntz", "params": "string"}

# Extra columns for models trained by this package: a recommender's weights or trees or a win
# model's directory, the cross-validated ROC-AUC, and the dataset and search that produced it.
ARTIFACT: Schema = {
    "coefficients": "array<double>",
    "trees": "binary",
    "location": "string",
    "cv_auc": "double",
    "trained_on": "string",
    "search": "string",
}

# The tables support a single writer, so commits from concurrent training runs are serialised.
_COMMIT_LOCK = threading.Lock()


class ModelRegistry:
    """Tracks the latest trained model per entry, tolerating out-of-order and duplicate saves."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._history = KeyedTable(spark, f"{path}/history", SAVE_KEY, list(SAVE_KEY))
        entry_schema = SAVE | {"saves": "bigint"} | ARTIFACT
        self._entries = KeyedTable(spark, f"{path}/entries", entry_schema, ENTRY_KEY)

    def entries(self) -> DataFrame:
        """Return the current entries, each with its count of distinct ``saves``."""
        return self._entries.read()

    def upsert(self, saves_df: DataFrame) -> None:
        """Upsert a batch of saves, writing only the affected entries.

        Readers only see the entries table, which is committed last. If the write is interrupted
        before that commit, replaying the batch completes it.
        """
        empty_df = small_table(self.spark, [], SAVE | ARTIFACT)
        batch_df = saves_df.unionByName(empty_df, allowMissingColumns=True)
        with scratch_scope(self.spark):
            batch_df = stage(batch_df.selectExpr(*to_cast_exprs(SAVE | ARTIFACT)))
            with _COMMIT_LOCK:
                self._history.upsert(batch_df.select(*SAVE_KEY).distinct())
                counts_df = self._history.totals(
                    batch_df, ENTRY_KEY, "count(*) AS saves"
                )
                existing_df = self._entries.matching(batch_df, ENTRY_KEY).drop("saves")
                latest_df = get_latest_entries(batch_df.unionByName(existing_df))
                self._entries.upsert(skew_aware_join(latest_df, counts_df, ENTRY_KEY))

    def register(
        self, models_df: DataFrame, not_before: datetime.datetime | None = None
    ) -> None:
        """Register newly trained models, one per entry, as current regardless of clock skew."""
        now = datetime.datetime.now(datetime.UTC).replace(tzinfo=None)
        last_saved_at = self.entries().selectExpr("max(saved_at)").first()[0]
        microsecond = datetime.timedelta(microseconds=1)
        saved_at = max(
            [now, *(ts + microsecond for ts in (last_saved_at, not_before) if ts)]
        )
        save_id = (saved_at - datetime.datetime(1970, 1, 1)) // microsecond
        metadata_exprs = [
            f"{save_id} AS save_id",
            f"TIMESTAMP_NTZ '{saved_at}' AS saved_at",
        ]
        self.upsert(models_df.selectExpr("*", *metadata_exprs))

    def recommenders(self, trained_on: str) -> DataFrame:
        """Return the recommenders fitted on one dataset version, as they depend on its vectors."""
        return filter_recommender_entries(self.entries()).filter(
            col("trained_on") == trained_on
        )

    def win_settings(self, name: str) -> BoostSettings:
        """Return a win model's settings, using defaults for missing or invalid values."""
        param_names = [
            alias for aliases, *_ in STORED_SETTINGS.values() for alias in aliases
        ]
        params_df = parse_entry_params(self._win_entry(name)).filter(
            col("name").isin(param_names)
        )
        return BoostSettings.from_stored(
            dict(params_df.select("name", "number").collect())
        )

    def save_win_settings(self, name: str, settings: BoostSettings) -> None:
        """Save the settings for the next training run without replacing the active model."""
        self._register_win([(name, settings.as_lines(), self._win_location(name))])

    def save_win_models(self, models: dict[str, WinModel]) -> None:
        """Write each model to a new versioned directory before updating its registry entry."""
        entries = []
        for name, model in models.items():
            with VersionedFolder(
                self.spark, f"{self.path}/{name}"
            ).new_version() as target:
                model.save(target)
            entries.append(
                (name, model.settings.as_lines(), target.removeprefix(f"{self.path}/"))
            )
        self._register_win(entries)

    def load_win_model(self, name: str) -> WinModel | None:
        """Load the active win model, or return ``None`` if none has been trained."""
        location = self._win_location(name)
        return (
            WinModel.load(self.spark, f"{self.path}/{location}") if location else None
        )

    def _register_win(self, entries: list[tuple[str, str, str | None]]) -> None:
        schema = {"model": "string", "params": "string", "location": "string"}
        self.register(small_table(self.spark, entries, schema))

    def _win_entry(self, name: str) -> DataFrame:
        return self.entries().filter(col("model") == name).filter("supplier IS NULL")

    def _win_location(self, name: str) -> str | None:
        entry = self._win_entry(name).select("location").first()
        return entry.location if entry else None
