"""Gradient-boosted tree model that predicts the probability of a bid winning."""

import json
import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from bidwright.config import SEED
from bidwright.models.settings import PrintableSettings
from bidwright.models.win_rates import (
    RATE_COLUMNS,
    RATE_SCHEMA,
    WinRates,
    fit_win_rates,
)
from bidwright.plans.cleaning import BID_KEY
from bidwright.sources import files
from bidwright.sources.scratch import checkpoint

log = logging.getLogger(__name__)

SCORED_BID = [*BID_KEY, "is_winner"]
BID_NUMERIC_FEATURES = ("price", "forsmallbiz", "month", "purchase_size")
NUMERIC_FEATURES = (*BID_NUMERIC_FEATURES, "flag_won", "n_unique_okpd2")
POINT_IN_TIME_NUMERIC_FEATURES = (
    *BID_NUMERIC_FEATURES,
    "prior_bids",
    "prior_wins",
    "prior_classes",
    "prior_win",
)

# Lower than any real value, so that a tree can split off missing values.
MISSING_SENTINEL = -1e30
MIN_ROWS_PER_TASK = 30_000
MAX_ROWS_PER_TASK = 400_000

# A tree with no splits still shifts the validation loss, so ignore relative gains this small.
GAIN_EPSILON = 1e-6

# Setting -> (aliases in registry entries, type, minimum valid value, maximum valid value).
STORED_SETTINGS = {
    "n_estimators": (("n_estimators",), int, 1, 100_000),
    "depth": (("depth", "max_depth"), int, 1, 30),
    "learning_rate": (("learning_rate",), float, math.ulp(0), 1),
    "subsample": (("subsample",), float, math.ulp(0), 1),
    "min_leaf_rows": (("min_leaf_rows",), int, 1, 1_000_000),
    "min_split_gain": (("min_split_gain",), float, 0, 1),
    "max_bins": (("max_bins",), int, 2, 1024),
    "stop_gain": (("stop_gain",), float, 0, 1),
}


@dataclass(frozen=True)
class BoostSettings(PrintableSettings):
    """Boosting hyperparameters, passed to the classifier unchanged regardless of data size.

    ``stop_gain`` applies only to early stopping: training ends at the first tree that reduces the
    validation loss by no more than this fraction, so by default at the first with no improvement.
    """

    n_estimators: int = 30
    depth: int = 5
    learning_rate: float = 0.15
    subsample: float = 1.0
    min_leaf_rows: int = 50
    min_split_gain: float = 0.003
    max_bins: int = 32
    stop_gain: float = 0.0

    @classmethod
    def from_stored(cls, params: Mapping[str, float]) -> "BoostSettings":
        """Build settings from a registry entry, using defaults for missing or invalid values."""
        valid_params = {}
        for setting, (
            aliases,
            value_type,
            min_value,
            max_value,
        ) in STORED_SETTINGS.items():
            for name, value in (
                (name, params[name]) for name in aliases if name in params
            ):
                if (
                    value is not None
                    and min_value <= value <= max_value
                    and value_type(value) == value
                ):
                    valid_params.setdefault(setting, value_type(value))
                else:
                    log.warning(
                        "ignoring the unusable stored setting %s: %s", name, value
                    )
        return cls(**valid_params)


@dataclass(frozen=True)
class WinModel:
    """A fitted GBT model with the encodings and metadata needed to score bids."""

    trees: GBTClassificationModel
    rates: WinRates
    numbers: Sequence[str]
    settings: BoostSettings
    win_weight: float

    def score(self, bids: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add each bid's win probability. The ``is_winner`` label is never read."""
        features_df = self.rates.encode(bids).withColumn(
            "_features", _assemble_features(self.numbers)
        )
        return self.trees.transform(features_df).select(
            *bids.columns, _win_probability().alias(output_col)
        )

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        self.trees.save(f"{path}/trees")
        self.rates.table.write.parquet(f"{path}/win_rates")
        metadata = {
            "numbers": list(self.numbers),
            "settings": asdict(self.settings),
            "win_weight": self.win_weight,
            "overall_rate": self.rates.overall,
        }
        spark = self.rates.table.sparkSession
        files.write_text(spark, f"{path}/model.json", json.dumps(metadata, indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WinModel":
        """Load a model written by ``save``."""
        metadata = json.loads(files.read_text(spark, f"{path}/model.json"))
        rates_df = spark.read.schema(RATE_SCHEMA).parquet(f"{path}/win_rates")
        return cls(
            GBTClassificationModel.load(f"{path}/trees"),
            WinRates(rates_df, metadata["overall_rate"]),
            metadata["numbers"],
            BoostSettings(**metadata["settings"]),
            metadata["win_weight"],
        )


@dataclass(frozen=True)
class TrainingSet:
    """Encoded and weighted bids, reusable across fits with different hyperparameters."""

    examples: DataFrame
    rates: WinRates
    numbers: Sequence[str]
    win_weight: float
    seed: int

    @classmethod
    def of(
        cls,
        bids: DataFrame,
        numeric_cols: Sequence[str] = NUMERIC_FEATURES,
        seed: int = SEED,
        validation_df: DataFrame | None = None,
        concurrent_fits: int = 1,
    ) -> "TrainingSet | None":
        """Build a training set from staged bids, or return None unless both classes are present.

        Wins are weighted by the ratio of losses to wins. Bids in ``validation_df`` are not trained
        on, but drive early stopping. With more concurrent fits, each fit uses fewer tasks.
        """
        num_bids, num_wins = bids.selectExpr(
            "count(*)", "count_if(is_winner = 1)"
        ).first()
        if num_wins in (0, num_bids):
            return None
        win_weight = (num_bids - num_wins) / num_wins
        rates, encoded = fit_win_rates(bids, num_wins / num_bids, seed)
        df = encoded.withColumn("_held_out", lit(False))
        if validation_df is not None:
            df = df.unionByName(
                rates.encode(validation_df).withColumn("_held_out", lit(True))
            )

        # The classifier samples by row position, so fixed partitioning and ordering make the fit
        # reproducible. A session with fewer cores partitions differently, which acts like a new
        # seed. Every tree level shuffles across all tasks, so use only enough partitions to keep
        # the cores busy and the rows per task bounded.
        max_partitions = math.ceil(num_bids / (MIN_ROWS_PER_TASK * concurrent_fits))
        cores = bids.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(
            max_partitions, cores * math.ceil(num_bids / (MAX_ROWS_PER_TASK * cores))
        )
        examples = (
            df.repartition(num_partitions, *BID_KEY)
            .sortWithinPartitions(*BID_KEY)
            .select(
                *SCORED_BID,
                "_held_out",
                training_weight(win_weight).alias("_weight"),
                _assemble_features(numeric_cols).alias("_features"),
            )
        )
        return cls(checkpoint(examples), rates, numeric_cols, win_weight, seed)

    def fit(self, settings: BoostSettings, early_stopping: bool = False) -> WinModel:
        """Fit gradient-boosted trees; ``early_stopping`` requires a validation set."""
        classifier = GBTClassifier(
            featuresCol="_features",
            labelCol="is_winner",
            weightCol="_weight",
            predictionCol="",
            maxIter=settings.n_estimators,
            maxDepth=settings.depth,
            stepSize=settings.learning_rate,
            subsamplingRate=settings.subsample,
            minInstancesPerNode=settings.min_leaf_rows,
            minInfoGain=settings.min_split_gain,
            maxBins=settings.max_bins,
            seed=self.seed,
        )
        classifier.setRawPredictionCol("").setProbabilityCol("_chances")
        if early_stopping:
            trees = classifier.setValidationIndicatorCol("_held_out").fit(
                self.examples,
                {classifier.validationTol: settings.stop_gain + GAIN_EPSILON},
            )
        else:
            trees = classifier.fit(self.examples.filter("NOT _held_out"))
        return WinModel(trees, self.rates, self.numbers, settings, self.win_weight)

    def score_held_out(self, model: WinModel) -> DataFrame:
        """Return the validation bids with the ``probability`` from a model fitted on this set."""
        scored = model.trees.transform(self.examples.filter("_held_out"))
        return scored.select(*SCORED_BID, _win_probability().alias("probability"))


def score_or_empty(
    model: WinModel | None, bids: DataFrame, output_col: str = "probability"
) -> DataFrame:
    """Score the bids, or return an empty DataFrame if there is no model."""
    if model is None:
        return bids.limit(0).withColumn(output_col, lit(None).cast("double"))
    return model.score(bids, output_col)


def training_weight(win_weight: float) -> Column:
    """Return a bid's sample weight: ``win_weight`` for a win, otherwise 1."""
    return when(col("is_winner") == 1, win_weight).otherwise(1.0)


def _win_probability() -> Column:
    return vector_to_array(col("_chances"))[1]


def _assemble_features(numeric_cols: Sequence[str]) -> Column:
    features_sql = ", ".join(
        f"nvl(double({name}), {MISSING_SENTINEL}D)"
        for name in [*numeric_cols, *RATE_COLUMNS]
    )
    return array_to_vector(expr(f"array({features_sql})"))
