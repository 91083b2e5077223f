"""Smoothed win rates: target encoding for features with too many categories for tree splits.

The rates are joined as DataFrames, so the number of suppliers is not limited by memory.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from bidwright.functions.draws import hash_to_integer
from bidwright.operators.skew import skew_aware_join
from bidwright.plans.cleaning import BID_KEY
from bidwright.session import get_slice_rows
from bidwright.sources.scratch import stage

CATEGORIES = {"supplier": "bigint", "reg_code": "string"}
RATE_COLUMNS = [f"{category}_rate" for category in CATEGORIES]
RATE_SCHEMA = "feature string, value string, rate double"

# Smoothing strength: the pseudo-count of bids that shrinks each rate towards the overall rate.
PRIOR_BIDS = 10
ENCODING_FOLDS = 5


@dataclass(frozen=True)
class WinRates:
    """Win rates per category value, with the ``overall`` rate as the fallback for unseen values."""

    table: DataFrame
    overall: float

    def encode(self, bids: DataFrame, *extra_keys: str) -> DataFrame:
        """Add one rate column per category, joining on its native type rather than on strings."""
        for (category, dtype), rate_col in zip(CATEGORIES.items(), RATE_COLUMNS):
            rates = self._joined.filter(f"feature = '{category}'")
            join_key = f"try_cast(value AS {dtype}) AS {category}"
            bids = skew_aware_join(
                bids,
                rates.selectExpr(join_key, *extra_keys, f"rate AS {rate_col}"),
                [category, *extra_keys],
            )
        return bids.fillna(self.overall, RATE_COLUMNS)

    @cached_property
    def _joined(self) -> DataFrame:
        """The rate table, with a shuffle hash join hint to prevent a broadcast if it is large.

        Spark decides whether to broadcast by file size. Rates compress so well that it would
        otherwise build hash tables of hundreds of megabytes in one process.
        """
        is_small = self.table.count() <= get_slice_rows(self.table.sparkSession)
        return self.table if is_small else self.table.hint("shuffle_hash")


def fit_win_rates(
    bids: DataFrame, overall: float, seed: int
) -> tuple[WinRates, DataFrame]:
    """Return the win rates fitted on all ``bids``, and those bids encoded for training.

    To prevent target leakage, the bids are split into folds and each is encoded with out-of-fold
    rates.
    """
    bids_with_fold = bids.withColumn(
        "_part", hash_to_integer(BID_KEY, seed, "win rate") % ENCODING_FOLDS
    )
    stack_args = ", ".join(
        f"'{category}', string({category})" for category in CATEGORIES
    )
    unpivoted = bids_with_fold.selectExpr(
        "_part",
        "is_winner",
        f"stack({len(CATEGORIES)}, {stack_args}) AS (feature, value)",
    )
    fold_counts = unpivoted.groupBy("feature", "value", "_part").agg(
        expr("count(*) AS bids"), expr("sum(is_winner) AS wins")
    )
    value_window = Window.partitionBy("feature", "value")
    totals = fold_counts.withColumns(
        {
            "all_bids": F.sum("bids").over(value_window) + PRIOR_BIDS,
            "all_wins": F.sum("wins").over(value_window) + PRIOR_BIDS * overall,
        }
    )
    totals = stage(totals)
    out_of_fold_rates = totals.selectExpr(
        "*", "(all_wins - wins) / (all_bids - bids) AS rate"
    )
    rates = totals.selectExpr(
        "feature", "value", "all_wins / all_bids AS rate"
    ).distinct()
    return WinRates(rates, overall), WinRates(out_of_fold_rates, overall).encode(
        bids_with_fold, "_part"
    ).drop("_part")
