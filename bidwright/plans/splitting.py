"""Train/test splits, cross-validation folds and split reports for bids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from bidwright.config import DEFAULT_SPLIT, FOLDS, SEED, SplitConfig
from bidwright.functions.parsing import parse_id
from bidwright.operators.running import count_preceding, with_running_aggregates
from bidwright.operators.sampling import assign_stratified_folds, stratified_split
from bidwright.operators.skew import skew_aware_join
from bidwright.plans.cleaning import BID_KEY, clean_bids
from bidwright.session import get_slice_rows
from bidwright.sources.tables import small_table

TRAIN_FILTER = "split = 'train'"
TEST_FILTER = "split = 'test'"


def split_bids(
    bids: DataFrame, config: SplitConfig = DEFAULT_SPLIT, sizes: DataFrame | None = None
) -> DataFrame:
    """Drop suppliers with too few bids and make a train/test split stratified by supplier.

    ``bids`` should be staged, unless ``sizes`` provides an estimated ``count`` per ``supplier``.
    """
    return stratified_split(
        bids,
        "supplier",
        BID_KEY,
        config.test_share,
        config.min_bids,
        config.seed,
        sizes,
    )


def clean_and_split(
    raw_purchases: DataFrame, raw_participations: DataFrame
) -> DataFrame:
    """Clean and split the bids, detecting hot keys from the raw ``supplier`` column alone."""
    sizes = raw_participations.groupBy(parse_id("supplier").alias("supplier")).count()
    return split_bids(clean_bids(raw_purchases, raw_participations), sizes=sizes)


def chunk_holdout_purchases(test_bids: DataFrame) -> DataFrame:
    """Collect each supplier's staged holdout ``purchases`` into sorted chunks of bounded size."""
    bids = test_bids.select("supplier", "purchase")
    ranked = with_running_aggregates(
        bids, ["supplier"], ["purchase"], {"rank": count_preceding()}
    )
    chunk_index = expr(f"rank DIV {get_slice_rows(test_bids.sparkSession)} AS part")
    purchases = expr("sort_array(collect_list(purchase)) AS purchases")
    return ranked.groupBy("supplier", chunk_index).agg(purchases)


def merge_purchase_chunks(chunks: DataFrame) -> DataFrame:
    """Merge each supplier's chunks into one unbounded array, as the exchange format requires."""
    merge_expr = "flatten(sort_array(collect_list(struct(part, purchases))).purchases) AS purchases"
    return chunks.groupBy("supplier").agg(expr(merge_expr))


def compute_split_overlap(split: DataFrame) -> DataFrame:
    """Label each purchase as train-only, test-only or both; overlap may cause data leakage."""
    counts = split.groupBy("purchase").agg(
        expr(f"count_if({TRAIN_FILTER}) AS train_bids"),
        expr(f"count_if({TEST_FILTER}) AS test_bids"),
    )
    return counts.selectExpr(
        "*",
        """CASE WHEN test_bids = 0 THEN 'train_only' WHEN train_bids = 0 THEN 'test_only'
                ELSE 'both' END AS side""",
    )


def build_preparation_funnel(bids: DataFrame, split: DataFrame) -> DataFrame:
    """Report the record counts and loss-to-win ratio at each preparation stage."""
    outcome_columns = ["purchase", "supplier", "is_winner"]
    bids_by_stage = bids.selectExpr("'clean' AS stage", *outcome_columns).union(
        split.selectExpr("explode(array('frequent', split)) AS stage", *outcome_columns)
    )
    stage_names = [("clean",), ("frequent",), ("train",), ("test",)]
    placeholders = small_table(bids.sparkSession, stage_names, {"stage": "string"})
    return (
        bids_by_stage.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("stage")
        .agg(
            expr("count(is_winner) AS bids"),
            expr("count(DISTINCT purchase) AS purchases"),
            expr("count(DISTINCT supplier) AS suppliers"),
            expr("count_if(is_winner = 1) AS wins"),
        )
        .selectExpr("*", "try_divide(bids - wins, wins) AS class_ratio")
    )


def assign_win_folds(
    bids: DataFrame, n_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign staged bids to cross-validation folds, stratified by outcome.

    ``positive_weight`` is the positive class weight to use when the row's fold is held out: the
    ratio of losses to wins in the other folds.
    """
    spark = bids.sparkSession
    class_counts = dict(bids.groupBy("is_winner").count().collect())

    def count_train_bids(outcome: int, fold: int) -> int:
        total = class_counts.get(outcome, 0)
        return total - len(range(fold, total, n_folds))

    weights = [
        (
            fold,
            (
                count_train_bids(0, fold) / count_train_bids(1, fold)
                if count_train_bids(1, fold)
                else None
            ),
        )
        for fold in range(n_folds)
    ]
    bids_with_folds = assign_stratified_folds(
        bids, ["is_winner"], BID_KEY, n_folds, seed
    )
    fold_weights = small_table(
        spark, weights, {"fold": "int", "positive_weight": "double"}
    )
    return skew_aware_join(bids_with_folds, broadcast(fold_weights), ["fold"])
