"""Model evaluation: ROC-AUC, confusion matrix counts and derived metrics.

Metrics are computed from rows with a ``label`` (0 or 1) and a ``score`` in [0, 1].
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, desc, expr, lit

from bidwright.config import SHORTLIST_SIZE, THRESHOLD
from bidwright.operators.ranking import top_per_group
from bidwright.operators.running import with_running_aggregates, sum_preceding
from bidwright.operators.skew import skew_aware_join
from bidwright.sources.scratch import stage

METRIC_COLUMNS = ["roc_auc", "accuracy", "precision", "recall", "f1", "logloss"]
PROBABILITY_EPSILON = 1e-15
AUC_TOLERANCE = 0.005
BINS_PER_LOGIT = 128

_SUM_EXPRS = [
    "sum(positives) AS positives",
    "sum(negatives) AS negatives",
    f"sum(IF(score > {THRESHOLD}D, positives, 0)) AS tp",
    f"sum(IF(score > {THRESHOLD}D, negatives, 0)) AS fp",
    f"""sum(-positives * ln(greatest(score, {PROBABILITY_EPSILON}D))
            - negatives * ln(greatest(1 - score, {PROBABILITY_EPSILON}D))) AS loss""",
]
_METRIC_EXPRS = [
    "positives + negatives AS n_rows",
    "positives - tp AS fn",
    "negatives - fp AS tn",
    "(tp + negatives - fp) / (positives + negatives) AS accuracy",
    "nvl(try_divide(tp, tp + fp), 0) AS precision",
    "nvl(try_divide(tp, positives), 0) AS recall",
    "nvl(try_divide(2 * tp, tp + fp + positives), 0) AS f1",
    "loss / (positives + negatives) AS logloss",
]
_ROC_AUC_EXPR = """try_divide(sum(positives * (negatives_below + negatives / 2)),
                         double(sum(positives)) * sum(negatives)) AS roc_auc"""
_LABEL_COUNT_EXPRS = [
    "count_if(label = 1) AS positives",
    "count_if(label = 0) AS negatives",
]


def get_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the deduplicated rows that have a valid label and score."""
    return scores.filter("label IN (0, 1) AND score BETWEEN 0 AND 1").distinct()


def compute_classification_metrics(
    scores: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, F1 and log loss per group."""
    label_counts = scores.selectExpr(
        *group_cols, "score", "label AS positives", "1 - label AS negatives"
    )
    return (
        label_counts.groupBy(*group_cols)
        .agg(*map(expr, _SUM_EXPRS))
        .selectExpr("* EXCEPT (loss)", *_METRIC_EXPRS)
    )


def quality(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute classification metrics and exact ``roc_auc`` (null for single-class groups).

    Labels are first counted per distinct score. Each positive is credited with all lower-scored
    negatives and half of the tied ones, so one running total replaces pairwise comparison.
    """
    label_counts = stage(
        scores.groupBy(*group_cols, "score").agg(*map(expr, _LABEL_COUNT_EXPRS))
    )
    ranked = with_running_aggregates(
        label_counts,
        group_cols,
        ["score"],
        {"negatives_below": sum_preceding(col("negatives"))},
    )
    totals = ranked.groupBy(*group_cols).agg(*map(expr, [*_SUM_EXPRS, _ROC_AUC_EXPR]))
    return totals.selectExpr("* EXCEPT (loss)", *_METRIC_EXPRS)


def macro_average_metrics(
    supplier_metrics: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the unweighted mean of each metric across per-supplier models, ignoring nulls."""
    return supplier_metrics.groupBy(*group_cols).agg(
        *(expr(f"avg({name}) AS {name}") for name in METRIC_COLUMNS)
    )


def estimate_roc_auc(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate ROC-AUC to within ``AUC_TOLERANCE`` from a histogram of score logits.

    Only pairs in the same bin can be misranked, so the histogram also gives an error bound. The
    rare groups whose scores are too tightly clustered to meet the tolerance are computed exactly.
    """
    logit = (
        f"ln((score + {PROBABILITY_EPSILON}D) / (1 - score + {PROBABILITY_EPSILON}D))"
    )
    bins = scores.groupBy(
        *group_cols, expr(f"floor({logit} * {BINS_PER_LOGIT}) AS bin")
    ).agg(*map(expr, [*_LABEL_COUNT_EXPRS, "min(score) < max(score) AS mixed"]))
    # Window partitions stay small: a group has fewer than 9,000 bins regardless of its row count.
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_tolerance = f"""sum(IF(mixed, positives * (negatives / 2), 0))
                > {AUC_TOLERANCE}D * sum(positives) * sum(negatives) AS doubtful"""
    estimates = stage(
        bins.withColumn(
            "negatives_below",
            coalesce(F.sum("negatives").over(preceding_window), lit(0)),
        )
        .groupBy(*group_cols)
        .agg(*map(expr, [*_SUM_EXPRS[:2], _ROC_AUC_EXPR, exceeds_tolerance]))
    )
    within_tolerance = estimates.filter("NOT doubtful").drop("doubtful")
    fallback_groups = estimates.filter("doubtful").select(*group_cols)
    if fallback_groups.isEmpty():
        return within_tolerance
    exact_metrics = quality(
        skew_aware_join(scores, fallback_groups, group_cols, "left_semi"), group_cols
    )
    return within_tolerance.unionByName(exact_metrics.select(*within_tolerance.columns))


def compute_supplier_metrics(scores: DataFrame) -> DataFrame:
    """Compute recommender metrics per variant and supplier."""
    return quality(
        scores.filter("model = 'recommender'"), ["variant", "supplier"]
    ).select("variant", "supplier", "n_rows", "positives", *METRIC_COLUMNS)


def metrics_board(scores: DataFrame) -> DataFrame:
    """Compute dashboard metrics: overall for the win predictor, macro-averaged for recommenders."""
    dashboard_scores = scores.filter(
        "model IN ('recommender', 'win_main') AND variant IN ('basic', 'best')"
    )
    with_owner = dashboard_scores.selectExpr(
        "*", "IF(model = 'recommender', supplier, NULL) AS owner"
    )
    model_metrics = quality(with_owner, ["model", "variant", "owner"])
    return macro_average_metrics(model_metrics, ["model", "variant"]).drop("accuracy")


def unpivot_variant_scores(predictions: DataFrame, label_col: str) -> DataFrame:
    """Unpivot ``basic_probability`` and ``best_probability`` into one row per ``variant``."""
    stack_expr = "stack(2, 'basic', basic_probability, 'best', best_probability) AS (variant, score)"
    return predictions.selectExpr("supplier", f"{label_col} AS label", stack_expr)


def build_detailed_metrics(
    recommender_scores: DataFrame, win_scores: DataFrame
) -> DataFrame:
    """Compute counts and metrics for both variants of the win predictor and each recommender.

    Rows with a null supplier are totals. Recommender totals sum the per-supplier counts and
    macro-average the metrics.
    """
    recommender_long = unpivot_variant_scores(recommender_scores, "target").selectExpr(
        "*", "'recommender' AS model"
    )
    win_long = unpivot_variant_scores(win_scores, "is_winner").selectExpr(
        "*", "'win_main' AS model"
    )
    scores = recommender_long.unionByName(
        win_long.drop("supplier"), allowMissingColumns=True
    )
    group_cols = ["model", "variant"]
    count_cols = ["n_rows", "positives", "tp", "fp"]
    metrics = stage(
        quality(scores, [*group_cols, "supplier"]).select(
            *group_cols, "supplier", *count_cols, *METRIC_COLUMNS
        )
    )
    totals = metrics.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in count_cols),
        *(avg(name).alias(name) for name in METRIC_COLUMNS),
    )
    return metrics.filter("supplier IS NOT NULL").unionByName(
        totals, allowMissingColumns=True
    )


def compute_ensemble_metrics(scores: DataFrame) -> DataFrame:
    """Evaluate both win models and their average on bids that both scored with the same label."""
    paired_scores = (
        scores.filter("model IN ('win_main', 'win_second')")
        .groupBy("variant", "purchase", "supplier", "label")
        .agg(
            expr("max(score) FILTER (WHERE model = 'win_main') AS main"),
            expr("max(score) FILTER (WHERE model = 'win_second') AS second"),
        )
        .filter("main IS NOT NULL AND second IS NOT NULL")
    )
    model_scores = paired_scores.selectExpr(
        "variant",
        "label",
        """stack(3, 'win_main', main, 'win_second', second,
                    'ensemble', (main + second) / 2) AS (model, score)""",
    )
    return quality(model_scores, ["variant", "model"]).select(
        "variant", "model", "n_rows", *METRIC_COLUMNS
    )


def select_top_recommendations(
    df: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Select and rank each group's top purchases above the threshold; ties go to the lower id."""
    recommended = df.filter(f"{score_col} > {THRESHOLD}D AND {score_col} <= 1")
    return top_per_group(
        recommended, group_cols, [desc(score_col), "purchase"], SHORTLIST_SIZE
    )


def recommend_from_stored_scores(scores: DataFrame) -> DataFrame:
    """Return the top recommendations per variant and supplier from stored recommender scores."""
    recommended = scores.filter(f"model = 'recommender' AND score > {THRESHOLD}D")
    deduplicated = recommended.select(
        "variant", "supplier", "purchase", "score"
    ).distinct()
    ranked = select_top_recommendations(deduplicated, ["variant", "supplier"], "score")
    return ranked.select("variant", "supplier", "rank", "purchase", "score")


def compute_hit_rate(recommended: DataFrame, actual: DataFrame) -> DataFrame:
    """Compute precision and recall of each supplier's recommendations against its actual bids."""
    join_keys = ["supplier", "purchase"]
    pairs = actual.selectExpr(*join_keys, "true AS real").join(
        recommended.selectExpr(*join_keys, "true AS listed"), join_keys, "full"
    )
    counts = pairs.groupBy("supplier").agg(
        expr("count(real) AS actual"),
        expr("count(listed) AS recommended"),
        expr("count_if(real AND listed) AS hits"),
    )
    return counts.filter("actual > 0").selectExpr(
        "*",
        "nvl(try_divide(hits, recommended), 0) AS precision",
        "hits / actual AS recall",
    )
