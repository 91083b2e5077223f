"""Evaluation metrics and recommendations computed from stored holdout scores."""

from pyspark.sql import DataFrame, SparkSession

from bidwright.jobs.dashboard import publish_metrics_board
from bidwright.jobs.workspace import Workspace
from bidwright.plans import metrics, records
from bidwright.queries.files import IMPORT_SUBMISSIONS_SQL
from bidwright.sources.scratch import new_scratch_path
from bidwright.sources.tables import read_table

MODEL_VARIANT_KEY = ["model", "variant"]

VALID_SCORES_SQL = """
SELECT DISTINCT * FROM holdout_scores
WHERE label IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)"""


def build_metrics_sql(scores_sql: str, group_by: str) -> str:
    """Build SQL for per-group metrics, deriving ROC-AUC from the mean ranks of the positives."""
    return f"""
    SELECT {group_by}, count(*) AS n_rows, count(*) FILTER (label = 1) AS positives,
           count(*) FILTER (label = 0) AS negatives,
           (sum(mean_rank * label) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS roc_auc,
           count(*) FILTER (score > 0.5 AND label = 1) AS tp,
           count(*) FILTER (score > 0.5 AND label = 0) AS fp,
           positives - tp AS fn, negatives - fp AS tn, (tp + tn) / n_rows AS accuracy,
           tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
           avg(-ln(greatest(CASE label WHEN 1 THEN score ELSE 1 - score END, 1e-15))) AS logloss
    FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                    + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mean_rank
          FROM ({scores_sql}))
    GROUP BY {group_by}"""


MODEL_METRICS_SQL = build_metrics_sql(VALID_SCORES_SQL, "model, variant")


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC per model and variant."""
    metrics_df = metrics.quality(_load_valid_scores(spark, data_dir), MODEL_VARIANT_KEY)
    return metrics_df.select(*MODEL_VARIANT_KEY, "positives", "negatives", "roc_auc")


ROC_AUC_BY_MODEL_SQL = f"""
SELECT model, variant, positives, negatives, roc_auc FROM ({MODEL_METRICS_SQL})"""


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC per model and variant to within 0.005, without sorting the scores."""
    return metrics.estimate_roc_auc(
        _load_valid_scores(spark, data_dir), MODEL_VARIANT_KEY
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, F1 and log loss per model variant."""
    metrics_df = metrics.compute_classification_metrics(
        _load_valid_scores(spark, data_dir), MODEL_VARIANT_KEY
    )
    return metrics_df.selectExpr(
        *MODEL_VARIANT_KEY, "tp", "fp", "fn", "tn", *metrics.METRIC_COLUMNS[1:]
    )


CLASSIFICATION_METRICS_SQL = f"""
SELECT model, variant, tp, fp, fn, tn, accuracy, precision, recall, f1, logloss
FROM ({MODEL_METRICS_SQL})"""


def supplier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute evaluation metrics for each supplier's recommender."""
    return metrics.compute_supplier_metrics(_load_valid_scores(spark, data_dir))


SUPPLIER_METRICS_SQL = f"""
SELECT variant, supplier, n_rows, positives, roc_auc, accuracy, precision, recall, f1, logloss
FROM ({build_metrics_sql(VALID_SCORES_SQL, "model, variant, supplier")}) WHERE model = 'recommender'"""


def metrics_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return metrics for the baseline and tuned recommender and win predictor."""
    workspace = Workspace(spark, new_scratch_path(spark, "workspace"))
    return publish_metrics_board(
        workspace, read_table(spark, data_dir, "holdout_scores")
    )


METRICS_BOARD_SQL = f"""
FROM (SELECT model, variant, roc_auc, precision, recall, f1, logloss
      FROM ({MODEL_METRICS_SQL}) WHERE model = 'win_main'
      UNION ALL
      SELECT 'recommender', variant, avg(roc_auc), avg(precision), avg(recall), avg(f1),
             avg(logloss)
      FROM ({SUPPLIER_METRICS_SQL}) GROUP BY variant)
WHERE variant IN ('basic', 'best')"""


def blend_win_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both win models and their averaging ensemble on the bids scored by both."""
    return metrics.compute_ensemble_metrics(_load_valid_scores(spark, data_dir))


BLENDED_SCORES_SQL = f"""
SELECT variant, label, unnest(['win_main', 'win_second', 'ensemble']) AS model,
       unnest([a.score, b.score, (a.score + b.score) / 2]) AS score
FROM ({VALID_SCORES_SQL}) a JOIN ({VALID_SCORES_SQL}) b USING (variant, purchase, supplier, label)
WHERE a.model = 'win_main' AND b.model = 'win_second'"""

BLEND_WIN_METRICS_SQL = f"""
SELECT variant, model, n_rows, roc_auc, accuracy, precision, recall, f1, logloss
FROM ({build_metrics_sql(BLENDED_SCORES_SQL, "variant, model")})"""


def top_five_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's top five recommended purchases, ranked by stored score."""
    return metrics.recommend_from_stored_scores(
        read_table(spark, data_dir, "holdout_scores")
    )


TOP_FIVE_FROM_SCORES_SQL = """
SELECT variant, supplier,
       row_number() OVER (PARTITION BY variant, supplier
                          ORDER BY score DESC, purchase)::INT AS rank,
       purchase, score
FROM (SELECT DISTINCT * FROM holdout_scores)
WHERE model = 'recommender' AND score > 0.5 AND score <= 1 AND NOT isnan(score)
QUALIFY rank <= 5"""


def top_five_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the tuned model's top five recommendations against each supplier's actual bids."""
    recommended = top_five_from_scores(spark, data_dir).filter("variant = 'best'")
    actual = records.parse_submission_pairs(
        read_table(spark, data_dir, "submission_lists")
    )
    return metrics.compute_hit_rate(recommended, actual)


TOP_FIVE_HIT_RATE_SQL = f"""
WITH truth AS (SELECT supplier, list(purchase) AS real FROM ({IMPORT_SUBMISSIONS_SQL}) GROUP BY 1),
     advice AS (SELECT supplier, list(purchase) AS listed FROM ({TOP_FIVE_FROM_SCORES_SQL})
                WHERE variant = 'best' GROUP BY 1)
SELECT supplier, len(real) AS actual, coalesce(len(listed), 0) AS recommended,
       len(list_intersect(real, coalesce(listed, []))) AS hits,
       hits / greatest(recommended, 1) AS precision, hits / actual AS recall
FROM truth LEFT JOIN advice USING (supplier)"""


def _load_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.get_valid_scores(read_table(spark, data_dir, "holdout_scores"))
