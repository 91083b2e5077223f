"""Jobs that publish the dashboard tables."""

from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from bidwright.jobs.workspace import Workspace
from bidwright.plans import dashboard, metrics
from bidwright.session import run_concurrently

PAGES = {
    "train_preview": dashboard.train_preview,
    "class_count_density": dashboard.class_count_density,
    "monthly_activity": dashboard.monthly_activity,
    "supplier_price_spread": dashboard.supplier_price_spread,
}


def publish_dashboard(workspace: Workspace) -> dict[str, DataFrame]:
    """Publish one small result table per dashboard page from the prepared training data."""
    train = workspace.datasets().read("train_data", vectors=False)

    def publish_page(name: str) -> DataFrame:
        return workspace.publish(name, PAGES[name](train))

    tasks = [partial(publish_page, name) for name in PAGES]
    return dict(zip(PAGES, run_concurrently(workspace.spark, tasks)))


def publish_metrics_board(workspace: Workspace, scores: DataFrame) -> DataFrame:
    """Publish evaluation metrics for each model and variant, computed from holdout scores."""
    return workspace.publish(
        "metrics_board", metrics.metrics_board(metrics.get_valid_scores(scores))
    )


def publish_trained_board(workspace: Workspace) -> DataFrame:
    """Publish metrics from the workspace's recommender and win predictor comparison scores."""
    scores = map(workspace.result, ["recommender_scores", "win_scores"])
    return workspace.publish("trained_board", metrics.build_detailed_metrics(*scores))


def get_overall_metrics(
    workspace: Workspace, model: str, variant: str, table_name: str = "metrics_board"
) -> Row | None:
    """Return overall metrics for a model and variant from 'metrics_board' or 'trained_board'."""
    df = workspace.result(table_name).filter(
        (col("model") == model) & (col("variant") == variant)
    )
    return (df.filter("supplier IS NULL") if "supplier" in df.columns else df).first()
