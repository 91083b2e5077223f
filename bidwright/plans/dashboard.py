"""Dashboard aggregates computed from the training bids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, expr, row_number

from bidwright.operators.statistics import (
    binned_density_curve,
    density_curve,
    three_sigma_filter,
)
from bidwright.plans.features import FEATURE_SCHEMA, History
from bidwright.sources.scratch import stage

PREVIEW_ROWS = 5


def monthly_activity(train: DataFrame) -> DataFrame:
    """Count bids per calendar month across all years."""
    return (
        train.filter("month IS NOT NULL").groupBy("month").agg(expr("count(*) AS bids"))
    )


def supplier_price_spread(train: DataFrame) -> DataFrame:
    """Compute each supplier's price mean and stddev, dropping outliers by mean, then by stddev."""
    price_stats = train.groupBy("supplier").agg(
        expr("avg(price) AS mean_price"), expr("stddev_samp(price) AS std_price")
    )
    return three_sigma_filter(
        three_sigma_filter(stage(price_stats), "mean_price"), "std_price"
    )


def class_count_density(train: DataFrame) -> DataFrame:
    """Estimate the density of suppliers' distinct product class counts, weighted by bid count."""
    suppliers = (
        train.groupBy("supplier").count().join(History.of(train).breadth, "supplier")
    )
    counts = suppliers.groupBy("n_unique_okpd2").agg(expr("sum(count) AS count"))
    return density_curve(stage(counts), "n_unique_okpd2")


def price_density(purchases: DataFrame) -> DataFrame:
    """Estimate the density of positive prices on a log10 scale."""
    log_prices = stage(
        purchases.filter("price > 0").selectExpr("log10(price) AS magnitude")
    )
    return binned_density_curve(log_prices, "magnitude")


def train_preview(train: DataFrame) -> DataFrame:
    """Return the first training rows, ordered by supplier, publish date and purchase."""
    sort_cols = ["supplier", asc_nulls_last("publish_date"), "purchase"]
    head = train.orderBy(*sort_cols).limit(PREVIEW_ROWS)
    return head.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("position"), *FEATURE_SCHEMA
    )
