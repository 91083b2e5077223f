"""Queries for the dashboard's charts and tables."""

from pyspark.sql import DataFrame, SparkSession

from bidwright.plans import dashboard, features
from bidwright.queries.features import DATED_TRAIN_FEATURES_SQL, TRAIN_FEATURES_SQL
from bidwright.queries.inputs import QueryInputs


def class_count_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of the bidding suppliers' product class counts."""
    return dashboard.class_count_density(QueryInputs(spark, data_dir).train)


CLASS_COUNT_DENSITY_SQL = f"""
WITH counts AS (SELECT n_unique_okpd2 AS v FROM ({TRAIN_FEATURES_SQL})),
     spread AS (SELECT stddev_samp(v) * count(*) ** -0.2 AS h, min(v) - 3 * h AS low,
                       max(v) + 3 * h AS high FROM counts HAVING min(v) < max(v)),
     grid AS (SELECT unnest(range(200))::INT AS point, h, low, high FROM spread),
     curve AS (SELECT point, low + point * (high - low) / 199 AS x,
                      (SELECT avg(exp(-0.5 * ((low + point * (high - low) / 199 - v) / h) ** 2))
                       FROM counts) / (h * sqrt(2 * pi())) AS height FROM grid)
SELECT point, x, CASE WHEN height < 1e-300 THEN 0 ELSE height END AS density FROM curve"""


def approx_price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of purchase prices on a log scale."""
    return dashboard.price_density(QueryInputs(spark, data_dir).purchases)


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training bids by month of year."""
    return dashboard.monthly_activity(QueryInputs(spark, data_dir).train_for_one_pass())


MONTHLY_ACTIVITY_SQL = f"""
SELECT month, count(*) AS bids FROM ({TRAIN_FEATURES_SQL}) WHERE month IS NOT NULL GROUP BY month"""


def supplier_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price mean and standard deviation per supplier, excluding outlier suppliers."""
    return dashboard.supplier_price_spread(
        QueryInputs(spark, data_dir).train_for_one_pass()
    )


SUPPLIER_PRICE_SPREAD_SQL = f"""
WITH suppliers AS (SELECT supplier, avg(price) AS mean_price, stddev_samp(price) AS std_price
                   FROM ({TRAIN_FEATURES_SQL}) GROUP BY supplier),
     usual_means AS (FROM suppliers QUALIFY abs(mean_price - avg(mean_price) OVER ())
                                            < 3 * stddev_samp(mean_price) OVER ())
FROM usual_means QUALIFY abs(std_price - avg(std_price) OVER ())
                         < 3 * stddev_samp(std_price) OVER ()"""


def train_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the training data."""
    return dashboard.train_preview(
        features.build_train_features(QueryInputs(spark, data_dir).train)
    )


TRAIN_PREVIEW_SQL = f"""
SELECT row_number() OVER (ORDER BY supplier, publish_date NULLS LAST, purchase)::INT AS position,
       * EXCLUDE (publish_date)
FROM ({DATED_TRAIN_FEATURES_SQL}) QUALIFY position <= 5"""
