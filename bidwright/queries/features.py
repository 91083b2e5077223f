"""Feature engineering queries for training, holdout and new bids."""

from pyspark.sql import DataFrame, SparkSession

from bidwright.plans import cleaning, features
from bidwright.plans.features import FEATURE_SCHEMA, History
from bidwright.queries.cleaning import CLEAN_BIDS_SQL, PUBLISH_DATE_SQL
from bidwright.queries.inputs import QueryInputs
from bidwright.queries.splits import BIDS_WITH_SPLIT_SQL
from bidwright.sources.scratch import new_scratch_path
from bidwright.sources.stored import publish

REG_CODE_SQL = (
    "coalesce(region_code::TEXT, 'nan') || '_' || coalesce(okpd2_code::TEXT, 'nan')"
)

BID_FACTS_SQL = f"""
purchase, supplier, is_winner, forsmallbiz, price, customer, month(publish_date)::INT AS month,
{REG_CODE_SQL} AS reg_code, count(*) OVER (PARTITION BY purchase) AS purchase_size"""


def train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training features: month, region-class code, bidder count, repeat win, class count."""
    return features.build_train_features(QueryInputs(spark, data_dir).train).drop(
        "publish_date"
    )


DATED_TRAIN_FEATURES_SQL = f"""
SELECT {BID_FACTS_SQL},
       (is_winner = 1 AND customer IS NOT NULL
        AND sum(is_winner) OVER (PARTITION BY supplier, customer
                                 ORDER BY publish_date NULLS LAST, purchase) > 1)::INT AS flag_won,
       count(DISTINCT okpd2_code) OVER (PARTITION BY supplier) AS n_unique_okpd2, publish_date
FROM ({BIDS_WITH_SPLIT_SQL}) WHERE split = 'train'"""

TRAIN_FEATURES_SQL = (
    f"SELECT * EXCLUDE (publish_date) FROM ({DATED_TRAIN_FEATURES_SQL})"
)


def test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for the holdout bids, using supplier history from the training set only."""
    inputs = QueryInputs(spark, data_dir)
    return features.build_scoring_features(
        inputs.test, History.of(inputs.train)
    ).selectExpr(*FEATURE_SCHEMA)


HISTORY_JOINS_SQL = f"""
LEFT JOIN (SELECT supplier, customer,
                  last(flag_won ORDER BY publish_date NULLS LAST, purchase) AS last_flag
           FROM ({DATED_TRAIN_FEATURES_SQL}) GROUP BY 1, 2) USING (supplier, customer)
LEFT JOIN (SELECT DISTINCT supplier, n_unique_okpd2 AS breadth FROM ({TRAIN_FEATURES_SQL}))
     USING (supplier)"""

TEST_FEATURES_SQL = f"""
SELECT {BID_FACTS_SQL}, coalesce(last_flag, 0) AS flag_won, breadth AS n_unique_okpd2
FROM ({BIDS_WITH_SPLIT_SQL}) {HISTORY_JOINS_SQL} WHERE split = 'test'"""


def evaluate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for new bids, with defaults for suppliers and customers unseen in training."""
    inputs = QueryInputs(spark, data_dir)
    bids = features.parse_new_bids(inputs.table("evaluate_bids"))
    bid_features = features.build_scoring_features(bids, History.of(inputs.train))
    return bid_features.selectExpr("row_index", *FEATURE_SCHEMA)


EVALUATE_FEATURES_SQL = f"""
SELECT row_index, {BID_FACTS_SQL}, coalesce(last_flag, 0) AS flag_won,
       coalesce(breadth, 1) AS n_unique_okpd2
FROM (SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price),
             {PUBLISH_DATE_SQL} AS publish_date FROM evaluate_bids) {HISTORY_JOINS_SQL}"""


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time features for each dated bid, using only its supplier's earlier bids."""
    return features.with_point_in_time_features(
        QueryInputs(spark, data_dir).bids
    ).select(
        *cleaning.BID_KEY,
        "publish_date",
        "prior_bids",
        "prior_wins",
        "prior_classes",
        "prior_win",
    )


POINT_IN_TIME_FEATURES_SQL = f"""
SELECT purchase, supplier, publish_date, count(*) OVER earlier AS prior_bids,
       coalesce(sum(is_winner) OVER earlier, 0)::BIGINT AS prior_wins,
       count(DISTINCT okpd2_code) OVER earlier AS prior_classes,
       CASE WHEN customer IS NULL THEN 0
            ELSE coalesce(max(is_winner) OVER with_customer, 0) END AS prior_win
FROM ({CLEAN_BIDS_SQL}) WHERE publish_date IS NOT NULL
WINDOW earlier AS (PARTITION BY supplier ORDER BY publish_date, purchase
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       with_customer AS (PARTITION BY supplier, customer ORDER BY publish_date, purchase
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ordinal encodings of the win predictor's two categorical features."""
    codes = features.category_codes(QueryInputs(spark, data_dir).train_for_one_pass())
    return publish(codes, new_scratch_path(spark, "category_codes"))


CATEGORY_CODES_SQL = f"""
WITH train AS ({TRAIN_FEATURES_SQL})
SELECT 'supplier' AS feature, supplier::TEXT AS value,
       row_number() OVER (ORDER BY supplier) - 1 AS code, count(*) AS bids,
       sum(is_winner)::BIGINT AS wins
FROM train GROUP BY supplier
UNION ALL
SELECT 'reg_code', reg_code, row_number() OVER (ORDER BY reg_code) - 1, count(*),
       sum(is_winner)::BIGINT
FROM train GROUP BY reg_code"""


def approx_supplier_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct product classes, regions and customers per supplier."""
    return features.estimate_supplier_cardinalities(
        cleaning.clean_bids(*QueryInputs(spark, data_dir).raw)
    )
