"""Queries for sampling, the train/test split and cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession

from bidwright.config import SEED
from bidwright.operators.sampling import exact_sample
from bidwright.plans import splitting
from bidwright.plans.cleaning import BID_KEY
from bidwright.queries.cleaning import CLEAN_BIDS_SQL
from bidwright.queries.inputs import QueryInputs
from bidwright.sources import exchange
from bidwright.sources.scratch import new_scratch_path

SAMPLE_FRACTION = 0.2


def sample_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible, exact-size random sample of 20% of the bids."""
    return exact_sample(
        QueryInputs(spark, data_dir).bids, BID_KEY, SAMPLE_FRACTION, SEED
    )


def split_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bids 80/20 into train and test per supplier, for suppliers with more than four bids."""
    return splitting.clean_and_split(*QueryInputs(spark, data_dir).raw).select(
        *BID_KEY, "split"
    )


BIDS_WITH_SPLIT_SQL = f"""
SELECT *, CASE WHEN row_number() OVER (PARTITION BY supplier
                                       ORDER BY md5(purchase || '|' || supplier || '|42'), purchase)
                    <= (count(*) OVER (PARTITION BY supplier) + 4) // 5
               THEN 'test' ELSE 'train' END AS split
FROM ({CLEAN_BIDS_SQL})
QUALIFY count(*) OVER (PARTITION BY supplier) > 4"""

SPLIT_BIDS_SQL = f"SELECT purchase, supplier, split FROM ({BIDS_WITH_SPLIT_SQL})"


def split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each purchase's bids in the train and test sets."""
    return splitting.compute_split_overlap(
        splitting.clean_and_split(*QueryInputs(spark, data_dir).raw)
    )


SPLIT_OVERLAP_SQL = f"""
SELECT purchase, count(*) FILTER (split = 'train') AS train_bids,
       count(*) FILTER (split = 'test') AS test_bids,
       CASE WHEN count(DISTINCT split) = 2 THEN 'both' ELSE min(split) || '_only' END AS side
FROM ({SPLIT_BIDS_SQL}) GROUP BY purchase"""


def preparation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record counts and the loss-to-win ratio after each preparation stage."""
    bids = QueryInputs(spark, data_dir).bids
    return splitting.build_preparation_funnel(bids, splitting.split_bids(bids))


PREPARATION_FUNNEL_SQL = f"""
WITH split AS ({BIDS_WITH_SPLIT_SQL}),
     members AS (SELECT 'clean' AS stage, purchase, supplier, is_winner FROM ({CLEAN_BIDS_SQL})
                 UNION ALL SELECT 'frequent', purchase, supplier, is_winner FROM split
                 UNION ALL SELECT split, purchase, supplier, is_winner FROM split)
SELECT stage, count(purchase) AS bids, count(DISTINCT purchase) AS purchases,
       count(DISTINCT supplier) AS suppliers, count(*) FILTER (is_winner = 1) AS wins,
       (bids - wins) / nullif(wins, 0) AS class_ratio
FROM (VALUES ('clean'), ('frequent'), ('train'), ('test')) stages(stage)
LEFT JOIN members USING (stage) GROUP BY stage"""


def win_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training bids to four folds stratified by outcome, with a class weight per fold."""
    bids_with_folds = splitting.assign_win_folds(QueryInputs(spark, data_dir).train)
    return bids_with_folds.select(*BID_KEY, "is_winner", "fold", "positive_weight")


def recommend_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each supplier's holdout purchases as one list per line and read them back."""
    chunks = splitting.chunk_holdout_purchases(QueryInputs(spark, data_dir).test)
    folder = new_scratch_path(spark, "recommend_submission")
    exchange.export_submission(splitting.merge_purchase_chunks(chunks), folder)
    return exchange.import_submission(spark, folder)


RECOMMEND_SUBMISSION_SQL = f"""
SELECT supplier, list(purchase ORDER BY purchase) AS purchases,
       '[' || string_agg(purchase, ', ' ORDER BY purchase) || ']' AS purchases_text
FROM ({SPLIT_BIDS_SQL}) WHERE split = 'test' GROUP BY supplier"""
