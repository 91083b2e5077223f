"""Candidate generation queries for the per-supplier recommenders."""

from pyspark.sql import DataFrame, SparkSession

from bidwright.config import FOLDS, SEED
from bidwright.plans.candidates import (
    CANDIDATE_KEY,
    PURCHASE_FEATURES,
    CandidateGenerator,
)
from bidwright.plans.features import with_month_and_code
from bidwright.queries.features import BID_FACTS_SQL
from bidwright.queries.inputs import QueryInputs
from bidwright.queries.splits import BIDS_WITH_SPLIT_SQL
from bidwright.sources.scratch import stage

MARKET_SQL = f"""
bids AS (SELECT {BID_FACTS_SQL}, split FROM ({BIDS_WITH_SPLIT_SQL})),
codes AS (SELECT DISTINCT supplier, reg_code FROM bids WHERE split = 'train'),
offers AS (SELECT DISTINCT split, purchase, reg_code, forsmallbiz, price, month FROM bids),
own AS (SELECT supplier, purchase, split AS own_split FROM bids)"""


def train_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training purchases in each supplier's regions and classes, labeled by whether it bid."""
    candidates = _build_candidate_generator(spark, data_dir).train_candidates()
    return candidates.select(*CANDIDATE_KEY, *PURCHASE_FEATURES, "target")


TRAIN_CANDIDATES_SQL = f"""
WITH {MARKET_SQL}
SELECT supplier, purchase, forsmallbiz, price, month, (own_split IS NOT NULL)::INT AS target
FROM codes JOIN offers USING (reg_code) LEFT JOIN own USING (supplier, purchase)
WHERE split = 'train' AND own_split IS DISTINCT FROM 'test'"""


def test_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout purchases to score per supplier, excluding its training candidates."""
    candidates = _build_candidate_generator(spark, data_dir).test_candidates()
    return candidates.select(*CANDIDATE_KEY, *PURCHASE_FEATURES, "target", "fallback")


TEST_CANDIDATES_SQL = f"""
WITH {MARKET_SQL},
     matched AS (SELECT supplier, offers.* FROM codes JOIN offers USING (reg_code)
                 WHERE split = 'test'),
     stranded AS (SELECT DISTINCT supplier, 'test' AS split
                  FROM codes ANTI JOIN matched USING (supplier)),
     start AS (SELECT *, false AS fallback FROM matched
               UNION ALL SELECT supplier, offers.*, true FROM stranded JOIN offers USING (split))
SELECT supplier, purchase, forsmallbiz, price, month,
       (own_split IS NOT DISTINCT FROM 'test')::INT AS target, fallback
FROM start ANTI JOIN ({TRAIN_CANDIDATES_SQL}) USING (supplier, purchase)
LEFT JOIN own USING (supplier, purchase)"""


def candidate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report candidate counts and test bid coverage per supplier for the region and class filter."""
    return _build_candidate_generator(spark, data_dir).coverage()


CANDIDATE_COVERAGE_SQL = f"""
WITH {MARKET_SQL},
     own_counts AS (SELECT supplier, count(DISTINCT reg_code) FILTER (split = 'train') AS n_codes,
                           count(*) FILTER (split = 'test') AS test_bids FROM bids GROUP BY 1),
     train AS (SELECT supplier, count(*) AS n_train FROM ({TRAIN_CANDIDATES_SQL}) GROUP BY 1),
     test AS (SELECT supplier, count(*) AS n, sum(target)::BIGINT AS hits
              FROM ({TEST_CANDIDATES_SQL}) GROUP BY 1)
SELECT supplier, n_codes, n_train, coalesce(n, 0) AS n_test, test_bids,
       coalesce(hits, 0) AS reachable, reachable / test_bids AS coverage
FROM own_counts JOIN train USING (supplier) LEFT JOIN test USING (supplier)"""


def recommender_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each supplier's training candidates to four stratified folds with balanced weights."""
    generator = _build_candidate_generator(spark, data_dir)
    candidate_counts = stage(
        generator.sizes().select("supplier", "n_train", "n_positives")
    )
    candidates = generator.folded_candidates(candidate_counts, FOLDS, SEED)
    return candidates.select(*CANDIDATE_KEY, "target", "fold", "weight")


def _build_candidate_generator(
    spark: SparkSession, data_dir: str
) -> CandidateGenerator:
    inputs = QueryInputs(spark, data_dir)
    return CandidateGenerator(
        with_month_and_code(inputs.train), with_month_and_code(inputs.test)
    )
