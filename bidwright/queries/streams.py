"""Queries that run each streaming job over all available input data."""

from pyspark.sql import DataFrame, SparkSession

from bidwright.jobs.win import train_win_models
from bidwright.plans.saves import WIN_MAIN, WIN_SAVES_FILTER
from bidwright.queries.cleaning import (
    CLEAN_BIDS_SQL,
    CURRENT_OUTCOMES_SQL,
    CURRENT_PURCHASES_SQL,
)
from bidwright.queries.features import REG_CODE_SQL, TRAIN_FEATURES_SQL
from bidwright.queries.files import INGEST_PARTICIPATIONS_SQL, INGEST_PURCHASES_SQL
from bidwright.queries.inputs import QueryInputs
from bidwright.queries.service import ANSWER_REQUESTS_SQL
from bidwright.queries.text import PURCHASE_LEMMAS_SQL
from bidwright.sources.scratch import new_scratch_path
from bidwright.sources.tables import read_table, stream_table
from bidwright.streaming import activity, loading, serving


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV records as they arrive and return audit counts per file."""
    job = loading.RecordStream(spark, new_scratch_path(spark, "records"))
    return job.catch_up(stream_table(spark, data_dir, "csv_lines"))


FILE_AUDIT_SQL = f"""
SELECT kind, file_name, status, count(*) AS records, min(line_no) AS first_line_no
FROM csv_lines JOIN (SELECT line_id, status FROM ({INGEST_PURCHASES_SQL}) UNION ALL
                     SELECT line_id, status FROM ({INGEST_PARTICIPATIONS_SQL})) USING (line_id)
GROUP BY kind, file_name, status"""


def stream_clean_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the cleaned bids from the purchase and participation streams."""
    streams = [
        stream_table(spark, data_dir, name) for name in ("purchases", "participations")
    ]
    return loading.BidStream(spark, new_scratch_path(spark, "bids")).catch_up(*streams)


def stream_purchase_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatise purchases once, as they arrive."""
    word_forms = read_table(spark, data_dir, "word_forms")
    job = loading.LemmaStream(spark, new_scratch_path(spark, "lemmas"), word_forms)
    return job.catch_up(stream_table(spark, data_dir, "purchases"))


CURRENT_LEMMAS_SQL = f"""
SELECT purchase, record_id, lemmas
FROM ({CURRENT_PURCHASES_SQL}) JOIN ({PURCHASE_LEMMAS_SQL}) USING (purchase)"""


def stream_purchase_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the bidder and winner counts per purchase."""
    job = activity.PurchaseSizeStream(spark, new_scratch_path(spark, "purchase_sizes"))
    return job.catch_up(stream_table(spark, data_dir, "participations"))


PURCHASE_SIZES_SQL = f"""
SELECT purchase, count(*) AS purchase_size, sum(is_winner)::BIGINT AS winners
FROM ({CURRENT_OUTCOMES_SQL}) GROUP BY purchase"""


def stream_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the bid and supplier counts per publication month."""
    purchases = QueryInputs(spark, data_dir).purchases
    job = activity.MonthlyActivityStream(
        spark, new_scratch_path(spark, "months"), purchases
    )
    return job.catch_up(stream_table(spark, data_dir, "participations"))


BIDS_PER_MONTH_SQL = f"""
SELECT year(publish_date)::INT AS year, month(publish_date)::INT AS month, count(*) AS bids,
       count(DISTINCT supplier) AS suppliers
FROM ({CLEAN_BIDS_SQL}) WHERE publish_date IS NOT NULL GROUP BY 1, 2"""


def stream_pair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the bid history lookup for each supplier-customer pair."""
    purchases = QueryInputs(spark, data_dir).purchases
    job = activity.PairHistoryStream(spark, new_scratch_path(spark, "pairs"), purchases)
    return job.catch_up(stream_table(spark, data_dir, "participations"))


PAIR_HISTORY_SQL = f"""
SELECT supplier, customer, count(*) AS bids, sum(is_winner)::BIGINT AS wins,
       last(purchase ORDER BY publish_date NULLS LAST, purchase) AS last_purchase,
       (last(is_winner ORDER BY publish_date NULLS LAST, purchase) = 1 AND wins >= 2)::INT
           AS flag_won
FROM ({CLEAN_BIDS_SQL}) WHERE customer IS NOT NULL GROUP BY supplier, customer"""


def stream_loaded_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which recommenders each service session has loaded and used."""
    known_suppliers = read_table(spark, data_dir, "submission_lists")
    job = activity.LoadedModelStream(
        spark, new_scratch_path(spark, "loaded_models"), known_suppliers
    )
    return job.catch_up(stream_table(spark, data_dir, "api_requests"))


LOADED_MODELS_SQL = f"""
SELECT session_id, user_id, count(*) FILTER (status = 'trained') AS trained,
       count(*) FILTER (status = 'served') AS served, count(*) - trained - served AS refused,
       trained + served > 0 AS loaded
FROM ({ANSWER_REQUESTS_SQL}) WHERE status NOT IN ('ok', 'invalid') GROUP BY session_id, user_id"""


def stream_purchase_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match new purchases to suppliers that have bid in the same region and product class."""
    train = QueryInputs(spark, data_dir).train_for_one_pass()
    job = serving.MatchStream(spark, new_scratch_path(spark, "matches"), train)
    return job.catch_up(stream_table(spark, data_dir, "evaluate_bids"))


PURCHASE_MATCHES_SQL = f"""
SELECT supplier, purchase, reg_code
FROM (SELECT DISTINCT supplier, reg_code FROM ({TRAIN_FEATURES_SQL}))
JOIN (SELECT DISTINCT purchase, {REG_CODE_SQL} AS reg_code FROM evaluate_bids) USING (reg_code)"""


def stream_win_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new bids with the stored win predictor as they arrive."""
    workspace = QueryInputs(spark, data_dir).workspace(
        "train_data", vectors=False, saves=WIN_SAVES_FILTER
    )
    train_win_models(workspace, WIN_MAIN)
    model = workspace.registry.load_win_model(WIN_MAIN)
    train = workspace.datasets().read("train_data", vectors=False)
    job = serving.ScoringStream(
        spark, new_scratch_path(spark, "win_scores"), model, train
    )
    return job.catch_up(stream_table(spark, data_dir, "evaluate_bids"))
