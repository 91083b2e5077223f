"""Queries over the model registry and the service's request log."""

from pyspark.sql import DataFrame, SparkSession

from bidwright.config import DEFAULT_SPLIT
from bidwright.models.registry import SAVE, ModelRegistry
from bidwright.plans import cleaning, requests, saves
from bidwright.queries.cleaning import CURRENT_OUTCOMES_SQL
from bidwright.queries.files import DECIMAL_PATTERN
from bidwright.queries.inputs import CUTOFF, QueryInputs
from bidwright.queries.splits import SPLIT_BIDS_SQL
from bidwright.sources.scratch import new_scratch_path


def registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert model saves in two batches, split at the cutoff, and return the registry entries."""
    history = QueryInputs(spark, data_dir).table("model_saves")
    registry = ModelRegistry(spark, new_scratch_path(spark, "registry"))
    registry.upsert(history.filter(f"saved_at < TIMESTAMP_NTZ '{CUTOFF}'"))
    registry.upsert(history.filter(f"saved_at >= TIMESTAMP_NTZ '{CUTOFF}'"))
    return registry.entries().select(*SAVE, "saves")


REGISTRY_ENTRIES_SQL = """
SELECT model, supplier, save_id, saved_at, params, count(DISTINCT save_id) OVER entry AS saves
FROM model_saves WINDOW entry AS (PARTITION BY model, supplier)
QUALIFY row_number() OVER (entry ORDER BY saved_at DESC, save_id DESC) = 1"""


def registry_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest recommenders' hyperparameters, one row per supplier and parameter."""
    history = saves.filter_recommender_entries(
        QueryInputs(spark, data_dir).table("model_saves")
    )
    return saves.parse_entry_params(saves.get_latest_entries(history)).drop("model")


REGISTRY_PARAMS_SQL = f"""
WITH lines AS (SELECT supplier, unnest(string_split(params, chr(10))) AS line,
                      generate_subscripts(string_split(params, chr(10)), 1) AS place
               FROM ({REGISTRY_ENTRIES_SQL}) WHERE model = 'recommender' AND supplier IS NOT NULL)
SELECT supplier, trim(line[:instr(line, ':') - 1], ' ') AS name,
       nullif(nullif(trim(line[instr(line, ':') + 1:], ' '), ''), 'null') AS value,
       CASE WHEN regexp_full_match(value, '{DECIMAL_PATTERN}')
             AND isfinite(TRY_CAST(value AS DOUBLE)) THEN TRY_CAST(value AS DOUBLE) END AS number
FROM lines WHERE contains(line, ':') AND name != ''
QUALIFY row_number() OVER (PARTITION BY supplier, name ORDER BY place DESC) = 1"""


def stale_recommenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each supplier's recommender as missing, stale or fresh."""
    inputs = QueryInputs(spark, data_dir)
    bids = cleaning.clean_bids(*inputs.raw, keep=["loaded_at"])
    entries = saves.get_latest_entries(inputs.table("model_saves"))
    return saves.check_recommender_freshness(bids, entries, DEFAULT_SPLIT.min_bids)


STALE_RECOMMENDERS_SQL = f"""
SELECT supplier, save_id, count(*) FILTER (saved_at IS NULL OR loaded_at > saved_at) AS new_bids,
       CASE WHEN save_id IS NULL THEN 'missing' WHEN new_bids > 0 THEN 'stale'
            ELSE 'fresh' END AS status
FROM ({SPLIT_BIDS_SQL}) JOIN ({CURRENT_OUTCOMES_SQL}) USING (purchase, supplier)
LEFT JOIN (FROM ({REGISTRY_ENTRIES_SQL}) WHERE model = 'recommender') USING (supplier)
GROUP BY supplier, save_id"""


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the response status of each logged request."""
    inputs = QueryInputs(spark, data_dir)
    return requests.resolve_request_statuses(
        inputs.table("api_requests"), inputs.table("submission_lists")
    )


ANSWER_REQUESTS_SQL = """
WITH calls AS (SELECT DISTINCT *, user_id IN (SELECT supplier FROM submission_lists) AS known
               FROM api_requests)
SELECT request_id, session_id, route, user_id,
       CASE WHEN route IN ('home', 'train_win', 'predict_win') THEN 'ok'
            WHEN user_id IS NULL THEN 'invalid'
            WHEN route = 'train_recommender' THEN if(known, 'trained', 'unknown_supplier')
            WHEN route = 'train_and_recommend' THEN if(known, 'served', 'unknown_supplier')
            WHEN route = 'recommend' THEN
                if(known AND bool_or(route IN ('train_recommender', 'train_and_recommend'))
                             OVER (PARTITION BY session_id, user_id
                                   ORDER BY requested_at, request_id), 'served', 'not_loaded')
            ELSE 'invalid' END AS status
FROM calls"""


def request_model_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest saved model as of each scoring request's timestamp."""
    inputs = QueryInputs(spark, data_dir)
    return requests.lookup_models_as_of(
        inputs.table("api_requests"), inputs.table("model_saves")
    )


REQUEST_MODEL_LOOKUP_SQL = """
SELECT DISTINCT request_id, if(route = 'recommend', 'recommender', 'win_main') AS model,
       (SELECT save_id FROM model_saves saves
        WHERE saved_at <= requested_at
          AND if(route = 'recommend', saves.model = 'recommender' AND supplier = user_id,
                 saves.model = 'win_main' AND supplier IS NULL)
        ORDER BY saved_at DESC, save_id DESC LIMIT 1) AS save_id
FROM api_requests WHERE route IN ('recommend', 'predict_win')"""
