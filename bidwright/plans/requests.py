"""Derive the service's responses from its request log.

A recommender must be trained in the same session (one run of the service) before it can serve
recommendations, and only suppliers in the directory can have one.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from bidwright.operators.asof import as_of_join
from bidwright.operators.skew import skew_aware_join
from bidwright.plans.saves import ENTRY_KEY, RECOMMENDER, WIN_MAIN

TRAINING_ROUTES = ("train_recommender", "train_and_recommend")
SUPPLIER_ROUTES = (*TRAINING_ROUTES, "recommend")
OPEN_ROUTES = ("home", "train_win", "predict_win")
SUPPLIER_REQUEST_FILTER = f"route IN {SUPPLIER_ROUTES} AND user_id IS NOT NULL"
SESSION_USER_KEY = ["session_id", "user_id"]


def get_requesting_suppliers(requests: DataFrame, *routes: str) -> DataFrame:
    """Return the distinct suppliers that called any of the given routes."""
    matching_requests = requests.filter(col("route").isin(*routes)).filter(
        "user_id IS NOT NULL"
    )
    return matching_requests.selectExpr("user_id AS supplier").distinct()


def resolve_request_statuses(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Determine the ``status`` of each request, given the directory of known suppliers."""
    known_suppliers = directory.selectExpr(
        "supplier AS user_id", "true AS known"
    ).distinct()
    sort_key = "struct(requested_at, request_id)"
    first_trainings = (
        requests.filter(f"route IN {TRAINING_ROUTES}")
        .groupBy(*SESSION_USER_KEY)
        .agg(expr(f"min({sort_key}) AS first_training"))
    )
    enriched = skew_aware_join(
        skew_aware_join(requests.distinct(), known_suppliers, ["user_id"]),
        first_trainings,
        SESSION_USER_KEY,
    )
    return enriched.selectExpr(
        "request_id",
        "session_id",
        "route",
        "user_id",
        f"""CASE WHEN route IN {OPEN_ROUTES} THEN 'ok'
                 WHEN route NOT IN {SUPPLIER_ROUTES} OR user_id IS NULL THEN 'invalid'
                 WHEN route = 'recommend'
                     THEN IF(known AND first_training < {sort_key}, 'served', 'not_loaded')
                 WHEN known IS NULL THEN 'unknown_supplier'
                 WHEN route = 'train_recommender' THEN 'trained'
                 ELSE 'served' END AS status""",
    )


def loaded_models(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Count trained, served and refused recommender requests per session and supplier."""
    counts = (
        resolve_request_statuses(requests.filter(SUPPLIER_REQUEST_FILTER), directory)
        .groupBy(*SESSION_USER_KEY)
        .agg(
            expr("count_if(status = 'trained') AS trained"),
            expr("count_if(status = 'served') AS served"),
            expr("count_if(status IN ('not_loaded', 'unknown_supplier')) AS refused"),
        )
    )
    return counts.selectExpr("*", "trained + served > 0 AS loaded")


def lookup_models_as_of(requests: DataFrame, saves: DataFrame) -> DataFrame:
    """Look up the model's latest ``save_id`` as of each scoring request, or null if none exists."""
    scoring_requests = (
        requests.filter("route IN ('recommend', 'predict_win')")
        .selectExpr(
            "request_id",
            f"IF(route = 'recommend', '{RECOMMENDER}', '{WIN_MAIN}') AS model",
            "IF(route = 'recommend', user_id, NULL) AS supplier",
            "requested_at AS moment",
        )
        .distinct()
    )
    loadable_saves = saves.filter(
        f"model = IF(supplier IS NULL, '{WIN_MAIN}', '{RECOMMENDER}')"
    )
    history = loadable_saves.selectExpr(
        *ENTRY_KEY, "saved_at AS moment", "save_id"
    ).distinct()
    joined = as_of_join(
        scoring_requests, history, ENTRY_KEY, "moment", "request_id", "save_id"
    )
    return joined.select("request_id", "model", "save_id")
