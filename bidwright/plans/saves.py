"""Queries over the model save history: latest entries, parameters and freshness."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from bidwright.functions.parsing import parse_decimal
from bidwright.operators.ranking import first_per_group
from bidwright.operators.skew import skew_aware_join

RECOMMENDER = "recommender"
WIN_MAIN = "win_main"
WIN_SECOND = "win_second"
WIN_BASIC = "win_basic"
ENTRY_KEY = ["model", "supplier"]
WIN_SAVES_FILTER = "supplier IS NULL"
ALL_SAVES_FILTER = "true"


def get_latest_entries(saves: DataFrame) -> DataFrame:
    """Return the latest save per model and supplier by training time, not arrival order."""
    return first_per_group(saves, ENTRY_KEY, [desc("saved_at"), desc("save_id")])


def filter_recommender_entries(entries: DataFrame) -> DataFrame:
    """Return the recommender entries that have a supplier."""
    return entries.filter(f"model = '{RECOMMENDER}' AND supplier IS NOT NULL")


def parse_entry_params(entries: DataFrame) -> DataFrame:
    """Parse the ``name: value`` lines in ``params`` into one row per entry and parameter.

    If a name is repeated, its last value is used. Empty values and 'null' become null.
    ``number`` holds the parsed value when it is a valid decimal.
    """
    lines = entries.selectExpr(
        *ENTRY_KEY, r"posexplode(split(params, '\n')) AS (place, line)"
    )
    params = lines.filter("contains(line, ':')").selectExpr(
        *ENTRY_KEY,
        "place",
        "trim(substring_index(line, ':', 1)) AS name",
        "trim(substring(line, instr(line, ':') + 1)) AS value",
    )
    return (
        params.filter("name != ''")
        .groupBy(*ENTRY_KEY, "name")
        .agg(expr("max_by(IF(value IN ('', 'null'), NULL, value), place) AS value"))
        .withColumn("number", parse_decimal(col("value")))
    )


def check_recommender_freshness(
    bids: DataFrame, entries: DataFrame, min_bids: int
) -> DataFrame:
    """Classify each supplier's recommender as missing, stale or fresh.

    A recommender is stale if any of the supplier's bids was loaded after it was saved. Suppliers
    with fewer than ``min_bids`` bids are excluded. ``bids`` must have a ``loaded_at`` column.
    """
    recommenders = filter_recommender_entries(entries).select(
        "supplier", "save_id", "saved_at"
    )
    bid_counts = (
        skew_aware_join(bids, recommenders, ["supplier"])
        .groupBy("supplier", "save_id")
        .agg(
            expr("count(*) AS bids"),
            expr("count_if(save_id IS NULL OR loaded_at > saved_at) AS new_bids"),
        )
    )
    return bid_counts.filter(f"bids >= {min_bids}").selectExpr(
        "* EXCEPT (bids)",
        """CASE WHEN save_id IS NULL THEN 'missing' WHEN new_bids > 0 THEN 'stale'
                ELSE 'fresh' END AS status""",
    )
