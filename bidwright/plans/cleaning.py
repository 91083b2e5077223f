"""Parse, validate and deduplicate raw purchase notices and participations.

The source versions its changes with ``record_id``: the highest is the latest, and rows with the
same id are duplicates. Latest rows are always selected with a plain aggregation, so duplicates are
combined before the shuffle, unused columns are pruned, and the same code runs on a stream.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from bidwright.functions.parsing import finite_or_null, parse_date, parse_flag, parse_id
from bidwright.operators.skew import with_columns_no_pushdown, skew_aware_join
from bidwright.sources.schemas import Schema

PURCHASE_SCHEMA: Schema = {
    "purchase": "bigint",
    "region_code": "int",
    "publish_date": "date",
    "purchase_name": "string",
    "forsmallbiz": "int",
    "price": "double",
    "customer": "bigint",
    "okpd2_code": "int",
    "okpd2_names": "string",
    "item_descriptions": "string",
}
TEXT_COLUMNS = ("purchase_name", "okpd2_names", "item_descriptions")
PURCHASE_FACTS_SCHEMA: Schema = {
    name: dtype for name, dtype in PURCHASE_SCHEMA.items() if name not in TEXT_COLUMNS
}
OUTCOME_SCHEMA: Schema = {
    "purchase": "bigint",
    "supplier": "bigint",
    "is_winner": "int",
}
BID_SCHEMA: Schema = OUTCOME_SCHEMA | PURCHASE_FACTS_SCHEMA
BID_KEY = ["purchase", "supplier"]
RECORD_ID_SCHEMA: Schema = {"record_id": "bigint"}

_REJECT_REASON_EXPR = """CASE WHEN purchase_id IS NULL THEN 'bad_purchase_id'
                  WHEN supplier_id IS NULL THEN 'bad_supplier_id'
                  WHEN (is_winner IN (0, 1)) IS NOT TRUE THEN 'bad_outcome' END"""


def parse_purchase_versions(raw: DataFrame) -> DataFrame:
    """Parse every version of the purchases with a valid id, keeping ``record_id``.

    A null description falls back to the original name, and a null name to the class names.
    """
    parsed = (
        _with_parsed_purchase_id(raw)
        .filter("purchase_id IS NOT NULL")
        .withColumns(
            {
                "purchase": col("purchase_id"),
                "publish_date": parse_date("min_publish_date"),
                "forsmallbiz": parse_flag(col("forsmallbiz")),
                "price": finite_or_null(col("price")),
                "customer": parse_id("customer"),
                "item_descriptions": expr("coalesce(item_descriptions, purchase_name)"),
                "purchase_name": expr("coalesce(purchase_name, okpd2_names)"),
            }
        )
    )
    return parsed.select(*PURCHASE_SCHEMA, "record_id")


def get_latest_purchases(raw: DataFrame) -> DataFrame:
    """Return the latest version of each purchase from ``parse_purchase_versions``."""
    return get_latest_records(
        parse_purchase_versions(raw), ["purchase"], list(PURCHASE_SCHEMA)[1:]
    )


def clean_purchases(raw: DataFrame) -> DataFrame:
    """Return the latest parsed row for each purchase, without ``record_id``."""
    return get_latest_purchases(raw).drop("record_id")


def get_invalid_purchases(raw: DataFrame) -> DataFrame:
    """Return deduplicated raw notices whose purchase id is invalid, with a ``reason``."""
    rejected = raw.filter(parse_id("purchase").isNull()).dropDuplicates(["record_id"])
    return rejected.withColumn("reason", lit("bad_purchase_id"))


def get_valid_participations(raw: DataFrame) -> DataFrame:
    """Parse both ids and keep the participations with valid ids and an outcome of 0 or 1."""
    valid = (
        _with_parsed_ids(raw)
        .filter(f"({_REJECT_REASON_EXPR}) IS NULL")
        .drop("purchase", "supplier")
    )
    return valid.withColumnsRenamed(
        {"purchase_id": "purchase", "supplier_id": "supplier"}
    )


def get_latest_outcomes(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the latest valid participation per purchase and supplier, with its ``record_id``.

    An invalid row never supersedes a valid one. ``keep`` lists extra raw columns to include.
    """
    return get_latest_records(
        get_valid_participations(raw), BID_KEY, ["is_winner", *keep]
    )


def get_bid_load_times(raw: DataFrame) -> DataFrame:
    """Return the ``loaded_at`` timestamp of each bid's latest valid participation."""
    return get_latest_outcomes(raw, ["loaded_at"]).select(*BID_KEY, "loaded_at")


def get_invalid_participations(raw: DataFrame) -> DataFrame:
    """Return deduplicated raw participations whose id or outcome is invalid, with a ``reason``."""
    with_reason = _with_parsed_ids(raw).selectExpr(
        *raw.columns, f"{_REJECT_REASON_EXPR} AS reason"
    )
    return with_reason.filter("reason IS NOT NULL").dropDuplicates(["record_id"])


def join_bids(
    outcomes: DataFrame, purchases: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Join outcomes to purchase facts, dropping outcomes with no matching purchase."""
    facts = purchases.selectExpr(*PURCHASE_FACTS_SCHEMA)
    return skew_aware_join(outcomes, facts, ["purchase"], "inner").selectExpr(
        *BID_SCHEMA, *keep
    )


def clean_bids(
    raw_purchases: DataFrame, raw_participations: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one parsed row per bid: a supplier's latest outcome on a known purchase."""
    outcomes = get_latest_outcomes(raw_participations, keep)
    return join_bids(outcomes, get_latest_purchases(raw_purchases), keep)


def count_bids_per_purchase(raw_participations: DataFrame) -> DataFrame:
    """Count ``bids`` and ``wins`` per purchase, including purchases with no notice."""
    return (
        get_latest_outcomes(raw_participations)
        .groupBy("purchase")
        .agg(expr("count(*) AS bids"), expr("sum(is_winner) AS wins"))
    )


def get_rejected_participations(
    raw_purchases: DataFrame, raw_participations: DataFrame
) -> DataFrame:
    """Return the participation records dropped by cleaning, with the first applicable reason."""
    columns = ["record_id", "purchase", "supplier", "is_winner"]
    records = _with_parsed_ids(raw_participations.select(*columns).distinct())
    latest = clean_bids(raw_purchases, raw_participations, ["record_id"]).selectExpr(
        "purchase AS purchase_id", "supplier AS supplier_id", "record_id AS newest"
    )
    reason = f"""coalesce({_REJECT_REASON_EXPR}, CASE WHEN newest IS NULL THEN 'unknown_purchase'
                                          WHEN record_id < newest THEN 'superseded' END)"""
    return (
        skew_aware_join(records, latest, ["purchase_id", "supplier_id"])
        .selectExpr(*columns, f"{reason} AS reason")
        .filter("reason IS NOT NULL")
    )


def defect_counts(
    raw_purchases: DataFrame, raw_participations: DataFrame
) -> dict[str, int]:
    """Count the rows of both tables by validation status, without shuffling the raw rows."""
    notices = _with_parsed_purchase_id(raw_purchases).selectExpr(
        "'purchases.' || IF(purchase_id IS NULL, 'bad_purchase_id', 'usable') AS finding"
    )
    outcomes = _with_parsed_ids(raw_participations).selectExpr(
        f"'participations.' || nvl({_REJECT_REASON_EXPR}, 'usable') AS finding"
    )
    return dict(sorted(notices.union(outcomes).groupBy("finding").count().collect()))


def build_quality_report(
    raw_purchases: DataFrame, raw_participations: DataFrame
) -> DataFrame:
    """Count the raw rows and cleaned purchases flagged by each data quality check."""
    id_flags = raw_purchases.select(
        "record_id", parse_id("purchase").isNotNull().alias("has_id")
    )
    record_checks = (
        id_flags.groupBy("record_id", "has_id")
        .count()
        .selectExpr(
            "sum(count - 1) AS repeated_row",
            "count_if(NOT has_id) AS bad_id",
            "count_if(has_id) AS superseded",
        )
    )
    purchases = clean_purchases(raw_purchases).join(
        count_bids_per_purchase(raw_participations), "purchase", "left"
    )
    # Each purchase has exactly one latest record, so superseded = valid records - purchases.
    purchase_checks = purchases.selectExpr(
        "-count(*) AS superseded",
        "count_if(publish_date IS NULL) AS no_date",
        "count_if(customer IS NULL) AS no_customer",
        "count_if(region_code IS NULL) AS no_region",
        "count_if(okpd2_code IS NULL) AS no_class",
        "count_if(forsmallbiz IS NULL) AS no_forsmallbiz",
        "count_if(price IS NULL) AS no_price",
        "count_if(price <= 0) AS price_not_positive",
        "count_if(bids IS NULL) AS no_bids",
        "count_if(wins = 0) AS no_winner",
        "count_if(wins > 1) AS several_winners",
    )
    checks = record_checks.unionByName(purchase_checks, allowMissingColumns=True)
    totals = checks.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in checks.columns)
    )
    return totals.unpivot([], totals.columns, "check_name", "n_rows")


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return ``value_cols`` from the row with the highest ``record_id`` for each key."""
    agg_exprs = [
        f"max_by({name}, record_id) AS {name}"
        for name in value_cols
        if name != "record_id"
    ]
    return df.groupBy(*key_cols).agg(
        *map(expr, [*agg_exprs, "max(record_id) AS record_id"])
    )


def _with_parsed_purchase_id(raw: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(raw, purchase_id=parse_id("purchase"))


def _with_parsed_ids(raw: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(
        raw, purchase_id=parse_id("purchase"), supplier_id=parse_id("supplier")
    )
