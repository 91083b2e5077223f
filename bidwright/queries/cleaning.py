"""Queries that clean the raw tables, report on rejected rows and remove price outliers."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from bidwright.functions.parsing import parse_id
from bidwright.operators.statistics import (
    remove_outliers_iteratively,
    three_sigma_filter,
)
from bidwright.plans import cleaning
from bidwright.queries.inputs import QueryInputs
from bidwright.sources.scratch import new_scratch_path, stage
from bidwright.sources.sorted_files import publish_sorted
from bidwright.sources.stored import publish
from bidwright.sources.tables import small_table

log = logging.getLogger(__name__)

FILTER_PASS_SCHEMA = {
    "round_no": "int",
    "n_prices": "bigint",
    "mean_price": "double",
    "std_price": "double",
    "removed": "bigint",
}


def parse_id_sql(column: str) -> str:
    """Return a SQL expression that extracts the numeric part of a prefixed ID."""
    id_expr = f"split_part({column}, '_', 2)"
    return f"CASE WHEN regexp_full_match({id_expr}, '[0-9]{{1,18}}') THEN {id_expr}::BIGINT END"


PUBLISH_DATE_SQL = """
CASE WHEN regexp_full_match(left(min_publish_date, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND left(min_publish_date, 4) != '0000'
     THEN TRY_CAST(left(min_publish_date, 10) AS DATE) END"""


def clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest typed row per purchase, logging the number rejected for an invalid ID."""
    inputs = QueryInputs(spark, data_dir)
    n_rejected = inputs.table("purchases").filter(parse_id("purchase").isNull()).count()
    log.info("%d purchase rows have no readable id", n_rejected)
    return inputs.purchases


CURRENT_PURCHASES_SQL = f"""
SELECT id AS purchase, region_code, {PUBLISH_DATE_SQL} AS publish_date,
       coalesce(raw.purchase_name, okpd2_names) AS purchase_name,
       CASE forsmallbiz WHEN 't' THEN 1 WHEN 'f' THEN 0 END AS forsmallbiz,
       CASE WHEN isfinite(price) THEN price END AS price,
       {parse_id_sql("customer")} AS customer, okpd2_code, okpd2_names,
       coalesce(item_descriptions, raw.purchase_name) AS item_descriptions, record_id
FROM (SELECT *, {parse_id_sql("purchase")} AS id FROM purchases) raw
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_id DESC) = 1"""

CLEAN_PURCHASES_SQL = f"SELECT * EXCLUDE (record_id) FROM ({CURRENT_PURCHASES_SQL})"


def clean_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per bid: a supplier's latest outcome on a known purchase."""
    return cleaning.clean_bids(*QueryInputs(spark, data_dir).raw)


CURRENT_OUTCOMES_SQL = f"""
SELECT * FROM (SELECT {parse_id_sql("purchase")} AS purchase, {parse_id_sql("supplier")} AS supplier,
                      is_winner, record_id, loaded_at FROM participations)
WHERE purchase IS NOT NULL AND supplier IS NOT NULL AND is_winner IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY purchase, supplier ORDER BY record_id DESC) = 1"""

CLEAN_BIDS_SQL = f"""
SELECT purchase, supplier, is_winner, region_code, publish_date, forsmallbiz, price, customer,
       okpd2_code
FROM ({CURRENT_OUTCOMES_SQL}) JOIN ({CURRENT_PURCHASES_SQL}) USING (purchase)"""


def rejected_participations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the participations dropped during cleaning, with a rejection reason."""
    rejected = cleaning.get_rejected_participations(*QueryInputs(spark, data_dir).raw)
    return publish(rejected, new_scratch_path(spark, "quarantine"))


REJECTED_PARTICIPATIONS_SQL = f"""
SELECT DISTINCT record_id, purchase, supplier, is_winner,
       CASE WHEN {parse_id_sql("purchase")} IS NULL THEN 'bad_purchase_id'
            WHEN {parse_id_sql("supplier")} IS NULL THEN 'bad_supplier_id'
            WHEN is_winner IS NULL OR is_winner NOT IN (0, 1) THEN 'bad_outcome'
            WHEN {parse_id_sql("purchase")} NOT IN (SELECT purchase FROM ({CLEAN_PURCHASES_SQL}))
                THEN 'unknown_purchase'
            WHEN record_id NOT IN (SELECT record_id FROM ({CURRENT_OUTCOMES_SQL}))
                THEN 'superseded' END AS reason
FROM participations WHERE reason IS NOT NULL"""


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw purchases that fail each data quality check."""
    return cleaning.build_quality_report(*QueryInputs(spark, data_dir).raw)


RAW_QUALITY_REPORT_SQL = f"""
WITH current AS ({CURRENT_PURCHASES_SQL}),
     outcomes AS (SELECT purchase, sum(is_winner) AS wins FROM ({CLEAN_BIDS_SQL}) GROUP BY 1)
SELECT 'repeated_row' AS check_name, count(*) - count(DISTINCT record_id) AS n_rows FROM purchases
UNION ALL SELECT 'bad_id', count(DISTINCT record_id) FROM purchases
          WHERE {parse_id_sql("purchase")} IS NULL
UNION ALL SELECT 'superseded', count(DISTINCT record_id) FROM purchases
          WHERE {parse_id_sql("purchase")} IS NOT NULL
            AND record_id NOT IN (SELECT record_id FROM current)
UNION ALL SELECT 'no_date', count(*) FROM current WHERE publish_date IS NULL
UNION ALL SELECT 'no_customer', count(*) FROM current WHERE customer IS NULL
UNION ALL SELECT 'no_region', count(*) FROM current WHERE region_code IS NULL
UNION ALL SELECT 'no_class', count(*) FROM current WHERE okpd2_code IS NULL
UNION ALL SELECT 'no_forsmallbiz', count(*) FROM current WHERE forsmallbiz IS NULL
UNION ALL SELECT 'no_price', count(*) FROM current WHERE price IS NULL
UNION ALL SELECT 'price_not_positive', count(*) FROM current WHERE price <= 0
UNION ALL SELECT 'no_bids', count(*) FROM current ANTI JOIN outcomes USING (purchase)
UNION ALL SELECT 'no_winner', count(*) FROM outcomes WHERE wins = 0
UNION ALL SELECT 'several_winners', count(*) FROM outcomes WHERE wins > 1"""


def sorted_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all bids sorted by supplier and publish date, and return them with their position."""
    inputs = QueryInputs(spark, data_dir)
    sort_keys = ["supplier", asc_nulls_last("publish_date"), "purchase"]
    published = publish_sorted(
        inputs.bids, new_scratch_path(spark, "sorted_bids"), sort_keys
    )
    return published.select(
        "position", "supplier", "publish_date", "purchase", "is_winner"
    )


SORTED_BIDS_SQL = f"""
SELECT row_number() OVER (ORDER BY supplier, publish_date NULLS LAST, purchase) AS position,
       supplier, publish_date, purchase, is_winner
FROM ({CLEAN_BIDS_SQL})"""


def price_inliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchases priced strictly within three standard deviations of the mean."""
    return three_sigma_filter(stage(_load_prices(spark, data_dir)), "price")


PRICE_INLIERS_SQL = f"""
SELECT purchase, price FROM ({CLEAN_PURCHASES_SQL})
QUALIFY abs(price - avg(price) OVER ()) < 3 * stddev_samp(price) OVER ()
    AND min(price) OVER () < max(price) OVER ()"""


def price_inliers_iterated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove price outliers until convergence, write the inliers and return per-pass statistics."""
    inliers, pass_stats = remove_outliers_iteratively(
        _load_prices(spark, data_dir), "price"
    )
    publish(inliers, new_scratch_path(spark, "price_inliers"))
    remaining_counts = [stats.count for stats in pass_stats[1:] + pass_stats[-1:]]
    rows = [
        (round_no, stats.count, stats.mean, stats.std, stats.count - n_remaining)
        for round_no, (stats, n_remaining) in enumerate(
            zip(pass_stats, remaining_counts), start=1
        )
    ]
    return small_table(spark, rows, FILTER_PASS_SCHEMA)


PRICE_INLIERS_ITERATED_SQL = f"""
WITH RECURSIVE survivors AS (
    SELECT 1 AS round_no, price FROM ({CLEAN_PURCHASES_SQL}) WHERE price IS NOT NULL
    UNION ALL
    SELECT round_no + 1, price
    FROM (SELECT *, abs(price - avg(price) OVER ()) < 3 * stddev_samp(price) OVER ()
                    OR min(price) OVER () = max(price) OVER () AS stays FROM survivors)
    QUALIFY stays AND NOT bool_and(stays) OVER ())
SELECT round_no, count(*) AS n_prices, avg(price) AS mean_price, stddev_samp(price) AS std_price,
       coalesce(count(*) - lead(count(*)) OVER (ORDER BY round_no), 0) AS removed
FROM survivors GROUP BY round_no"""


def _load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return QueryInputs(spark, data_dir).purchases.select("purchase", "price")
