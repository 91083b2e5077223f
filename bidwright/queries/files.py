"""Queries that ingest source files and import or export the exchange formats."""

from pyspark.sql import DataFrame, SparkSession

from bidwright.config import VECTOR_SIZE
from bidwright.jobs import ingest
from bidwright.operators.skew import ensure_parallelism
from bidwright.plans import features, records
from bidwright.sources import exchange
from bidwright.sources.raw_files import read_delimited, write_delimited
from bidwright.sources.schemas import FIELDS_BY_KIND, PURCHASE_FIELDS
from bidwright.sources.scratch import new_scratch_path
from bidwright.sources.tables import read_table

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
FIELD_PATTERN = '("([^"]|"")*"|[^";][^;]*|)'
SPACE_PATTERN = r"[ \t\n\v\f\r]"

RECORD_FIELDS_SQL = f"""
SELECT *, CASE WHEN regexp_full_match(line || ';', '({FIELD_PATTERN};)*') THEN
    [nullif(CASE WHEN part[1] = '"' THEN replace(part[2:-2], '""', '"') ELSE part END, '')
     FOR part IN regexp_extract_all(line || ';', '{FIELD_PATTERN};', 1)] END AS f
FROM csv_lines WHERE line_no > 1"""


def ingest_purchases_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse purchase CSV records into typed rows, flagging malformed records."""
    return _ingest_records(spark, data_dir, "purchases")


INGEST_PURCHASES_SQL = f"""
WITH judged AS (
    SELECT line_id, f,
           CASE WHEN len(f) IS DISTINCT FROM 10 THEN 'bad_fields'
                WHEN NOT regexp_full_match(f[2], '[0-9]{{1,9}}')
                  OR NOT regexp_full_match(f[8], '[0-9]{{1,9}}')
                  OR NOT regexp_full_match(f[6], '{DECIMAL_PATTERN}')
                  OR (f[6] IS NOT NULL AND isfinite(TRY_CAST(f[6] AS DOUBLE)) IS NOT TRUE)
                THEN 'bad_number' ELSE 'ok' END AS status
    FROM ({RECORD_FIELDS_SQL}) WHERE kind = 'purchases')
SELECT line_id, status, v[1] AS purchase, v[2]::INT AS region_code, v[3] AS min_publish_date,
       v[4] AS purchase_name, v[5] AS forsmallbiz, v[6]::DOUBLE AS price, v[7] AS customer,
       v[8]::INT AS okpd2_code, v[9] AS okpd2_names, v[10] AS item_descriptions
FROM (SELECT *, CASE WHEN status = 'ok' THEN f END AS v FROM judged)"""


def ingest_participations_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse participation CSV records into typed rows, flagging malformed records."""
    return _ingest_records(spark, data_dir, "suppliers")


INGEST_PARTICIPATIONS_SQL = f"""
WITH judged AS (
    SELECT line_id, f, CASE WHEN len(f) IS DISTINCT FROM 3 THEN 'bad_fields'
                            WHEN f[3] IN ('0', '1') THEN 'ok' ELSE 'bad_outcome' END AS status
    FROM ({RECORD_FIELDS_SQL}) WHERE kind = 'suppliers')
SELECT line_id, status, v[1] AS purchase, v[2] AS supplier, v[3]::INT AS is_winner
FROM (SELECT *, CASE WHEN status = 'ok' THEN f END AS v FROM judged)"""


def raw_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw purchases losslessly through semicolon-delimited files."""
    output_dir = new_scratch_path(spark, "raw_purchases")
    write_delimited(
        ensure_parallelism(read_table(spark, data_dir, "purchases").drop("loaded_at")),
        output_dir,
    )
    return read_delimited(spark, output_dir, {"record_id": "bigint"} | PURCHASE_FIELDS)


RAW_CSV_ROUNDTRIP_SQL = """
SELECT record_id, nullif(purchase, '') AS purchase, region_code,
       nullif(min_publish_date, '') AS min_publish_date, nullif(purchase_name, '') AS purchase_name,
       nullif(forsmallbiz, '') AS forsmallbiz, CASE WHEN isfinite(price) THEN price END AS price,
       nullif(customer, '') AS customer, okpd2_code, nullif(okpd2_names, '') AS okpd2_names,
       nullif(item_descriptions, '') AS item_descriptions
FROM purchases"""


def import_evaluate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the evaluation bids' serialized vectors into arrays, reporting errors in ``status``."""
    bids = ensure_parallelism(read_table(spark, data_dir, "evaluate_bids"))
    imported = ingest.import_vectors(bids, new_scratch_path(spark, "evaluate_vectors"))
    return imported.select("row_index", "purchase", "supplier", "status", "vector")


IMPORT_EVALUATE_VECTORS_SQL = rf"""
WITH parsed AS (
    SELECT *, [TRY_CAST(part AS DOUBLE) FOR part IN
               regexp_extract_all(vectorized, '{DECIMAL_PATTERN}')] AS numbers FROM evaluate_bids)
SELECT row_index, purchase, supplier,
       CASE WHEN vectorized IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(vectorized, '\[{SPACE_PATTERN}*({DECIMAL_PATTERN}'
                     || '({SPACE_PATTERN}+{DECIMAL_PATTERN})*)?{SPACE_PATTERN}*\]')
              OR len([x FOR x IN numbers IF isfinite(x)]) < len(numbers) THEN 'malformed'
            WHEN len(numbers) != {VECTOR_SIZE} THEN 'wrong_length' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN numbers END AS vector
FROM parsed"""


def evaluate_vector_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the valid evaluation vectors into 100 columns, for tools without array support."""
    vectors = _load_bids_with_valid_vectors(spark, data_dir).select(
        "row_index", "purchase", "supplier", "vector"
    )
    return features.expand_vector_column(vectors, "vector", VECTOR_SIZE)


EVALUATE_VECTOR_COLUMNS_SQL = f"""
SELECT row_index, purchase, supplier,
       {", ".join(f"vector[{index + 1}] AS v{index}" for index in range(VECTOR_SIZE))}
FROM ({IMPORT_EVALUATE_VECTORS_SQL}) WHERE status = 'ok'"""


def export_evaluate_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the evaluation bids with valid vectors to CSV and read them back."""
    output_dir = new_scratch_path(spark, "evaluate_export")
    bids = _load_bids_with_valid_vectors(spark, data_dir).drop("vectorized", "status")
    exchange.export_bids(bids.withColumnRenamed("vector", "vectorized"), output_dir)
    return exchange.import_bids(spark, output_dir)


EXPORT_EVALUATE_SQL = f"""
SELECT bids.* REPLACE (nullif(min_publish_date, '') AS min_publish_date,
                       CASE WHEN isfinite(price) THEN price END AS price, vector AS vectorized)
FROM evaluate_bids bids JOIN ({IMPORT_EVALUATE_VECTORS_SQL}) USING (row_index)
WHERE status = 'ok'"""


def import_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the serialized purchase lists into (supplier, purchase) pairs."""
    submission_lists = read_table(spark, data_dir, "submission_lists")
    return ingest.import_submissions(
        submission_lists, new_scratch_path(spark, "submissions")
    )


VALID_LIST_SQL = rf"""
coalesce(regexp_full_match(purchases, '\[([0-9,]|{SPACE_PATTERN})*\]')
         AND NOT regexp_matches(purchases, '[0-9]{{19}}'), false)"""

IMPORT_SUBMISSIONS_SQL = f"""
SELECT DISTINCT supplier, unnest(regexp_extract_all(purchases, '[0-9]+'))::BIGINT AS purchase
FROM submission_lists WHERE {VALID_LIST_SQL}"""


def supplier_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service's known suppliers with counts of listed purchases and malformed lists."""
    return records.build_supplier_directory(
        read_table(spark, data_dir, "submission_lists")
    )


SUPPLIER_DIRECTORY_SQL = f"""
SELECT supplier, coalesce(any_value(listed), 0) AS n_purchases,
       count(*) FILTER (NOT {VALID_LIST_SQL}) AS bad_lists
FROM (SELECT DISTINCT * FROM submission_lists)
LEFT JOIN (SELECT supplier, count(*) AS listed FROM ({IMPORT_SUBMISSIONS_SQL}) GROUP BY 1)
     USING (supplier)
GROUP BY supplier"""


def _ingest_records(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    lines = read_table(spark, data_dir, "csv_lines")
    ingested = ingest.ingest_records(lines, kind, new_scratch_path(spark, kind))
    return ingested.selectExpr("line_id", "status", *FIELDS_BY_KIND[kind])


def _load_bids_with_valid_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    bids = ensure_parallelism(read_table(spark, data_dir, "evaluate_bids"))
    return records.parse_vectors(bids).filter(records.ACCEPTED_FILTER)
