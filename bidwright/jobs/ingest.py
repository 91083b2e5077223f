"""Jobs that ingest raw text into typed tables and quarantine malformed records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from bidwright.plans.records import (
    ACCEPTED_FILTER,
    parse_records,
    parse_vectors,
    parse_submission_pairs,
    get_malformed_lists,
)
from bidwright.session import run_concurrently
from bidwright.sources.deliveries import read_delivery, read_records
from bidwright.sources.schemas import FIELDS_BY_KIND
from bidwright.sources.stored import publish
from bidwright.sources.versions import VersionedFolder


def ingest_records(lines: DataFrame, kind: str, folder: str) -> DataFrame:
    """Parse and write records of one type, and return all of them with their ``status``.

    Quarantined records retain their file name, line number and raw text.
    """
    return _write_by_verdict(parse_records(lines, kind), "line", folder)


def ingest_files(
    spark: SparkSession, source_path: str, kind: str, folder: str
) -> DataFrame:
    """Run ``ingest_records`` on a folder of UTF-8 files of one record type."""
    return ingest_records(read_records(spark, source_path, kind), kind, folder)


def ingest_folder(spark: SparkSession, source_path: str, folder: str) -> DataFrame:
    """Ingest a folder of mixed record types and return all records with their ``status``.

    ``ingest_records`` writes each type to a subfolder named after it. A file with an unrecognized
    header yields one 'bad_header' row and is recorded with its first line in the 'bad_files' table.
    """
    records = read_delivery(spark, source_path)
    bad_files = records.filter("kind IS NULL").withColumn("status", lit("bad_header"))
    tasks = [
        partial(ingest_records, records, kind, f"{folder}/{kind}")
        for kind in FIELDS_BY_KIND
    ]
    result = publish(bad_files, f"{folder}/bad_files")
    for ingested in run_concurrently(spark, tasks):
        result = result.unionByName(ingested.drop("verdict"), allowMissingColumns=True)
    return result


def accept_delivery(lines: DataFrame, folder: str) -> list[DataFrame]:
    """Ingest a delivery and return the accepted purchases and participations as raw rows."""

    def ingest_and_filter(kind: str) -> DataFrame:
        records = ingest_records(lines, kind, f"{folder}/{kind}")
        return records.filter("verdict = 'accepted'").withColumnRenamed(
            "line_id", "record_id"
        )

    return run_concurrently(
        lines.sparkSession,
        [partial(ingest_and_filter, kind) for kind in FIELDS_BY_KIND],
    )


def import_vectors(bids: DataFrame, folder: str) -> DataFrame:
    """Write partially prepared bids with parsed vectors and return all rows with ``status``."""
    return _write_by_verdict(parse_vectors(bids), "vectorized", folder)


def import_submissions(submissions: DataFrame, folder: str) -> DataFrame:
    """Quarantine malformed purchase lists and return supplier-purchase pairs from valid ones."""
    publish(get_malformed_lists(submissions), f"{folder}/quarantine")
    return parse_submission_pairs(submissions)


def _write_by_verdict(df: DataFrame, raw_text_col: str, folder: str) -> DataFrame:
    """Write the ``verdict=accepted`` and ``verdict=quarantine`` partitions in one pass and commit.

    Only quarantined rows retain ``raw_text_col``; their ``status`` is the rejection reason.
    """
    classified = df.withColumns(
        {
            raw_text_col: expr(f"IF({ACCEPTED_FILTER}, NULL, {raw_text_col})"),
            "verdict": expr(f"IF({ACCEPTED_FILTER}, 'accepted', 'quarantine')"),
        }
    )
    with VersionedFolder(df.sparkSession, folder).new_version() as version_path:
        classified.write.partitionBy("verdict").parquet(version_path)
    return df.sparkSession.read.schema(classified.schema).parquet(version_path)
