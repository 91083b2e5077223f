"""Schemas and readers for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from bidwright.sources import files
from bidwright.sources.schemas import Schema, to_ddl
from bidwright.sources.tables import table_path

# A Parquet file up to this size is usually one row group, which only one task can read.
ROW_GROUP_BYTES = 128 << 20

CORPUS_TABLES: dict[str, Schema] = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(to_ddl(CORPUS_TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning a single small file across cores."""
    df = read_corpus(spark, data_dir, name)
    is_single_file = len(df.inputFiles()) == 1
    if (
        is_single_file
        and files.total_bytes(spark, table_path(data_dir, name)) <= ROW_GROUP_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
