"""Batch and streaming Parquet readers, and small DataFrames built from local data."""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bidwright.sources.schemas import TABLES, Schema, SchemaError, to_cast_exprs, to_ddl


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(data_dir, name))


def read_checked(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet table, failing on missing columns that Spark would fill with nulls."""
    df = spark.read.parquet(path)
    missing_cols = [name for name in schema if name not in df.columns]
    if missing_cols:
        raise SchemaError(f"{path} lacks the columns {', '.join(missing_cols)}")
    return df.selectExpr(*to_cast_exprs(schema))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream that picks up newly added files."""
    # The file source accepts a single file only as a glob, so use one with a single alternative.
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", data_dir)
    reader = spark.readStream.schema(to_ddl(TABLES[name]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        table_path(escaped_dir, f"{{{name}}}")
    )


def small_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few local rows, with size statistics for the query planner."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
