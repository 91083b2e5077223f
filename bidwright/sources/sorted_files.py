"""Tables that are globally sorted when their part files are read in name order."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from bidwright.session import get_task_count
from bidwright.sources.tables import small_table
from bidwright.sources.versions import VersionedFolder

# Spark pads part file numbers to five digits; beyond that they no longer sort by name.
MAX_PARTS = 100_000


def publish_sorted(
    df: DataFrame, path: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Write ``df`` sorted by ``order_by`` and read it back with a 1-based ``position`` column.

    The position is a row's index within its file, offset by the row count of all preceding files.
    This avoids a second sort, and only one count per file is collected to the driver.
    """
    spark = df.sparkSession
    num_partitions = min(get_task_count(spark), MAX_PARTS)
    with VersionedFolder(spark, path).new_version() as version_path:
        sorted_df = df.repartitionByRange(
            num_partitions, *order_by
        ).sortWithinPartitions(*order_by)
        sorted_df.write.option("maxRecordsPerFile", 0).parquet(version_path)
    stored_df = (
        spark.read.schema(df.schema)
        .parquet(version_path)
        .selectExpr("*", "_metadata.file_name AS _file", "_metadata.row_index AS _row")
    )
    row_counts = dict(sorted(stored_df.groupBy("_file").count().collect()))
    offsets = list(zip(row_counts, accumulate(row_counts.values(), initial=1)))
    offsets_df = small_table(spark, offsets, {"_file": "string", "_first": "bigint"})
    return stored_df.join(broadcast(offsets_df), "_file").selectExpr(
        "_first + _row AS position", *df.columns
    )
