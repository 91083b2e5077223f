"""SparkSession setup and accessors for the library's configuration settings."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SLICE_ROWS = "spark.bidwright.sliceRows"
BASIS_BROADCAST_BYTES = "spark.bidwright.basisBroadcastBytes"
MATRIX_ENTRIES_PER_TASK = "spark.bidwright.matrixEntriesPerTask"

ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

DEFAULT_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    **ROCKSDB_STATE_STORE_CONF,
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with adaptive skew handling and disk-backed streaming state."""
    builder = SparkSession.builder.appName("bidwright").config(
        map=DEFAULT_CONF | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_task_count(spark: SparkSession) -> int:
    """Return the partition count for steps that are compute-heavy relative to their input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_slice_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split into slices for separate tasks."""
    return int(spark.conf.get(SLICE_ROWS, "50000"))


def get_basis_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for term-by-component matrices; larger ones are joined."""
    return int(spark.conf.get(BASIS_BROADCAST_BYTES, str(128 << 20)))


def get_matrix_entries_per_task(spark: SparkSession) -> int:
    """Return the target maximum number of entries per task in a pass over the text matrix."""
    return int(spark.conf.get(MATRIX_ENTRIES_PER_TASK, "30000000"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], max_workers: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        with_session = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, with_session(action)) for action in actions
        ]
        return [future.result() for future in futures]
