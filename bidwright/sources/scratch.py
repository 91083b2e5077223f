"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from bidwright.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_active_writes: Counter[SparkSession] = Counter()
_active_writes_lock = threading.Lock()


def stage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialise ``df`` as a Parquet table in shared scratch space and read it back.

    Unlike a cache, the table survives executor loss and truncates the lineage. Downstream steps
    get column pruning, and the planner picks join strategies from the actual size. ``spark`` is the
    session used to read the table back and defaults to the session of ``df``.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "stage")
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def stage_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Stage ``df`` bucketed by ``key``, so a regular join on it shuffles only the other side.

    Spark reads bucketing metadata from the catalog. The table is registered only until it is
    loaded, and dropping the catalog entry leaves the files in scratch space.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    table_name = f"bidwright_stage_{uuid.uuid4().hex}"
    with freeing_shuffles(spark):
        writer = (
            df.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet and clean up the shuffle files used to compute it.

    Unlike the default codec, zstd stores a vector only once if adjacent rows repeat it.
    """
    with freeing_shuffles(df.sparkSession):
        df.write.parquet(path, compression="zstd")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query created in this context as soon as it finishes.

    Otherwise they remain until garbage collection and accumulate over a multi-step job. Contexts
    may overlap across threads. An explicit session setting is never overridden.
    """
    with _active_writes_lock:
        owns_setting = (
            spark in _active_writes or spark.conf.get(SHUFFLE_CLEANUP, None) is None
        )
        if owns_setting:
            spark.conf.set(SHUFFLE_CLEANUP, "true")
            _active_writes[spark] += 1
    try:
        yield
    finally:
        with _active_writes_lock:
            if owns_setting:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch files on exit, so long-running jobs do not leak storage."""
    with files.temporary_folder(spark, _get_current_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def stage_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``job``, then delete its intermediate scratch files."""
    path = new_scratch_path(spark, "stage")
    with scratch_scope(spark):
        df = job()
        write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Use instead of ``stage`` to preserve partitioning and row order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    with freeing_shuffles(df.sparkSession):
        # Shuffle cleanup only applies to DataFrames created inside the context, hence the select.
        return df.select("*").checkpoint()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path on shared storage, valid until its scope or the application ends."""
    return f"{_get_current_folder(spark)}/{name}-{uuid.uuid4().hex}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured shared folder, falling back to a temp folder only in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bidwright-"))
    return spark.sparkContext.getCheckpointDir()


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> str:
    return files.create_temp_folder(spark, parent)


def _get_current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or _get_application_folder(
        spark, get_shared_folder(spark)
    )
