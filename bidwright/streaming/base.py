"""Base class and shared helpers for streaming jobs.

Watermarks are not used because late data must not be dropped and corrections can arrive at any
time. Each job combines checkpointing with idempotent upserts and appends, so replaying a batch
after a restart neither loses nor duplicates rows.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from bidwright.session import ROCKSDB_STATE_STORE_CONF
from bidwright.sources.schemas import Schema
from bidwright.sources.scratch import scratch_scope, stage
from bidwright.sources.stored import KeyedTable


class StreamJob(ABC):
    """A streaming job that maintains its output tables and checkpoint in one directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose update-mode output is passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one staged micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current state of the job's main output table."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as '1 minute', or else ``availableNow``.

        Uses the on-disk RocksDB state store unless the session has configured its own.
        """
        for name, value in ROCKSDB_STATE_STORE_CONF.items():
            self.spark.conf.set(name, self.spark.conf.get(name, value))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Read the staged batch back in the job's session, where AQE is enabled.
            with scratch_scope(self.spark):
                self.apply(stage(batch_df, self.spark), batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.changes(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()


class RunningTotals:
    """Persistent running aggregates per key, updated exactly once per batch.

    ``aggregates`` maps each column to its data type and merge function: sum, min or max.
    Each row stores the ID of the last batch that updated it, so replays are no-ops.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_schema: Schema,
        aggregates: dict[str, tuple[str, str]],
    ):
        aggregates = aggregates | {"last_batch": ("bigint", "max")}
        self._merges = [
            f"{agg_fn}({name}) AS {name}" for name, (_, agg_fn) in aggregates.items()
        ]
        schema = key_schema | {
            name: data_type for name, (data_type, _) in aggregates.items()
        }
        self.table = KeyedTable(spark, path, schema, list(key_schema))

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Merge ``df`` into the totals. It must contain the key and aggregate columns."""
        existing_df = self.table.matching(df, self.table.keys)
        combined_df = existing_df.selectExpr(
            "*", f"last_batch >= {batch_id} AS done"
        ).unionByName(df.selectExpr("*", f"{batch_id} AS last_batch", "false AS done"))
        agg_cols = map(expr, [*self._merges, "bool_or(done) AS done"])
        self.table.upsert(
            combined_df.groupBy(*self.table.keys).agg(*agg_cols).filter("NOT done")
        )

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self.table.read().drop("last_batch")


def deduplicate_stream_keys(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct key once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a key to one task; an aggregation combines
    them map-side. ``current_timestamp`` is the batch timestamp, which is stable across replays.
    """
    grouped = stream_df.withColumn("_seen", current_timestamp()).groupBy(*keys)
    return (
        grouped.agg(expr("min(_seen) = max(_seen) AS _new")).filter("_new").drop("_new")
    )
