"""Parquet tables with replace, append and upsert operations that tolerate failures and retries."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, width_bucket

from bidwright.operators.ranking import first_per_group
from bidwright.operators.skew import skew_aware_join
from bidwright.session import get_slice_rows
from bidwright.sources import files
from bidwright.sources.schemas import Schema, to_cast_exprs, to_ddl
from bidwright.sources.scratch import write_table
from bidwright.sources.tables import small_table
from bidwright.sources.versions import Version, VersionedFolder

MAX_CHANGE_SETS = 8
MAX_CHANGE_SHARE = 0.25
MAX_PROBE_RANGES = 64
TYPICAL_ROW_BYTES = 100


def publish(df: DataFrame, path: str) -> DataFrame:
    """Commit ``df`` as a new version of the table at ``path`` and read it back."""
    with VersionedFolder(df.sparkSession, path).new_version() as version_path:
        write_table(df, version_path)
    return df.sparkSession.read.schema(df.schema).parquet(version_path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed version of the table at ``path``."""
    return spark.read.parquet(VersionedFolder(spark, path).latest().path)


class AppendTable:
    """An append-only table whose writes are idempotent per batch ID."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self.spark = spark
        self.schema = schema
        self._folder = VersionedFolder(spark, path)

    def append(self, df: DataFrame, batch_id: int | str) -> None:
        """Append ``df`` unless ``batch_id`` has already been committed."""
        label = f"batch-{batch_id}"
        if not any(self._folder.committed(label)):
            with self._folder.new_version(label) as version_path:
                write_table(df.selectExpr(*to_cast_exprs(self.schema)), version_path)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        paths = [version.path for version in self._folder.committed()]
        if not paths:
            return small_table(self.spark, [], self.schema)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(*paths)


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus change sets.

    An upsert writes only the incoming rows. Change sets are compacted as they accumulate, and the
    snapshot is rewritten only when they reach a significant fraction of its size. Snapshots are
    range-partitioned and sorted by key so that ``matching`` can skip most files and pages. Null is
    treated as a regular key value.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, keys: Sequence[str]
    ):
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self._folder = VersionedFolder(spark, path)

    def read(self) -> DataFrame:
        """Read the current table state. Later writes do not affect the returned DataFrame."""
        return self._combine(*self._live_versions())

    def matching(self, probe_df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the stored rows whose ``on`` values occur in ``probe_df``.

        Range predicates on the first join column are pushed down, unless the table is so small
        that computing them would cost more than a full scan. That column must never be null.
        """
        return self._matching(probe_df, on, lambda df: df)

    def totals(
        self, probe_df: DataFrame, on: Sequence[str], *agg_exprs: str
    ) -> DataFrame:
        """Compute SQL aggregates for each group selected by ``matching``.

        Aggregation runs before the join. A hot key's narrow rows compress so well that AQE, which
        detects skew by byte size, might otherwise leave them all in a single join task.
        """
        agg_cols = list(map(expr, agg_exprs))
        return self._matching(probe_df, on, lambda df: df.groupBy(*on).agg(*agg_cols))

    def replace(self, df: DataFrame) -> None:
        """Replace the table contents with ``df``, which must have one row per key."""
        self._write(df, "full")

    def upsert(self, df: DataFrame, deleted: str = "false") -> None:
        """Upsert ``df`` (one row per key), deleting keys that match the ``deleted`` predicate."""
        snapshot, change_sets = self._live_versions()
        if snapshot is None:
            self.replace(df.filter(f"NOT ({deleted})"))
            return
        self._write(df, "changes", f"{deleted} AS _deleted")
        if len(change_sets) >= MAX_CHANGE_SETS:
            self._compact()

    def replace_groups(self, df: DataFrame, groups_df: DataFrame) -> None:
        """Replace all rows for the key prefixes in ``groups_df`` with the already staged ``df``."""
        existing_df = self.matching(groups_df, groups_df.columns)
        stale_df = skew_aware_join(
            existing_df, df.select(*self.keys), self.keys, "left_anti"
        )
        upserts_df = df.selectExpr(*self.schema, "false AS _gone")
        self.upsert(
            upserts_df.union(stale_df.selectExpr(*self.schema, "true")), deleted="_gone"
        )

    def upsert_newer(self, df: DataFrame, version_cols: Sequence[str]) -> None:
        """Upsert rows that have a new key or higher ``version_cols`` than the stored row."""
        version_expr = f"struct({', '.join(version_cols)})"
        existing_df = self.matching(df, self.keys).selectExpr(
            *self.keys, f"{version_expr} AS _stored"
        )
        self.upsert(
            skew_aware_join(df, existing_df, self.keys).filter(
                f"_stored IS NULL OR {version_expr} > _stored"
            )
        )

    def superseded(self) -> list[str]:
        """Return the paths of obsolete versions so that the caller can expire them."""
        snapshot, change_sets = self._live_versions()
        return [
            v.path
            for v in self._folder.committed()
            if v not in (snapshot, *change_sets)
        ]

    def _matching(
        self,
        probe_df: DataFrame,
        on: Sequence[str],
        pre_aggregate: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        snapshot, change_sets = self._live_versions()
        df = self._combine(snapshot, change_sets)
        if snapshot is None:
            return pre_aggregate(df)
        if files.total_bytes(
            self.spark, snapshot.path
        ) > TYPICAL_ROW_BYTES * get_slice_rows(self.spark):
            df = df.filter(_build_range_filter(probe_df, on[0]))
        # Join on a struct so that a downstream join on the same columns can also be split for skew.
        join_key_expr = f"struct({', '.join(on)}) AS _group"
        probe_keys_df = probe_df.selectExpr(join_key_expr).distinct()
        matched_df = skew_aware_join(
            pre_aggregate(df).selectExpr("*", join_key_expr),
            probe_keys_df,
            ["_group"],
            "left_semi",
        )
        return matched_df.drop("_group")

    def _write(self, df: DataFrame, label: str, *extra_exprs: str) -> None:
        with self._folder.new_version(label) as version_path:
            typed_df = df.selectExpr(*to_cast_exprs(self.schema), *extra_exprs)
            if label == "full":
                typed_df = typed_df.repartitionByRange(*self.keys)
            write_table(typed_df.sortWithinPartitions(*self.keys), version_path)

    def _compact(self) -> None:
        snapshot, change_sets = self._live_versions()
        changed_bytes = sum(files.total_bytes(self.spark, v.path) for v in change_sets)
        if changed_bytes > MAX_CHANGE_SHARE * files.total_bytes(
            self.spark, snapshot.path
        ):
            self.replace(self._combine(snapshot, change_sets))
        else:
            self._write(self._net_changes(change_sets), "merged", "_deleted")

    def _live_versions(self) -> tuple[Version | None, list[Version]]:
        change_sets = []
        for version in self._folder.committed():
            if version.label == "full":
                return version, change_sets
            change_sets.append(version)
            if version.label == "merged":
                return next(self._folder.committed("full")), change_sets
        return None, []

    def _combine(
        self, snapshot: Version | None, change_sets: list[Version]
    ) -> DataFrame:
        if snapshot is None:
            return small_table(self.spark, [], self.schema)
        snapshot_df = self.spark.read.schema(to_ddl(self.schema)).parquet(snapshot.path)
        if not change_sets:
            return snapshot_df
        changes_df = self._net_changes(change_sets)
        unchanged_df = skew_aware_join(
            snapshot_df, changes_df.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(
            changes_df.filter("NOT _deleted").drop("_deleted")
        )

    def _net_changes(self, change_sets: list[Version]) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.schema | {"_deleted": "boolean"}))
        if len(change_sets) == 1:
            return reader.parquet(change_sets[0].path)
        dfs = [
            reader.parquet(v.path).withColumn("_set", lit(v.number))
            for v in change_sets
        ]
        changes_df = reduce(DataFrame.unionByName, dfs)
        return first_per_group(changes_df, self.keys, [desc("_set")]).drop("_set")


def _build_range_filter(probe_df: DataFrame, col_name: str) -> Column:
    """Build a predicate covering all ``col_name`` values in ``probe_df``, skipping large gaps."""
    column = col(col_name)
    ranges = [probe_df.agg(F.min(column), F.max(column)).first()]
    low, high = ranges[0]
    if isinstance(low, int) and high - low > MAX_PROBE_RANGES:
        bucket = width_bucket(column, lit(low), lit(high), MAX_PROBE_RANGES - 1)
        ranges = probe_df.groupBy(bucket).agg(F.min(column), F.max(column)).collect()
    return reduce(
        or_, (column.between(lit(lower), lit(upper)) for *_, lower, upper in ranges)
    )
