"""Tests for stored tables, scratch storage and input validation."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from bidwright.session import run_concurrently
from bidwright.sources import scratch, stored
from bidwright.sources.schemas import SchemaError
from bidwright.sources.sorted_files import publish_sorted
from bidwright.sources.stored import AppendTable, KeyedTable, publish, read_published
from bidwright.sources.tables import read_checked, small_table
from tests.support import settings, to_sorted_tuples

SCHEMA = {"key": "bigint", "value": "bigint"}


def create_failing_df(spark):
    return spark.range(4).selectExpr(
        "id AS key", "IF(id < 3, id, raise_error('stop')) AS value"
    )


@pytest.mark.parametrize("change_share", [0, 1000], ids=["rewriting", "merging"])
def test_keyed_table_matches_reference_dict_across_compactions(
    spark, tmp_path, monkeypatch, change_share
):
    monkeypatch.setattr(stored, "MAX_CHANGE_SETS", 2)
    monkeypatch.setattr(stored, "MAX_CHANGE_SHARE", change_share)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    expected, rng = {}, random.Random(5)
    for _ in range(8):
        batch = {key: rng.randrange(4) for key in rng.sample([None, *range(8)], 4)}
        table.upsert(
            small_table(spark, list(batch.items()), SCHEMA), deleted="value = 0"
        )
        expected = {key: value for key, value in (expected | batch).items() if value}
        rows = to_sorted_tuples(table.read())
        assert dict(rows) == expected and len(rows) == len(expected)
    assert len(list(tmp_path.glob("*-merged" if change_share else "*-full"))) > 1
    active_files = " ".join(table.read().inputFiles())
    assert table.superseded() and not any(
        path in active_files for path in table.superseded()
    )


def test_upsert_newer_ignores_stale_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch in ([(1, 5), (2, 5)], [(1, 4), (2, 6), (3, 1)], []):
        table.upsert_newer(small_table(spark, batch, SCHEMA), ["value"])
    assert to_sorted_tuples(table.read()) == [(1, 5), (2, 6), (3, 1)]


def test_failed_write_preserves_existing_data(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/keyed", SCHEMA, ["key"])
    initial_df = small_table(spark, [(1, 7)], SCHEMA)
    table.upsert(initial_df)
    publish(initial_df, f"{tmp_path}/plain")
    for write in (
        table.upsert,
        table.replace,
        lambda df: publish(df, f"{tmp_path}/plain"),
    ):
        with pytest.raises(PySparkException):
            write(create_failing_df(spark))
    assert (
        to_sorted_tuples(table.read())
        == to_sorted_tuples(read_published(spark, f"{tmp_path}/plain"))
        == [(1, 7)]
    )
    table.upsert(small_table(spark, [(2, 8)], SCHEMA))
    assert to_sorted_tuples(table.read()) == [(1, 7), (2, 8)]


def test_batch_append_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    with pytest.raises(PySparkException):
        table.append(create_failing_df(spark), 0)
    for batch_id in (0, 1, 1):
        table.append(small_table(spark, [(batch_id, 7)], SCHEMA), batch_id)
    assert to_sorted_tuples(table.read()) == [(0, 7), (1, 7)]


def test_part_file_names_follow_sort_order(spark, tmp_path):
    df = spark.range(1000).selectExpr("id * 377 % 1000 AS key")
    assert to_sorted_tuples(publish_sorted(df, str(tmp_path), ["key"])) == list(
        enumerate(range(1000), 1)
    )
    parts = sorted(tmp_path.glob("*/part-*.parquet"))
    assert len(parts) > 1
    assert [key for part in parts for key in pq.read_table(part)[0].to_pylist()] == [
        *range(1000)
    ]


def count_scanned_rows(df, directory):
    """Execute ``df`` and return the number of rows output by its Parquet scans of ``directory``."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    parquet_scans = [scan for scan in scans if "Scan parquet" in scan.nodeName()]
    assert parquet_scans and all(
        directory in scan.relation().location().inputFiles()[0]
        for scan in parquet_scans
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


def test_lookup_of_new_and_late_arriving_keys_skips_unrelated_files(
    spark, tmp_path, as_if_huge
):
    fixed_partitions_conf = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, fixed_partitions_conf):
        table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
        table.replace(
            spark.range(20_000).selectExpr("id AS key", "id AS value").repartition(20)
        )
        matched_df = table.matching(
            small_table(spark, [(3,), (19_999,)], {"key": "bigint"}), ["key"]
        )
        assert count_scanned_rows(matched_df, str(tmp_path)) < 3000
        assert to_sorted_tuples(matched_df) == [(3, 3), (19_999, 19_999)]


def test_missing_column_raises_schema_error(spark, tmp_path):
    spark.range(1).selectExpr("id AS key").write.parquet(f"{tmp_path}/table")
    with pytest.raises(SchemaError, match="value"):
        read_checked(spark, f"{tmp_path}/table", SCHEMA)


def test_staging_uses_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {scratch.CHECKPOINT_DIR: str(tmp_path)}):
            staged_df = scratch.stage(spark.range(3))
    assert all(str(tmp_path) in file for file in staged_df.inputFiles())


def test_scratch_scope_cleans_up_files_staged_by_worker_threads(spark):
    outer_df = scratch.stage(spark.range(2))
    with scratch.scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: scratch.stage(spark.range(3))])
        file = Path(scoped_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.exists() and outer_df.count() == 2


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_stage_result_keeps_output_and_deletes_intermediate_files(spark):
    intermediate_files = []

    def run_job():
        staged_df = scratch.stage(spark.range(3))
        intermediate_files.extend(
            Path(urlparse(uri).path) for uri in staged_df.inputFiles()
        )
        assert all(file.exists() for file in intermediate_files)
        return staged_df.selectExpr("id * 2 AS doubled")

    assert to_sorted_tuples(scratch.stage_result(spark, run_job)) == [(0,), (2,), (4,)]
    assert intermediate_files and not any(file.exists() for file in intermediate_files)
