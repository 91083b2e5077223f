"""Jobs that build the training, scoring and reporting datasets from the raw tables."""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bidwright.config import Config
from bidwright.jobs.workspace import DATASETS, MANIFEST, Datasets, Workspace
from bidwright.models.vectorizer import fit_text_vectorizer, load_packed_vectors
from bidwright.operators.sampling import exact_sample
from bidwright.plans.cleaning import (
    BID_SCHEMA,
    BID_KEY,
    clean_bids,
    defect_counts,
    parse_purchase_versions,
)
from bidwright.plans.features import (
    FEATURE_SCHEMA,
    History,
    build_scoring_features,
    build_train_features,
)
from bidwright.plans.records import ACCEPTED_FILTER, REJECTED_FILTER, parse_records
from bidwright.plans.splitting import (
    TEST_FILTER,
    TRAIN_FILTER,
    chunk_holdout_purchases,
    split_bids,
)
from bidwright.session import run_concurrently
from bidwright.sources import files
from bidwright.sources.deliveries import read_records
from bidwright.sources.schemas import FIELDS_BY_KIND, TABLES, to_ddl
from bidwright.sources.scratch import scratch_scope, stage, write_table
from bidwright.sources.tables import read_checked

log = logging.getLogger(__name__)

BID_DATASETS = ("train_data", "test_data", "evaluate_data")


def prepare_datasets(
    spark: SparkSession, config: Config, only: Sequence[str] | None = None
) -> Datasets:
    """Clean, vectorize, split and build features, then commit all datasets as one new version.

    ``train_data`` and ``test_data`` hold the model features, ``evaluate_data`` the cleaned held-out
    bids, and ``recommend_submission`` each supplier's held-out purchases. ``train_data`` also
    retains ``publish_date`` as a sort key for downstream lookups.

    ``only`` restricts the write to the named datasets. In that case, vectors are stored once per
    purchase, as the models read them, instead of being denormalized onto every bid.
    """
    with scratch_scope(spark):
        raw_purchases, n_rejected_purchases = read_raw(spark, config, "purchases")
        raw_participations, n_rejected_participations = read_raw(
            spark, config, "suppliers"
        )

        def count_defects() -> dict[str, int]:
            rejected_counts = {
                "unreadable_records": n_rejected_purchases + n_rejected_participations
            }
            return rejected_counts | defect_counts(raw_purchases, raw_participations)

        bids = stage(clean_bids(raw_purchases, raw_participations))
        return commit_datasets(
            config, bids, parse_purchase_versions(raw_purchases), count_defects, only
        )


def prepare_if_missing(spark: SparkSession, config: Config) -> bool:
    """Prepare the datasets if they are missing or incomplete, and return whether any were written.

    If the config, bids and stored vectors are unchanged, only corrupt datasets are rebuilt. The
    others are left in place, so models trained on them remain valid.
    """
    version = next(Workspace(spark, config.output).dataset_versions.committed(), None)
    datasets = version and Datasets(spark, version.path)
    if datasets and datasets.is_complete():
        return False
    if not (
        datasets and datasets.was_complete() and _repair_datasets(datasets, config)
    ):
        prepare_datasets(spark, config)
    return True


def read_raw(spark: SparkSession, config: Config, kind: str) -> tuple[DataFrame, int]:
    """Read a raw input and return its rows with ``record_id``, plus the rejected record count."""
    path = config.purchases if kind == "purchases" else config.participations
    fields = FIELDS_BY_KIND[kind]
    if config.input_format == "parquet":
        return read_checked(spark, path, {"record_id": "bigint"} | fields), 0
    records = stage(parse_records(read_records(spark, path, kind), kind).drop("line"))
    accepted = records.filter(ACCEPTED_FILTER).selectExpr(
        "line_id AS record_id", *fields
    )
    return accepted, records.filter(REJECTED_FILTER).count()


def commit_datasets(
    config: Config,
    bids: DataFrame,
    purchases: DataFrame,
    get_counts: Callable[[], dict[str, int]],
    only: Sequence[str] | None = None,
) -> Datasets:
    """Commit a new dataset version from staged bids and ``parse_purchase_versions`` output.

    ``get_counts`` returns the source data counts to record in the manifest.
    """
    spark, bids = bids.sparkSession, _sample_bids(bids, config)

    def write_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        run_concurrently(
            spark, [partial(_write, df, target, name) for name, df in tables.items()]
        )
        return tables

    def prepare_splits() -> dict[str, DataFrame]:
        tables = _build_split_tables(bids, config, only or DATASETS, wait_for_vectors)
        return tables if wait_for_vectors else write_tables(tables)

    wait_for_vectors = only is None and config.word_forms is not None
    with Workspace(spark, config.output).dataset_versions.new_version() as target:
        build_vectors = partial(_vectorise, purchases, bids, config, target)
        tasks = [
            build_vectors,
            prepare_splits,
            get_counts,
            partial(_count_and_checksum, bids),
        ]
        vectors, tables, counts, (n_bids, checksum) = run_concurrently(spark, tasks)
        if wait_for_vectors:
            packed_vectors = load_packed_vectors(vectors, f"{target}/vectorizer")
            for name in BID_DATASETS:
                tables[name] = packed_vectors.added_to(tables[name])
            write_tables(tables)
        if vectors is not None:
            tables["purchase_vectors"] = vectors
        _write_manifest(
            spark, target, config, tables, counts | {"bids": n_bids}, checksum
        )
    datasets = Datasets(spark, target)
    log.info("prepared %s: %s", target, datasets.manifest["counts"])
    return datasets


def _repair_datasets(datasets: Datasets, config: Config) -> bool:
    """Rebuild corrupt datasets if they would stay consistent with the rest; return True if so."""
    spark = datasets.spark
    manifest = datasets.manifest
    corrupt_names = datasets.damaged()
    if "purchase_vectors" in corrupt_names or manifest["config"] != asdict(config):
        return False
    with scratch_scope(spark):
        raw_tables = (read_raw(spark, config, kind)[0] for kind in FIELDS_BY_KIND)
        bids = _sample_bids(stage(clean_bids(*raw_tables)), config)
        if manifest.get("origin") != _build_lineage(
            spark, datasets.path, _count_and_checksum(bids)[1]
        ):
            return False
        tables = dict(manifest["tables"])
        has_vectors = "purchase_vectors" in tables
        with datasets.repairs.new_version() as target:
            for name, df in _build_split_tables(
                bids, config, corrupt_names, has_vectors
            ).items():
                needs_vectors = name in BID_DATASETS and has_vectors
                _write(
                    datasets.vectors.added_to(df) if needs_vectors else df, target, name
                )
                tables[name] = tables[name] | {
                    "bytes": files.total_bytes(spark, f"{target}/{name}"),
                    "folder": f"{target}/{name}".removeprefix(f"{datasets.path}/"),
                }
            manifest_json = json.dumps(manifest | {"tables": tables}, indent=2)
            files.write_text(spark, f"{target}/{MANIFEST}", manifest_json)
    log.info("repaired %s of %s", ", ".join(corrupt_names), datasets.path)
    return True


def _sample_bids(bids: DataFrame, config: Config) -> DataFrame:
    if config.sample_share == 1:
        return bids
    return stage(exact_sample(bids, BID_KEY, config.sample_share, config.split.seed))


def _count_and_checksum(bids: DataFrame) -> tuple[int, int | None]:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in BID_SCHEMA)
    return tuple(
        bids.selectExpr("count(*)", f"bit_xor(xxhash64({hash_inputs}))").first()
    )


def _build_lineage(
    spark: SparkSession, version_path: str, checksum: int | None
) -> dict:
    """Return the lineage metadata that must match before a dataset in a version can be rebuilt."""
    vectorizer_bytes = files.total_bytes(spark, f"{version_path}/vectorizer")
    return {"bids_checksum": checksum, "vectorizer_bytes": vectorizer_bytes}


def _vectorise(
    purchases: DataFrame, bids: DataFrame, config: Config, target: str
) -> DataFrame | None:
    if config.word_forms is None:
        return None
    spark = bids.sparkSession
    word_forms = read_checked(spark, config.word_forms, TABLES["word_forms"])
    weights = bids.groupBy("purchase").agg(expr("count(*) AS bids"))
    fitted = fit_text_vectorizer(
        purchases, word_forms, config.vector_size, config.split.seed, weights
    )
    vectors = fitted.compact_vectors()
    save_vectorizer = partial(fitted.vectorizer.save, f"{target}/vectorizer")
    run_concurrently(
        spark, [partial(_write, vectors, target, "purchase_vectors"), save_vectorizer]
    )
    return spark.read.schema(vectors.schema).parquet(f"{target}/purchase_vectors")


def _write(rows: DataFrame, target: str, name: str) -> None:
    write_table(rows, f"{target}/{name}")


def _build_split_tables(
    bids: DataFrame, config: Config, names: Sequence[str], needs_vectors: bool
) -> dict[str, DataFrame]:
    split = stage(split_bids(bids, config.split))
    train = split.filter(TRAIN_FILTER).drop("split")
    test = split.filter(TEST_FILTER).drop("split")
    builders = {
        "train_data": lambda: build_train_features(train, by_purchase=needs_vectors),
        "test_data": lambda: build_scoring_features(test, History.of(train)).selectExpr(
            *FEATURE_SCHEMA
        ),
        "evaluate_data": lambda: test,
        "recommend_submission": lambda: chunk_holdout_purchases(test),
    }
    return {name: builders[name]() for name in names}


def _write_manifest(
    spark: SparkSession,
    target: str,
    config: Config,
    tables: dict[str, DataFrame],
    counts: dict,
    checksum: int | None,
) -> None:
    table_metadata = {
        name: {
            "schema": to_ddl(dict(df.dtypes)),
            "bytes": files.total_bytes(spark, f"{target}/{name}"),
        }
        for name, df in tables.items()
    }
    manifest = {
        "id": uuid.uuid4().hex,
        "config": asdict(config),
        "counts": counts,
        "origin": _build_lineage(spark, target, checksum),
        "tables": table_metadata,
    }
    files.write_text(spark, f"{target}/{MANIFEST}", json.dumps(manifest, indent=2))
