"""The output directory shared by all jobs: prepared datasets, the model registry and results."""

import json
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bidwright.models.packing import PackedVectors
from bidwright.models.registry import ModelRegistry
from bidwright.models.vectorizer import load_packed_vectors
from bidwright.plans.splitting import merge_purchase_chunks
from bidwright.sources import files
from bidwright.sources.stored import KeyedTable, publish, read_published
from bidwright.sources.versions import VersionedFolder

DATASETS = ("train_data", "test_data", "evaluate_data", "recommend_submission")
MANIFEST = "manifest.json"

_PAIR = {"supplier": "bigint", "purchase": "bigint"}
SUPPLIER_TABLES = {
    "recommendations": _PAIR | {"probability": "double"},
    "new_recommendations": _PAIR | {"probability": "double", "rank": "bigint"},
    "shortlists": {
        **_PAIR,
        "rank": "int",
        "bid_probability": "double",
        "purchase_size": "bigint",
        "flag_won": "int",
        "win_probability": "double",
    },
    "top_five": {
        "supplier": "bigint",
        "n_scored": "bigint",
        "purchases": "array<bigint>",
        "probabilities": "array<double>",
    },
}


@dataclass(frozen=True)
class Datasets:
    """The output of one data preparation run. All its vectors come from the same vectorizer."""

    spark: SparkSession
    path: str

    @cached_property
    def manifest(self) -> dict:
        """The run's ``id``, ``config`` and row ``counts``, and each table's schema and size."""
        folder = next((repair.path for repair in self.repairs.committed()), self.path)
        return json.loads(files.read_text(self.spark, f"{folder}/{MANIFEST}"))

    @property
    def repairs(self) -> VersionedFolder:
        """Rewritten tables, with manifests that record each table's new ``folder``."""
        return VersionedFolder(self.spark, f"{self.path}/repairs")

    @cached_property
    def vectors(self) -> PackedVectors:
        """The purchase vectors in the packed format used by the models."""
        stored_df = self.read("purchase_vectors", vectors=False)
        return load_packed_vectors(stored_df, f"{self.path}/vectorizer")

    def read(self, name: str, vectors: bool = True) -> DataFrame:
        """Read one of ``DATASETS``, or 'purchase_vectors', which has one vector per purchase.

        If ``vectors`` is false, bids omit their vectors and 'purchase_vectors' is not unpacked.
        """
        df = self._stored(name)
        if name == "recommend_submission":
            return merge_purchase_chunks(df)
        if name == "purchase_vectors":
            return (
                self.vectors.unpacked(df) if vectors and "packed" in df.columns else df
            )
        return df if vectors else df.drop("vectorized")

    def is_complete(self) -> bool:
        """Return whether all datasets were prepared and every table still has its recorded size."""
        return self.was_complete() and not self.damaged()

    def was_complete(self) -> bool:
        """Return whether the manifest exists and lists all datasets."""
        has_manifest = files.exists(self.spark, f"{self.path}/{MANIFEST}")
        return has_manifest and set(DATASETS) <= set(self.manifest["tables"])

    def damaged(self) -> list[str]:
        """Return the names of the tables whose size on disk differs from the manifest."""
        return [
            name
            for name, table in self.manifest["tables"].items()
            if files.total_bytes(self.spark, self._location(name)) != table["bytes"]
        ]

    def _location(self, name: str) -> str:
        return f"{self.path}/{self.manifest['tables'][name].get('folder', name)}"

    def _stored(self, name: str) -> DataFrame:
        if name not in self.manifest["tables"]:
            raise FileNotFoundError(f"{self.path} was prepared without {name}")
        schema = self.manifest["tables"][name]["schema"]
        return self.spark.read.schema(schema).parquet(self._location(name))


@dataclass(frozen=True)
class Workspace:
    """The layout of datasets, models and results under one output directory."""

    spark: SparkSession
    path: str

    @property
    def dataset_versions(self) -> VersionedFolder:
        """The dataset versions, one per preparation run."""
        return VersionedFolder(self.spark, f"{self.path}/datasets")

    @cached_property
    def registry(self) -> ModelRegistry:
        """The registry of trained models and their settings."""
        return ModelRegistry(self.spark, f"{self.path}/registry")

    def datasets(self) -> Datasets:
        """Return the datasets from the latest completed preparation run."""
        return Datasets(self.spark, self.dataset_versions.latest().path)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a result table and return it as stored."""
        return publish(df, f"{self.path}/results/{name}")

    def by_supplier(self, name: str) -> KeyedTable:
        """Return one of ``SUPPLIER_TABLES``. Filtering it on ``supplier`` skips most files."""
        schema = SUPPLIER_TABLES[name]
        keys = [key for key in _PAIR if key in schema]
        return KeyedTable(self.spark, f"{self.path}/by_supplier/{name}", schema, keys)

    def store_for_suppliers(
        self, name: str, df: DataFrame, suppliers: DataFrame | None = None
    ) -> None:
        """Overwrite the given suppliers' rows, or the whole table, with the staged ``df``."""
        if suppliers is None:
            self.by_supplier(name).replace(df)
        else:
            self.by_supplier(name).replace_groups(df, suppliers)

    def result(self, name: str) -> DataFrame:
        """Read a published result table."""
        return read_published(self.spark, f"{self.path}/results/{name}")
