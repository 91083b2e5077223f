"""A dense basis matrix with one row per term, and its products with the distributed TF-IDF matrix.

The vocabulary comes from the dictionary and does not grow with the number of purchases, so the
basis is normally small enough to broadcast, which avoids shuffling the TF-IDF rows. Its size is
still checked, and a basis above the broadcast threshold falls back to a DataFrame join.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from bidwright.models.arrays import sparse_product, sum_matrices, to_lists, to_matrix
from bidwright.operators.skew import skew_aware_join
from bidwright.session import (
    get_basis_broadcast_bytes,
    get_matrix_entries_per_task,
    get_task_count,
)
from bidwright.sources.scratch import stage

BASIS_SCHEMA = "term string, loadings array<double>"

# Each task returns a full basis, so a task is only worthwhile with this many entries per term.
ENTRIES_PER_TERM_AND_TASK = 48

# Bounds on the initial scale factor. Giving frequent terms larger loadings saves about one pass.
START_SCALES = (0.3, 10.0)


@dataclass(frozen=True)
class BroadcastBasis:
    """A basis within the broadcast threshold, stored as one array and broadcast to every task."""

    spark: SparkSession
    terms: pa.Array
    vectors: np.ndarray
    tasks: int = 1

    def through(self, tfidf_df: DataFrame) -> "BroadcastBasis":
        """Compute ``X.T @ X @ basis``, where X repeats each TF-IDF row ``bids`` times."""

        def multiply(
            batch: pa.RecordBatch, terms: pa.Array, vectors: np.ndarray
        ) -> np.ndarray:
            rows, columns, values = _to_coo(batch, terms)
            scores = sparse_product(rows, columns, values, batch.num_rows, vectors)
            scores *= batch["bids"].to_numpy()[:, None]
            return sparse_product(columns, rows, values, len(terms), scores)

        return self._with(self._sum_over(tfidf_df, multiply, self.vectors.shape))

    def energy(self, tfidf_df: DataFrame) -> np.ndarray:
        """Compute the Gram matrix of the columns of ``X @ basis``."""

        def multiply(
            batch: pa.RecordBatch, terms: pa.Array, vectors: np.ndarray
        ) -> np.ndarray:
            scores = sparse_product(*_to_coo(batch, terms), batch.num_rows, vectors)
            return (scores.T * batch["bids"].to_numpy()) @ scores

        return self._sum_over(tfidf_df, multiply, (self.vectors.shape[1],) * 2)

    def inner(self, other: "BroadcastBasis") -> np.ndarray:
        """Compute the inner products of this basis's columns with those of ``other``."""
        return self.vectors.T @ other.vectors

    def times(self, transform: np.ndarray) -> "BroadcastBasis":
        """Return this basis right-multiplied by the ``transform`` matrix."""
        return self._with(self.vectors @ transform)

    def project(self, tfidf_df: DataFrame) -> DataFrame:
        """Project each row onto the basis, returning ``purchase``, ``bids`` and ``vectorized``."""
        basis_bc = self.spark.sparkContext.broadcast((self.terms, self.vectors))

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            terms, vectors = basis_bc.value
            for batch in batches:
                scores = sparse_product(*_to_coo(batch, terms), batch.num_rows, vectors)
                keys = batch.select(["purchase", "bids"])
                yield keys.append_column("vectorized", to_lists(scores))

        return tfidf_df.select("purchase", "bids", "terms", "weights").mapInArrow(
            multiply, "purchase bigint, bids bigint, vectorized array<double>"
        )

    @property
    def table(self) -> DataFrame:
        """The basis as a DataFrame with one row per term."""
        arrow_table = pa.table({"term": self.terms, "loadings": to_lists(self.vectors)})
        return self.spark.createDataFrame(arrow_table, BASIS_SCHEMA)

    def _sum_over(
        self, tfidf_df: DataFrame, batch_fn: Callable, shape: tuple
    ) -> np.ndarray:
        basis_bc = self.spark.sparkContext.broadcast((self.terms, self.vectors))
        df = tfidf_df.select("bids", "terms", "weights")
        total = sum_matrices(
            df, lambda batch: batch_fn(batch, *basis_bc.value), shape, self.tasks
        )
        basis_bc.destroy()
        return total

    def _with(self, vectors: np.ndarray) -> "BroadcastBasis":
        return BroadcastBasis(self.spark, self.terms, vectors, self.tasks)


@dataclass(frozen=True)
class JoinedBasis:
    """A DataFrame-backed basis of any size, with the same interface as ``BroadcastBasis``."""

    table: DataFrame
    width: int

    def through(self, tfidf_df: DataFrame) -> "JoinedBasis":
        projected_df = tfidf_df.join(self.project(tfidf_df).drop("bids"), "purchase")
        loadings = _vector_sum("vectorized", expr("weight * bids")).alias("loadings")
        return JoinedBasis(
            stage(_entries(projected_df).groupBy("term").agg(loadings)), self.width
        )

    def energy(self, tfidf_df: DataFrame) -> np.ndarray:
        weighted_expr = "transform(vectorized, value -> value * bids)"
        pairs_df = self.project(tfidf_df).selectExpr("vectorized", weighted_expr)
        return _inner_products(pairs_df, self.width, self.width)

    def inner(self, other: "JoinedBasis") -> np.ndarray:
        pairs_df = self.table.join(
            other.table.withColumnRenamed("loadings", "other"), "term"
        )
        return _inner_products(pairs_df.drop("term"), self.width, other.width)

    def times(self, transform: np.ndarray) -> "JoinedBasis":
        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                loadings = to_matrix(batch["loadings"], len(transform)) @ transform
                yield pa.record_batch(
                    {"term": batch["term"], "loadings": to_lists(loadings)}
                )

        return JoinedBasis(
            stage(self.table.mapInArrow(multiply, BASIS_SCHEMA)), transform.shape[1]
        )

    def project(self, tfidf_df: DataFrame) -> DataFrame:
        sums = (
            skew_aware_join(_entries(tfidf_df), self.table, ["term"], "inner")
            .groupBy("purchase", "bids")
            .agg(_vector_sum("loadings", col("weight")).alias("vectorized"))
        )
        empty = tfidf_df.filter("size(terms) = 0")
        return sums.union(
            empty.selectExpr("purchase", "bids", f"array_repeat(0D, {self.width})")
        )


Basis = BroadcastBasis | JoinedBasis


def create_random_basis(vocabulary_df: DataFrame, width: int, seed: int) -> Basis:
    """Create a seeded random basis from a vocabulary with ``term`` and ``doc_freq`` columns.

    Loadings are derived from term hashes, so they are identical for broadcast and joined bases.
    """
    spark = vocabulary_df.sparkSession
    n_terms, n_entries = vocabulary_df.selectExpr(
        "count(*)", "nvl(sum(doc_freq), 0)"
    ).first()
    mean_doc_freq = n_entries / n_terms if n_terms else 1
    low, high = START_SCALES
    scale = f"least(greatest(doc_freq / {mean_doc_freq}D, {low}D), {high}D) / pow(2, 63) AS scale"
    draws = f"transform(sequence(1, {width}), i -> xxhash64(term, i, {seed}) * scale) AS loadings"
    basis_df = vocabulary_df.selectExpr("term", scale).selectExpr("term", draws)
    if not can_broadcast(spark, n_terms, width):
        return JoinedBasis(stage(basis_df), width)
    target_tasks = math.ceil(mean_doc_freq / ENTRIES_PER_TERM_AND_TASK)
    min_tasks = math.ceil(n_entries / get_matrix_entries_per_task(spark))
    n_tasks = max(min(target_tasks, spark.sparkContext.defaultParallelism), min_tasks)
    return collect_basis(basis_df, width, n_tasks)


def load_basis(basis_df: DataFrame, width: int) -> Basis:
    """Load a saved basis from a DataFrame with ``term`` and ``loadings`` columns."""
    spark = basis_df.sparkSession
    if not can_broadcast(spark, basis_df.count(), width):
        return JoinedBasis(basis_df, width)
    return collect_basis(basis_df, width)


def collect_basis(basis_df: DataFrame, width: int, n_tasks: int = 1) -> BroadcastBasis:
    """Collect a basis to the driver. The caller must ensure it is small enough to broadcast."""
    collected = basis_df.toArrow().sort_by("term")
    terms = collected["term"].combine_chunks()
    vectors = to_matrix(collected["loadings"], width)
    return BroadcastBasis(basis_df.sparkSession, terms, vectors, n_tasks)


def can_broadcast(spark: SparkSession, n_terms: int, width: int) -> bool:
    """Return whether a basis of this shape is small enough to collect and broadcast."""
    return n_terms * width * np.dtype(float).itemsize <= get_basis_broadcast_bytes(
        spark
    )


def _to_coo(batch: pa.RecordBatch, terms: pa.Array) -> tuple[np.ndarray, ...]:
    rows = pc.list_parent_indices(batch["terms"])
    columns = pc.index_in(batch["terms"].flatten(), terms)
    return rows.to_numpy(), columns.to_numpy(), batch["weights"].flatten().to_numpy()


def _inner_products(df: DataFrame, left_width: int, right_width: int) -> np.ndarray:
    def multiply(batch: pa.RecordBatch) -> np.ndarray:
        return to_matrix(batch[0], left_width).T @ to_matrix(batch[1], right_width)

    n_tasks = get_task_count(df.sparkSession)
    return sum_matrices(
        df.toDF("left", "right"), multiply, (left_width, right_width), n_tasks
    )


def _entries(tfidf_df: DataFrame) -> DataFrame:
    return tfidf_df.selectExpr(
        "*", "inline(arrays_zip(terms, weights)) AS (term, weight)"
    )


def _vector_sum(column: str, weight: Column) -> Column:
    return vector_to_array(Summarizer.sum(array_to_vector(col(column)), weight))
