"""Text vectoriser: TF-IDF weights reduced by truncated SVD to one vector per purchase."""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from bidwright.config import SEED, VECTOR_SIZE
from bidwright.models.basis import (
    BASIS_SCHEMA,
    Basis,
    JoinedBasis,
    can_broadcast,
    collect_basis,
    load_basis,
)
from bidwright.models.packing import PackedVectors, pack_terms
from bidwright.models.svd import OVERSAMPLING_COLUMNS, truncated_svd
from bidwright.plans.text import (
    fit_vocabulary,
    explode_term_lists,
    build_latest_term_lists,
    term_counts,
    build_term_lists,
    build_tfidf_matrix,
    build_tfidf_matrix_broadcast,
)
from bidwright.sources import files
from bidwright.sources.scratch import stage
from bidwright.sources.tables import small_table
from bidwright.sources.versions import VersionedFolder

SPECTRUM_SCHEMA = {
    "component": "int",
    "singular_value": "double",
    "kept_share": "double",
}


@dataclass(frozen=True)
class Vectorizer:
    """A fitted vocabulary and SVD basis that project purchases into a shared vector space."""

    vocabulary: DataFrame
    basis: Basis
    singular_values: np.ndarray

    def transform(self, documents: DataFrame, word_forms: DataFrame) -> DataFrame:
        """Compute ``vectorized`` for each document; all zeros if no term is in the vocabulary."""
        return self.basis.project(
            build_tfidf_matrix(term_counts(documents, word_forms), self.vocabulary)
        )

    def packed(self, packed_df: DataFrame) -> PackedVectors:
        """Return the vectors for packed terms. Packing implies a basis small enough to collect."""
        basis = self.basis
        if isinstance(basis, JoinedBasis):
            basis = collect_basis(basis.table, basis.width)
        return PackedVectors.of_terms(packed_df, self.vocabulary, basis)

    def save(self, path: str) -> None:
        """Save the vectoriser as a new version under ``path``."""
        spark = self.vocabulary.sparkSession
        with VersionedFolder(spark, path).new_version() as version_path:
            self.vocabulary.write.parquet(f"{version_path}/vocabulary")
            self.basis.table.write.parquet(f"{version_path}/basis")
            values_json = json.dumps(self.singular_values.tolist())
            files.write_text(spark, f"{version_path}/singular_values.json", values_json)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vectorizer":
        """Load the latest version of the vectoriser from ``path``."""
        version_path = VersionedFolder(spark, path).latest().path
        singular_values = np.array(
            json.loads(files.read_text(spark, f"{version_path}/singular_values.json"))
        )
        basis_df = spark.read.schema(BASIS_SCHEMA).parquet(f"{version_path}/basis")
        vocabulary = spark.read.parquet(f"{version_path}/vocabulary")
        return cls(
            vocabulary, load_basis(basis_df, len(singular_values)), singular_values
        )


@dataclass(frozen=True)
class VectorizerFit:
    """A vectoriser together with the TF-IDF matrix that it was fitted on."""

    vectorizer: Vectorizer
    matrix: DataFrame

    def vectors(self) -> DataFrame:
        """Return each fitted ``purchase`` with its ``vectorized`` column."""
        return self.vectorizer.basis.project(self.matrix).drop("bids")

    def compact_vectors(self) -> DataFrame:
        """Return ``packed`` terms per fitted ``purchase``, or ``vectors()`` for a large basis."""
        basis = self.vectorizer.basis
        return (
            self.vectors()
            if isinstance(basis, JoinedBasis)
            else pack_terms(self.matrix, basis)
        )

    def spectrum(self) -> DataFrame:
        """Return each component's singular value and the cumulative fraction of energy retained.

        Non-empty rows have unit norm, so their weighted count is the total energy (the squared
        Frobenius norm).
        """
        values = self.vectorizer.singular_values
        total_energy = (
            self.matrix.filter("size(terms) > 0").selectExpr("sum(bids)").first()[0]
        )
        rows = []
        if total_energy:
            rows = list(
                zip(
                    range(1, len(values) + 1),
                    values,
                    np.cumsum(values**2) / total_energy,
                )
            )
        return small_table(self.matrix.sparkSession, rows, SPECTRUM_SCHEMA)


def fit_text_vectorizer(
    documents: DataFrame,
    word_forms: DataFrame,
    vector_size: int = VECTOR_SIZE,
    seed: int = SEED,
    weights: DataFrame | None = None,
) -> VectorizerFit:
    """Fit a vectoriser on cleaned purchases, weighted by their ``bids`` column.

    If ``weights`` supplies each purchase's ``bids`` instead, ``documents`` must be the output of
    ``parse_purchase_versions``, and only the latest version of each purchase is used.
    """
    if weights is None:
        term_lists = stage(build_term_lists(term_counts(documents, word_forms)))
    else:
        term_lists = stage(build_latest_term_lists(documents, weights, word_forms))
    vocabulary = fit_vocabulary(explode_term_lists(term_lists))
    is_broadcastable = can_broadcast(
        term_lists.sparkSession, vocabulary.count(), vector_size + OVERSAMPLING_COLUMNS
    )
    # Documents without a positive weight are not fitted on and may have out-of-vocabulary terms.
    if is_broadcastable and term_lists.filter("(bids > 0) IS NOT TRUE").isEmpty():
        matrix = build_tfidf_matrix_broadcast(term_lists, vocabulary)
    else:
        matrix = stage(build_tfidf_matrix(explode_term_lists(term_lists), vocabulary))
    basis, singular_values = truncated_svd(matrix, vocabulary, vector_size, seed)
    return VectorizerFit(Vectorizer(vocabulary, basis, singular_values), matrix)


def load_packed_vectors(df: DataFrame, vectorizer_path: str) -> PackedVectors:
    """Return the vectors in ``compact_vectors`` output, loading its saved vectoriser if needed."""
    if "vectorized" in df.columns:
        return PackedVectors.of(df)
    return Vectorizer.load(df.sparkSession, vectorizer_path).packed(df)
