"""A compact encoding of text vectors that reduces shuffle size.

A text has few terms, and they determine its vector. The term indices are therefore shuffled
instead, and the consuming task rebuilds the vector by multiplying their weights by the broadcast
basis. If the basis is too large to broadcast, the dense vectors are shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from bidwright.models.arrays import sparse_product, to_lists, to_matrix
from bidwright.models.basis import BroadcastBasis
from bidwright.operators.skew import skew_aware_join

# Decodes a column of packed vectors into a matrix inside a task.
Unpack = Callable[[pa.Array | pa.ChunkedArray], np.ndarray]


def unpack_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unpack vectors stored as plain numeric lists into a matrix."""
    return to_matrix(lists, len(lists[0]) if len(lists) else 0)


@dataclass(frozen=True)
class PackedVectors:
    """A ``table`` with one ``packed`` vector per ``purchase``, and its ``unpack`` function."""

    table: DataFrame
    unpack: Unpack

    @classmethod
    def of(cls, vectors: "Vectors") -> "PackedVectors":
        """Wrap a DataFrame with a ``vectorized`` column, or return packed vectors unchanged."""
        if isinstance(vectors, cls):
            return vectors
        return cls(vectors.selectExpr("purchase", "vectorized AS packed"), unpack_lists)

    @classmethod
    def of_terms(
        cls, packed_df: DataFrame, vocabulary_df: DataFrame, basis: BroadcastBasis
    ) -> "PackedVectors":
        """Wrap the output of ``pack_terms``, which must have been built with the same basis."""
        idf = (
            vocabulary_df.select("term", "idf")
            .toArrow()
            .sort_by("term")["idf"]
            .to_numpy()
        )
        model_bc = basis.spark.sparkContext.broadcast((idf, basis.vectors))
        return cls(
            packed_df, lambda packed: _project_packed_terms(packed, *model_bc.value)
        )

    def unpacked(self, df: DataFrame) -> DataFrame:
        """Replace the ``packed`` column with the decoded ``vectorized`` column."""
        unpack = self.unpack

        def unpack_vectors(packed: pa.Array) -> pa.Array:
            return to_lists(unpack(packed))

        vectorized = arrow_udf(unpack_vectors, "array<double>")("packed")
        return df.withColumn("vectorized", vectorized).drop("packed")

    def added_to(self, bids: DataFrame) -> DataFrame:
        """Add ``vectorized`` after the last shuffle, keeping each purchase's bids contiguous."""
        return self.unpacked(
            skew_aware_join(bids, self.table.hint("merge"), ["purchase"], "inner")
        )


Vectors = DataFrame | PackedVectors


def pack_terms(tfidf_df: DataFrame, basis: BroadcastBasis) -> DataFrame:
    """Encode each TF-IDF row as sorted term indices, each repeated by its term count."""
    terms_bc = basis.spark.sparkContext.broadcast(basis.terms)

    def pack(terms: pa.Array, term_counts: pa.Array) -> pa.Array:
        rows = pc.list_parent_indices(terms).to_numpy()
        indices = pc.index_in(terms.flatten(), terms_bc.value).to_numpy()
        counts = term_counts.flatten().to_numpy()
        order = np.lexsort((indices, rows))
        tokens = (
            indices[order]
            .astype(_term_index_dtype(len(terms_bc.value)))
            .repeat(counts[order])
        )
        ends = np.bincount(rows, counts, len(terms)).cumsum().astype(np.intp)
        return pa.array(
            [doc.tobytes() for doc in np.split(tokens, ends)[:-1]], pa.binary()
        )

    packed = arrow_udf(pack, "binary")("terms", "term_counts")
    return tfidf_df.select("purchase", packed.alias("packed"))


def _project_packed_terms(
    packed: pa.Array | pa.ChunkedArray, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    docs = packed.to_pylist()
    dtype = _term_index_dtype(len(idf))
    term_ids = np.frombuffer(b"".join(docs), dtype).astype(np.intp)
    doc_ids = np.arange(len(docs)).repeat(
        pc.binary_length(packed).to_numpy() // dtype.itemsize
    )
    run_starts = np.flatnonzero(
        np.diff(doc_ids, prepend=-1) | np.diff(term_ids, prepend=-1)
    )
    rows = doc_ids[run_starts]
    columns = term_ids[run_starts]
    tfidf = np.diff(run_starts, append=len(term_ids)) * idf[columns]
    norms = np.sqrt(np.bincount(rows, tfidf * tfidf, len(docs)))
    return sparse_product(rows, columns, tfidf / norms[rows], len(docs), basis)


def _term_index_dtype(n_terms: int) -> np.dtype:
    return np.min_scalar_type(n_terms).newbyteorder("<")
