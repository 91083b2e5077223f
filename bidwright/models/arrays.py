"""Helpers for building matrices from DataFrame rows within a task and summing them across tasks."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit, nvl, struct
from pyspark.sql.types import ArrayType, DataType, StructType

from bidwright.sources.scratch import freeing_shuffles

# Partial sums are reduced block by block on the executors, instead of on the driver,
# when both the task count and their combined size exceed these limits.
MAX_COLLECTED_PARTS = 3
MAX_COLLECTED_BYTES = 8 << 20
MAX_BLOCKS = 512

# Sparse entries multiplied per batch, kept small so that the gathered rows fit in the CPU cache.
_ENTRIES_PER_BATCH = 2048


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), width)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def fill_null_lists(df: DataFrame) -> DataFrame:
    """Replace null lists with empty lists, and null structs with structs of nulls and empty lists.

    Transferring consecutive null lists to Python takes time quadratic in their number.
    """

    def build_default(dtype: DataType) -> Column:
        if isinstance(dtype, StructType):
            return struct(
                *(build_default(field.dataType).alias(field.name) for field in dtype)
            )
        return (array() if isinstance(dtype, ArrayType) else lit(None)).cast(dtype)

    nested_fields = [
        f for f in df.schema if isinstance(f.dataType, ArrayType | StructType)
    ]
    return df.withColumns(
        {f.name: nvl(f.name, build_default(f.dataType)) for f in nested_fields}
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def sum_matrices(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple,
    n_tasks: int,
) -> np.ndarray:
    """Sum the matrices that ``batch_fn`` returns per batch. Each task emits its partial sum."""
    is_small = (
        n_tasks * math.prod(shape) * np.dtype(float).itemsize <= MAX_COLLECTED_BYTES
    )
    n_blocks = (
        1 if is_small or n_tasks <= MAX_COLLECTED_PARTS else min(n_tasks, MAX_BLOCKS)
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += batch_fn(batch)
        for block_id, part in enumerate(np.array_split(total.ravel(), n_blocks)):
            yield pa.record_batch({"block": [block_id], "sums": [part.tobytes()]})

    def merge_partials(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            np.frombuffer(part.as_buffer())
            for batch in batches
            for part in batch["sums"]
        )
        yield pa.record_batch(
            {"block": [key[0].as_py()], "sums": [sum(partials).tobytes()]}
        )

    with freeing_shuffles(df.sparkSession):
        sums_df = df.coalesce(n_tasks).mapInArrow(
            sum_partition, "block bigint, sums binary"
        )
        if n_blocks > 1:
            sums_df = sums_df.groupBy("block").applyInArrow(
                merge_partials, sums_df.schema
            )
        collected = sums_df.toArrow()
        result = np.zeros(shape)
    result_blocks = np.array_split(result.ravel(), n_blocks)
    for block_id, part in zip(collected["block"].to_pylist(), collected["sums"]):
        result_blocks[block_id] += np.frombuffer(part.as_buffer())
    return result


def sparse_product(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    n_rows: int,
    dense: np.ndarray,
) -> np.ndarray:
    """Multiply a sparse matrix in coordinate (COO) format by a dense matrix.

    Rows with the same number of entries are multiplied together in batches.
    """
    order = np.argsort(rows, kind="stable")
    lengths = np.bincount(rows, minlength=n_rows)
    starts = np.cumsum(lengths) - lengths
    product = np.zeros((n_rows, dense.shape[1]))
    for length in np.unique(lengths[lengths > 0]):
        row_indices = np.flatnonzero(lengths == length)
        batch_size = max(1, _ENTRIES_PER_BATCH // length)
        for offset in range(0, len(row_indices), batch_size):
            batch = row_indices[offset : offset + batch_size]
            entries = order[starts[batch, None] + np.arange(length)]
            product[batch] = (values[entries][:, None, :] @ dense[columns[entries]])[
                :, 0
            ]
    return product
