"""DataFrame and column helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    transform,
    translate,
    try_divide,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Maximum number of rows of an Arrow batch materialized as Python objects at a time.
ROWS_PER_BATCH = 256


def unused_name(purpose: str) -> str:
    """Generate a temporary column name that does not collide with input columns."""
    return f"_{purpose}_{uuid.uuid4().hex[:8]}"


def text_or_empty(column: str) -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(column), lit(""))


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once per row and add its fields, overwriting columns of the same name."""
    struct_col = unused_name("fields")
    df = df.withColumn(struct_col, struct)
    fields = {
        name: col(struct_col)[name] for name in df.schema[struct_col].dataType.names
    }
    return df.withColumns(fields).drop(struct_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used inside array lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null where the denominator is zero."""
    return try_divide(numerator, denominator)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def values_of(column: pa.Array) -> Iterator[Any]:
    """Yield an Arrow array's values as Python objects, converting them in small batches."""
    for start in range(0, len(column), ROWS_PER_BATCH):
        yield from column.slice(start, ROWS_PER_BATCH).to_pylist()


def batch_udf(
    factory: Callable[[], Callable[..., Iterable]], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF whose function is built by ``factory``, once per non-empty task.

    That function takes a batch's columns as Arrow arrays and yields one result per row.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or factory()
            for results in batched(func(*batch.flatten()), ROWS_PER_BATCH):
                yield pa.array(results, arrow_type)

    udf = arrow_udf(apply, spark_type)
    return lambda *columns: udf(
        F.struct(*(c.alias(f"_{i}") for i, c in enumerate(columns)))
    )


def task_udf(
    factory: Callable[[], Callable[..., Any]], return_type: str
) -> Callable[..., Column]:
    """Create a UDF like ``batch_udf``, for a function that takes one row's values at a time."""

    def map_rows(func: Callable[..., Any], *columns: pa.Array) -> Iterator:
        return map(func, *map(values_of, columns))

    return batch_udf(lambda: partial(map_rows, factory()), return_type)
