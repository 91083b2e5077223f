"""Parse ingested text into typed rows: raw records, serialized vectors and purchase lists.

Each row is validated independently and gets a status, so a malformed row never affects another.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnotnull, isnull, when

from bidwright.config import VECTOR_SIZE
from bidwright.functions.fields import split_fields, unquote
from bidwright.functions.parsing import (
    all_finite,
    parse_decimal,
    parse_id_list,
    parse_integer,
    parse_vector,
)
from bidwright.operators.skew import with_columns_no_pushdown
from bidwright.sources.schemas import FIELDS_BY_KIND

ACCEPTED_FILTER = "status = 'ok'"
REJECTED_FILTER = "status != 'ok'"

_NUMBER_PARSERS = {"int": parse_integer, "double": parse_decimal}


def parse_records(lines: DataFrame, kind: str) -> DataFrame:
    """Parse raw lines of the given kind, adding a ``status`` and the typed fields.

    Headers are skipped. The status is 'ok', 'bad_fields', 'bad_number' (purchases only) or
    'bad_outcome' (participations only); the fields are null unless it is 'ok'.
    """
    fields = FIELDS_BY_KIND[kind]
    records = lines.filter(f"kind = '{kind}' AND line_no > 1")
    tokenized = with_columns_no_pushdown(
        records, _fields=split_fields(col("line"), len(fields))
    )
    unquoted = tokenized.withColumns(
        {name: unquote(expr(f"_fields[{index}]")) for index, name in enumerate(fields)}
    )
    numeric_cols = {
        name: _NUMBER_PARSERS[field_type](col(name))
        for name, field_type in fields.items()
        if field_type in _NUMBER_PARSERS
    }
    status = when(expr("_fields IS NULL"), "bad_fields")
    if "is_winner" in fields:
        status = status.when(
            expr("(is_winner IN ('0', '1')) IS NOT TRUE"), "bad_outcome"
        )
    else:
        parse_failures = [
            isnotnull(name) & number.isNull() for name, number in numeric_cols.items()
        ]
        status = status.when(reduce(or_, parse_failures), "bad_number")
    with_status = unquoted.withColumns(
        {"status": status.otherwise("ok"), **numeric_cols}
    )
    field_exprs = [f"IF({ACCEPTED_FILTER}, {name}, NULL) AS {name}" for name in fields]
    return with_status.selectExpr(*lines.columns, "status", *field_exprs)


def parse_vectors(bids: DataFrame, size: int = VECTOR_SIZE) -> DataFrame:
    """Parse ``vectorized``, adding a ``status`` and a ``vector`` that is null for invalid rows."""
    parsed = with_columns_no_pushdown(bids, _numbers=parse_vector(col("vectorized")))
    vector = col("_numbers")
    status = (
        when(isnull("vectorized"), "missing")
        .when(vector.isNull() | ~all_finite(vector), "malformed")
        .when(F.size(vector) != size, "wrong_length")
        .otherwise("ok")
    )
    return parsed.withColumn("status", status).selectExpr(
        "* EXCEPT (_numbers)", f"IF({ACCEPTED_FILTER}, _numbers, NULL) AS vector"
    )


def parse_submission_pairs(purchase_lists: DataFrame) -> DataFrame:
    """Explode valid purchase lists into distinct ``(supplier, purchase)`` pairs."""
    ids = parse_id_list(col("purchases"))
    return purchase_lists.select("supplier", explode(ids).alias("purchase")).distinct()


def get_malformed_lists(purchase_lists: DataFrame) -> DataFrame:
    """Return the distinct rows whose purchase list is null or cannot be parsed."""
    return purchase_lists.filter(parse_id_list(col("purchases")).isNull()).distinct()


def build_supplier_directory(purchase_lists: DataFrame) -> DataFrame:
    """Return every supplier with its counts of distinct purchases and distinct malformed lists."""
    parsed = with_columns_no_pushdown(
        purchase_lists, ids=parse_id_list(col("purchases"))
    )
    exploded = parsed.selectExpr(
        "supplier",
        "IF(ids IS NULL, struct(purchases), NULL) AS bad_list",
        "explode_outer(ids) AS purchase",
    )
    return (
        exploded.distinct()
        .groupBy("supplier")
        .agg(
            expr("count(purchase) AS n_purchases"), expr("count(bad_list) AS bad_lists")
        )
    )
