"""Strict parsers for string columns. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    when,
)

# Possessive quantifiers keep matching linear-time and avoid stack overflows on very long values.
DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
PREFIXED_ID = r"\A[^_]*+_([0-9]{1,18}+)(?:_|\z)"
LEADING_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
SMALL_INTEGER = r"\A[0-9]{1,9}\z"
VECTOR_PATTERN = rf"\A\[\s*+(?:{DECIMAL}(?:\s++{DECIMAL})*+)?+\s*+\]\z"
ID_LIST_PATTERN = r"\A\[[,\s]*+(?:[0-9]{1,18}+(?![0-9])[,\s]*+)*+\]\z"

INFINITY = float("inf")


def parse_id(text: Column | str) -> Column:
    """Extract the number from an id like ``Purchase_17``; the second token must be 1-18 digits."""
    return regexp_extract(text, PREFIXED_ID, 1).try_cast("bigint")


def parse_date(text: Column | str) -> Column:
    """Parse the first ten characters as a ``yyyy-MM-dd`` date."""
    return regexp_extract(text, LEADING_DATE, 0).try_cast("date")


def parse_flag(text: Column) -> Column:
    """Map ``t`` to 1, ``f`` to 0 and anything else to null."""
    return when(text == "t", 1).when(text == "f", 0)


def parse_integer(text: Column) -> Column:
    """Parse an unsigned integer of 1 to 9 digits."""
    return when(text.rlike(SMALL_INTEGER), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent."""
    return when(text.rlike(rf"\A{DECIMAL}\z"), finite_or_null(text.try_cast("double")))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(number) < INFINITY, number)


def parse_vector(text: Column) -> Column:
    """Parse a vector formatted as ``[ 0.1 -2.5e-03 0. ]``. Elements may overflow to infinity."""
    numbers = regexp_extract_all(text, lit(r"[^\s\[\]]++"), 0)
    return when(text.rlike(VECTOR_PATTERN), numbers.cast("array<double>"))


def all_finite(vector: Column) -> Column:
    """Check that no element of a parsed vector overflowed to infinity."""
    return ~(array_contains(vector, INFINITY) | array_contains(vector, -INFINITY))


def parse_id_list(text: Column) -> Column:
    """Parse an id list formatted as ``[12, 7]``. Return null if any entry is malformed."""
    ids = regexp_extract_all(text, lit("[0-9]++"), 0)
    return when(text.rlike(ID_LIST_PATTERN), ids.cast("array<bigint>"))


def format_vector(vector: Column) -> Column:
    """Format a vector as a string that round-trips losslessly through ``parse_vector``."""
    return _format_array(vector, " ")


def format_id_list(ids: Column) -> Column:
    """Format ids as a string that round-trips through ``parse_id_list``."""
    return _format_array(ids, ", ")


def _format_array(values: Column, separator: str) -> Column:
    return concat(
        lit("["), array_join(values.cast("array<string>"), separator), lit("]")
    )
