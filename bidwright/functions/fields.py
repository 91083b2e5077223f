"""Column expressions for parsing semicolon-delimited records.

Spark's CSV parser silently repairs malformed quoting, so it cannot identify records to quarantine.
These expressions enforce strict quoting instead: a field that starts with a double quote must end
at its closing quote, a doubled quote inside it is an escaped quote, and any other quote is literal.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    substring,
    when,
)

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^";][^;]*+|)'


def is_well_quoted(record: Column) -> Column:
    """Check whether every quoted field ends at its closing quote."""
    return record.rlike(rf"\A(?:{_FIELD};)*+{_FIELD}\z")


def ends_inside_quotes(record: Column) -> Column:
    """Check whether an otherwise well-formed record ends in an unterminated quoted field."""
    return record.rlike(rf'\A(?:{_FIELD};)*+"{_QUOTED_TEXT}\z')


def separator_count(record: Column) -> Column:
    """Count the semicolons outside quotes."""
    return regexp_count(record, lit(rf"\G{_FIELD};"))


def split_fields(record: Column, num_fields: int) -> Column:
    """Split a record into fields, keeping quotes; return null for bad quoting or field count."""
    fields = regexp_extract_all(concat(record, lit(";")), lit(rf"\G({_FIELD});"), 1)
    return when(
        record.rlike(rf"\A(?:{_FIELD};){{{num_fields - 1}}}+{_FIELD}\z"), fields
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. Empty fields, quoted or not, become null."""
    inner = substring(field, 2, length(field) - 2)
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), replace(inner, lit('""'), lit('"')))
        .otherwise(field)
    )
