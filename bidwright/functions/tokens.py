"""Column expressions that split text into lowercase tokens."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all

WORD = r"[\p{L}\p{N}_]+"
TERM = r"[\p{L}\p{N}_]{2,}+"


def words(text: Column | str) -> Column:
    """Extract lowercase tokens of letters, numbers and underscores, in order of appearance."""
    return regexp_extract_all(lower(text), lit(WORD), 0)


def terms(text: Column | str) -> Column:
    """Extract lowercase tokens of at least two characters; the vectorizer ignores shorter ones."""
    return regexp_extract_all(lower(text), lit(TERM), 0)
