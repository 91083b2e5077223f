"""Tokenisation for phrase search: ASCII-lowercased runs of alphanumeric or non-ASCII characters."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, regexp_extract_all

from bidwright.llm.frames import lower_ascii

Words = tuple[bytes, ...]

_WORD = r"[a-z0-9A-Z\x80-\x{10FFFF}]++"
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
).lower()


def words_of(text: Column) -> Column:
    """Tokenise a text column into an array of words."""
    return regexp_extract_all(lower_ascii(text), lit(_WORD), 0)


def count_words(text: Column) -> Column:
    """Count the words in each text."""
    return regexp_count(text, lit(_WORD)).cast("bigint")


def split_words(text: bytes) -> Words:
    """Tokenise UTF-8 bytes inside a task, using the same rules as ``words_of``."""
    return tuple(text.translate(_WORD_BYTES).split())
