"""Detect personal data (PII): entities in known formats and identifiers in similar contexts.

Email addresses, IP addresses, card numbers and phone numbers are detected by format. They also
serve as seeds from which ``bootstrapping`` learns context patterns such as ``reach me at _``.
High-confidence patterns then find identifiers in any format, such as local phone numbers, usernames
and account numbers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    forall,
    get,
    inline_outer,
    lit,
    lower,
    ltrim,
    md5,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    unhex,
    when,
)

from bidwright.llm.bootstrapping import BootstrapSettings, select_confident_patterns
from bidwright.llm.frames import let, text_or_empty, unused_name
from bidwright.llm.spans import (
    Detector,
    detect_spans,
    sort_spans,
    matches,
    empty_spans,
    redact,
    span,
)
from bidwright.llm.sparse_join import sparse_join
from bidwright.sources.scratch import stage

IDENTIFIER_KIND = "identifier"
MIN_IDENTIFIER_CHARS = 6
CONTEXT_CHARS = 48

# Candidate identifiers: groups of digits, or a token containing a digit or an at sign.
_MENTION = (
    r"(?<![\w@%+.-])(?:[+(]?[0-9](?:[ ().-]{0,2}+[0-9]){1,40}+(?![\w@])"
    r"|[A-Za-z_%+.-]*+[0-9@](?:[%+.-]*+[\w@])*+)"
)
_PREFILTER_PATTERN = "[0-9@]"
# Contexts made up only of short stop words, like "of the _", would match anything.
_INFORMATIVE_CONTEXT = r"\p{L}{4}|:"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(12, 19) & call_function(
        "luhn_check", _extract_digits(value)
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# Lookbehinds and possessive quantifiers keep matching linear and avoid deep recursion on long runs.
KNOWN_FORMATS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clues=("@",),
    ),
    Detector("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_card),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, clues=("+",)),
)


def find_personal_data(
    docs: DataFrame,
    text: str = "text",
    output: str = "spans",
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Add an ``output`` column of ``KNOWN_FORMATS`` and discovered identifier spans, sorted by start.

    Spans of different kinds may overlap. Null and empty texts have no spans. Identical texts get
    identical spans and no other column is read, so keys may be null or duplicated. Bootstrapping
    uses only candidate identifier mentions, never the full text.

    Texts are not truncated, empty input returns no rows, and an existing column with the output
    name is overwritten.
    """
    content, digest_col, discovered_col = text_or_empty(text), *map(
        unused_name, ("digest", "found")
    )
    occurrences = stage(extract_mention_contexts(docs, text))
    patterns = select_confident_patterns(occurrences, settings)
    discovered = occurrences.filter(~col("is_seed")).join(
        patterns, "pattern", "left_semi"
    )
    discovered = stage(
        discovered.groupBy("digest").agg(collect_set("span").alias(discovered_col))
    )

    def add_known_spans(df: DataFrame) -> DataFrame:
        known_spans = when(
            content.rlike(_PREFILTER_PATTERN), detect_spans(content, KNOWN_FORMATS)
        )
        return df.withColumn(output, known_spans.otherwise(empty_spans()))

    df = docs.withColumn(digest_col, _digest(content))
    df = sparse_join(df, digest_col, discovered, "left", add_known_spans)
    spans = concat(output, coalesce(discovered_col, empty_spans()))
    return df.withColumn(output, sort_spans(spans)).drop(digest_col, discovered_col)


def redact_personal_data(
    docs: DataFrame,
    text: str = "text",
    length: str | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Replace the spans detected by ``find_personal_data`` with placeholders such as ``[EMAIL]``.

    Rows without matches, including those with null text, are returned unchanged. ``length``
    optionally names a text length column to update after redaction.
    """
    spans_col = unused_name("spans")
    df = find_personal_data(docs, text, spans_col, settings)
    df = df.withColumn(text, redact(col(text), col(spans_col)))
    if length:
        new_length = when(size(spans_col) > 0, F.length(text))
        df = df.withColumn(length, coalesce(new_length, length))
    return df.drop(spans_col)


def extract_mention_contexts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Return one row per candidate identifier and surrounding lexical ``pattern``."""
    content = text_or_empty(text)

    def build_mention(match: Column) -> Column:
        return struct(
            span(match, lit(IDENTIFIER_KIND)).alias("span"),
            match["value"].alias("instance"),
            (size(detect_spans(match["value"], KNOWN_FORMATS)) > 0).alias("is_seed"),
            _build_context_patterns(match).alias("patterns"),
        )

    candidates = F.filter(
        matches(content, _MENTION),
        lambda match: F.length(match["value"]) >= MIN_IDENTIFIER_CHARS,
    )
    mentions = docs.filter(content.rlike(_PREFILTER_PATTERN)).select(
        _digest(content).alias("digest"),
        transform(candidates, build_mention).alias("mentions"),
    )
    exploded_mentions = mentions.select("digest", inline_outer("mentions"))
    return exploded_mentions.withColumn("pattern", explode("patterns")).drop("patterns")


def _build_context_patterns(match: Column) -> Column:
    """Build patterns from one to three words before a mention, two after it, and one on each side."""

    def tokenize(context: Column) -> Column:
        return regexp_extract_all(lower(context), lit(r"\p{L}+|:"), 0)

    def build_patterns(left: Column, right: Column) -> Column:
        slot = lit("_")
        prev3, prev2, prev1 = (try_element_at(left, lit(-n)) for n in (3, 2, 1))
        next1, next2 = get(right, 0), get(right, 1)
        templates = [
            (prev1, slot),
            (prev2, prev1, slot),
            (prev3, prev2, prev1, slot),
            (prev1, slot, next1),
            (slot, next1, next2),
        ]
        patterns = (
            concat(*(part for word in template for part in (lit(" "), word)))
            for template in templates
        )
        return F.filter(
            array(*map(ltrim, patterns)),
            lambda pattern: pattern.rlike(_INFORMATIVE_CONTEXT),
        )

    before = substring_index(F.right(match["before"], lit(CONTEXT_CHARS)), "\n", -1)
    after = substring_index(F.left(match["after"], lit(CONTEXT_CHARS)), "\n", 1)
    return let(
        tokenize(before),
        lambda left: let(tokenize(after), lambda right: build_patterns(left, right)),
    )


def _digest(text: Column) -> Column:
    return unhex(md5(text))
