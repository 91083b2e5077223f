"""Detect credentials by matching known formats and by testing tokens for randomness.

The p-value threshold for dismissing a token as non-random is not fixed. The tests have low power
on short tokens and high power on long ones, and source code contains many long identifiers that
prose does not. The threshold is therefore calibrated on the corpus for each stratum (encoding and
length bucket).
"""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    create_map,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    struct,
)

from bidwright.llm.frames import let, text_or_empty
from bidwright.llm.randomness import infer_encoding, randomness_p_value
from bidwright.llm.spans import Detector, detect_spans, sort_spans, empty_spans

RANDOM_KIND = "random"
MIN_TOKEN_CHARS = 20

# P-values are binned into levels: level k has lower bound 2 ** (-(k + 1) / 4). This limits the
# collected histogram to encodings * length buckets * levels rows, regardless of corpus size.
LEVELS_PER_OCTAVE = 4
MAX_LEVEL = 240
# All tokens up to this level (p-value >= 1/8) are assumed to be random.
CLEARLY_RANDOM_LEVEL = 11

_TOKEN = rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{MIN_TOKEN_CHARS},}}+={{0,2}}"
# Numbers and single-case words or hyphenated phrases are treated as plain text, not encoded data.
_PLAIN_TOKEN_PATTERN = r"^(?:[^A-Za-z]*+|[^a-z0-9]*+|.[^A-Z0-9]*+)$"
_ASSIGNMENT = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([\w+/.=-]+)"""
)


def _has_long_value(assignment: Column) -> Column:
    return length(regexp_extract(assignment, _ASSIGNMENT, 1)) >= 6


KNOWN_FORMATS = (
    Detector("assign", _ASSIGNMENT, _has_long_value, clues=(":", "=")),
    Detector("access", "AKIA[A-Z0-9]{16,}", clues=("AKIA",)),
    Detector("hex", "[0-9a-f]{24,}"),
)


def find_secrets(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "spans",
    error_rate: float = 0.02,
) -> DataFrame:
    """Add ``output_col`` with the spans of ``KNOWN_FORMATS`` matches and ``random`` tokens.

    Spans are sorted by start offset, and different kinds may overlap; use ``spans.redact`` to mask
    them. Null or empty text yields no spans. Only distinct candidate tokens are shuffled, so
    duplicate rows do not affect the thresholds, and only ``text_col`` is read. See
    ``find_cutoff_level`` for the meaning of ``error_rate``.

    Text is never truncated, empty input returns no rows, and existing columns with the same name
    as an output column are overwritten.
    """
    text = text_or_empty(text_col)
    thresholds = calibrate_thresholds(docs, text_col, error_rate)
    threshold_map = create_map(
        *(lit(part) for entry in thresholds.items() for part in entry)
    )

    def is_random(token: Column) -> Column:
        within_threshold = let(
            _score_token(token),
            lambda score: score["level"] <= threshold_map[score["stratum"]],
        )
        return ~token.rlike(_PLAIN_TOKEN_PATTERN) & within_threshold

    random_spans = (
        Detector(RANDOM_KIND, _TOKEN, is_random).spans(text)
        if thresholds
        else empty_spans()
    )
    return docs.withColumn(
        output_col, sort_spans(concat(detect_spans(text, KNOWN_FORMATS), random_spans))
    )


def calibrate_thresholds(
    docs: DataFrame, text_col: str = "text", error_rate: float = 0.02
) -> dict[str, int]:
    """Return the highest p-value level classified as random for each stratum in the corpus."""
    candidates = regexp_extract_all(text_or_empty(text_col), lit(_TOKEN), 0)
    tokens_df = docs.select(explode(candidates).alias("token")).filter(
        ~col("token").rlike(_PLAIN_TOKEN_PATTERN)
    )
    scored_df = tokens_df.distinct().select(inline(array(_score_token(col("token")))))
    histograms = defaultdict(dict)
    for stratum, level, count in (
        scored_df.dropna().groupBy("stratum", "level").count().collect()
    ):
        histograms[stratum][level] = count
    return {
        stratum: find_cutoff_level(level_counts, error_rate)
        for stratum, level_counts in sorted(histograms.items())
    }


def find_cutoff_level(level_counts: Mapping[int, int], error_rate: float) -> int:
    """Return the cutoff level for one stratum, given its token count per level.

    The Benjamini-Hochberg procedure first excludes significantly non-random tokens, so that the
    expected fraction of excluded tokens that are actually random is at most ``error_rate``. The
    remaining tokens would be flagged. Random tokens have uniform p-values, so the clearly random
    ones give an estimate of their count at every level (Storey, 2002). Any excess counts as false
    discoveries, and the cutoff is lowered until these are at most ``error_rate`` of flagged tokens.
    """

    def min_p_value(level: int) -> float:
        return 2 ** (-(level + 1) / LEVELS_PER_OCTAVE)

    def cumulative_count(max_level: int) -> int:
        return sum(count for level, count in level_counts.items() if level <= max_level)

    def meets_bh_criterion(level: int) -> bool:
        return min_p_value(level) <= error_rate * (
            1 - cumulative_count(level) / cumulative_count(MAX_LEVEL)
        )

    cutoff = next(filter(meets_bh_criterion, range(MAX_LEVEL)), MAX_LEVEL)
    n_clearly_random = cumulative_count(CLEARLY_RANDOM_LEVEL) + 1
    # Add two standard errors so sampling noise does not lower the cutoff in a small stratum.
    n_random = (n_clearly_random + 2 * n_clearly_random**0.5) / (
        1 - min_p_value(CLEARLY_RANDOM_LEVEL)
    )
    while cutoff > CLEARLY_RANDOM_LEVEL:
        if n_random * (1 - min_p_value(cutoff)) >= (1 - error_rate) * cumulative_count(
            cutoff
        ):
            break
        cutoff -= 1
    return cutoff


def _score_token(padded_token: Column) -> Column:
    """Return the token's ``stratum`` (null if no encoding matches) and p-value ``level``."""

    def build_score(token: Column, encoding: Column) -> Column:
        length_bucket = floor(2 * log2(length(token)))
        p_value = greatest(randomness_p_value(token, encoding), lit(1e-300))
        level = least((-LEVELS_PER_OCTAVE * log2(p_value)).cast("int"), lit(MAX_LEVEL))
        stratum = concat(encoding, lit("/"), length_bucket)
        return struct(stratum.alias("stratum"), level.alias("level"))

    token = rtrim(padded_token, lit("="))
    return let(
        token,
        lambda t: let(infer_encoding(t), lambda encoding: build_score(t, encoding)),
    )
