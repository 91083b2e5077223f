"""Detect, format and redact text spans using Spark built-in functions.

A span is a struct of ``start``, ``end`` and ``kind``. Offsets are zero-based code point indices,
and ``end`` is exclusive. No operation rescans the text from the start for each span, so the cost
stays close to linear even for long texts with many spans.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add, or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_sort,
    coalesce,
    concat,
    concat_ws,
    element_at,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from bidwright.llm.frames import let

SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string>>"

_BLOCK_CHARS = 256


class Detector(NamedTuple):
    """Regex detector for one kind of span: matches of ``pattern`` that pass ``is_valid``.

    ``clues`` is a substring prefilter. Every match must contain at least one of these substrings,
    since texts that contain none are skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = lambda value: lit(True)
    clues: tuple[str, ...] = ("",)

    def spans(self, text: Column) -> Column:
        """Find the leftmost non-overlapping matches and return the valid ones as spans."""
        valid_matches = F.filter(
            matches(text, self.pattern), lambda match: self.is_valid(match["value"])
        )
        valid_spans = transform(
            valid_matches, lambda match: span(match, lit(self.kind))
        )
        return when(reduce(or_, map(text.contains, self.clues)), valid_spans).otherwise(
            empty_spans()
        )


def span(match: Column, kind: Column) -> Column:
    """Build a span struct from a match."""
    return struct(
        match["start"].alias("start"), match["end"].alias("end"), kind.alias("kind")
    )


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return F.array().cast(SPANS_SCHEMA)


def matches(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern`` in order. The pattern must not match the empty string.

    Each match has ``start``, ``end``, ``value``, and the text ``before`` and ``after`` it up to the
    adjacent matches. Offsets are cumulative sums of the gap and match lengths.
    """

    def with_offsets(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            )

        offset_deltas = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(_prefix_scan(offset_deltas, add), build_match)

    def matches_or_empty(values: Column) -> Column:
        match_structs = let(
            split(text, pattern), lambda gaps: with_offsets(values, gaps)
        )
        return when(size(values) > 0, match_structs).otherwise(F.array())

    return let(regexp_extract_all(text, lit(pattern), 0), matches_or_empty)


def detect_spans(text: Column, detectors: Sequence[Detector]) -> Column:
    """Run all detectors and concatenate their spans in detector order."""
    return concat(*(detector.spans(text) for detector in detectors))


def sort_spans(spans: Column) -> Column:
    """Sort spans by start offset. The sort is stable."""
    return array_sort(spans, lambda left, right: left["start"] - right["start"])


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    """Return only the spans of the given kinds."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    parts = transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"]))
    return array_join(parts, ",")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``.

    Spans must be sorted by start offset. Overlapping spans are merged under the first span's kind.
    """

    def build_redacted_text(blocks: Column, max_ends: Column) -> Column:
        def build_segment(s: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = concat(lit("["), upper(s["kind"]), lit("]"))
            return when(
                s["start"] >= prev_end,
                concat(
                    _substring_from_blocks(blocks, prev_end, s["start"]), placeholder
                ),
            )

        suffix = _substring_from_blocks(blocks, element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    blocks_expr = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)
    max_ends_expr = _prefix_scan(transform(spans, lambda s: s["end"]), greatest)
    redacted = let(
        blocks_expr,
        lambda blocks: let(
            max_ends_expr, lambda max_ends: build_redacted_text(blocks, max_ends)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Return the substring ``[start, end)`` of a text stored as fixed-size blocks."""
    block_indices = sequence(
        (start / _BLOCK_CHARS).cast("int"), (end / _BLOCK_CHARS).cast("int")
    )
    block_text = array_join(transform(block_indices, lambda i: get(blocks, i)), "")
    return substring(block_text, start % _BLOCK_CHARS + 1, end - start)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the cumulative sum or maximum of non-negative integers in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        def combine_with_preceding(value: Column, i: Column) -> Column:
            preceding = get(acc, i - F.pow(lit(2), exponent).cast("int"))
            return combine(value, coalesce(preceding, lit(0)))

        return transform(acc, combine_with_preceding)

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(exponents, array.cast("array<int>"), scan_step)

    return let(values, scan)
