"""Detect license names and notices in text using n-gram matching and diagonal voting.

Each word n-gram of a document is hashed and joined to the template n-grams with the same hash. In
a copy of a template, all n-grams have the same offset, so their votes accumulate on one diagonal
(document position minus template position). An inserted or deleted word shifts the remaining
n-grams to a nearby diagonal. Nearby diagonals are merged, and the resulting span is verified
against the actual words rather than their hashes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_set,
    concat_ws,
    desc,
    explode,
    flatten,
    get,
    greatest,
    lag,
    posexplode,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from bidwright.llm.frames import text_or_empty
from bidwright.llm.license_templates import TEMPLATES, Template
from bidwright.llm.words import words_of
from bidwright.sources.tables import small_table

# License names need short n-grams. For notices, bigrams like "of the" would cause spurious matches.
NAME_GRAM_WORDS = 2
NOTICE_GRAM_WORDS = 3
# Diagonals of a notice are merged if they are at most this many words apart.
MAX_DIAGONAL_GAP = 6
MAX_BROADCAST_GRAMS = 500_000


def find_licenses(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.7,
) -> DataFrame:
    """Return one row per license match.

    The output columns are ``key``, ``template`` (its index), ``label``, ``start``, ``end`` and
    ``score``. ``start`` and ``end`` are zero-based word offsets, with ``end`` exclusive. ``score``
    is the number of matched template words divided by the greater of the template and span lengths.
    Exact templates require a score of 1. When notices overlap, only the highest-scoring one is
    returned, with ties broken by template order.

    Null and empty texts have no matches, duplicate rows report their matches once, and a null key
    is treated like any other key. Only n-gram matches are shuffled, never the text. Texts are not
    truncated, empty input returns no rows, and other columns are ignored.
    """
    template_ngrams = _build_template_ngrams(docs.sparkSession, templates)
    ngram_matches = _extract_text_ngrams(docs, key, text).join(template_ngrams, "hash")
    is_same_ngram = col("gram") == col("template_gram")
    diagonals = ngram_matches.groupBy(
        "doc", "about", (col("position") - col("place")).alias("diagonal")
    ).agg(collect_set(when(is_same_ngram, col("place"))).alias("places"))

    threshold = when(col("about.exact"), 1.0).otherwise(min_score)
    spans = _merge_diagonals(diagonals.filter(F.size("places") > 0)).filter(
        col("score") >= threshold
    )
    return _resolve_overlaps(spans).select(
        col("doc.key").alias(key),
        "about.template",
        "about.label",
        "start",
        "end",
        "score",
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    rows = []
    for template_index, template in enumerate(templates):
        words = template.words
        size = NAME_GRAM_WORDS if template.exact else NOTICE_GRAM_WORDS
        if len(words) < size:
            raise ValueError(
                f"the template {template.text!r} has fewer than {size} words"
            )
        metadata = (template_index, template.label, template.exact, len(words), size)
        for position in range(len(words) - size + 1):
            rows.append(
                (metadata, position, " ".join(words[position : position + size]))
            )
    metadata = "struct<template: int, label: string, exact: boolean, n_words: int, gram_words: int>"
    ngrams = small_table(
        spark, rows, {"about": metadata, "place": "int", "template_gram": "string"}
    )
    ngrams = ngrams.withColumn("hash", xxhash64("template_gram"))
    return broadcast(ngrams) if len(rows) <= MAX_BROADCAST_GRAMS else ngrams


def _extract_text_ngrams(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Extract n-grams of both sizes at each word position; those past the end of the text are null."""
    content = text_or_empty(text)
    words = col("words")
    doc = struct(col(key).alias("key"), xxhash64(content).alias("digest"))

    def build_window(word: Column, i: Column) -> Column:
        return array(
            word, *(get(words, i + offset) for offset in range(1, NOTICE_GRAM_WORDS))
        )

    def build_ngram(size: int) -> Column:
        parts = [col("window")[offset] for offset in range(size)]
        return when(parts[-1].isNotNull(), concat_ws(" ", *parts))

    ngrams = array(build_ngram(NAME_GRAM_WORDS), build_ngram(NOTICE_GRAM_WORDS))
    return (
        docs.select(doc.alias("doc"), words_of(content).alias("words"))
        .select(
            "doc",
            posexplode(transform(words, build_window)).alias("position", "window"),
        )
        .select("doc", "position", explode(ngrams).alias("gram"))
        .withColumn("hash", xxhash64("gram"))
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge each run of nearby diagonals for a template into one scored span."""
    diagonal = col("diagonal")
    ngram_size = col("about.gram_words")
    window = Window.partitionBy("doc", "about").orderBy(diagonal)
    is_near = ~col("about.exact") & (
        diagonal - lag(diagonal).over(window) <= MAX_DIAGONAL_GAP
    )
    runs = diagonals.withColumn("opens", when(is_near, 0).otherwise(1))
    runs = runs.withColumn("run", F.sum("opens").over(window))
    template_position = col("place")
    spans = (
        runs.withColumn("place", explode("places"))
        .groupBy("doc", "about", "run")
        .agg(
            F.min(diagonal + template_position).alias("start"),
            F.max(diagonal + template_position + ngram_size).alias("end"),
            collect_set(template_position).alias("places"),
        )
    )
    matched_positions = flatten(
        transform("places", lambda start: sequence(start, start + ngram_size - 1))
    )
    length = greatest("about.n_words", col("end") - col("start"))
    return spans.withColumn("score", F.size(array_distinct(matched_positions)) / length)


def _resolve_overlaps(spans: DataFrame) -> DataFrame:
    """Keep all exact-template spans and the best match in each group of overlapping notices."""
    start_window = Window.partitionBy("doc", "about.exact").orderBy(
        "start", "about.template", "run"
    )
    max_previous_end = F.max("end").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = ~col("about.exact") & (col("start") < max_previous_end)
    spans = spans.withColumn("opens", when(overlaps, 0).otherwise(1))
    spans = spans.withColumn("stretch", F.sum("opens").over(start_window))
    overlap_window = Window.partitionBy("doc", "about.exact", "stretch")
    rank = row_number().over(
        overlap_window.orderBy(desc("score"), "about.template", "run")
    )
    return spans.withColumn("rank", rank).filter("rank = 1")
