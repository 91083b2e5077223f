"""Detect benchmark passages in documents, so that test data does not leak into training data.

Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. Every 13
consecutive words of an item form a window, and a shorter item is a single window. The benchmark is
broadcast, and each task searches its texts for all windows at once using ``wu_manber``.
"""

import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    length,
    lit,
    md5,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from bidwright.llm.frames import (
    task_udf,
    text_or_empty,
    unused_name,
    values_of,
    with_fields,
)
from bidwright.llm.sparse_join import sparse_join
from bidwright.llm.words import count_words, split_words
from bidwright.llm.wu_manber import build_searchers
from bidwright.sources.scratch import stage

WINDOW_WORDS = 13
# A document is contaminated if at least one in this many of its words is matched.
ONE_WORD_IN = 20
# For prose, a shard's search tables take about six times its size in each Python worker.
SHARD_BYTES = 32 << 20

_MATCHES_SCHEMA = "n_words bigint, passages array<struct<start: int, end: int>>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``passages``, ``item_ids`` and ``contaminated`` to each row.

    ``benchmark`` has the columns ``item_id`` and ``text``. A word is matched if it falls within an
    occurrence of a window; ``passages`` are end-exclusive ranges of matched words. ``item_ids`` are
    the distinct ids of the matched items, sorted as strings. An item without words has no window,
    and one without an id still matches but is not listed. A null text has no words. Only the text
    column of ``docs`` is read, so null keys and duplicate rows are allowed.

    A benchmark of up to ``shard_bytes`` is searched in one pass without a shuffle. A larger one is
    hash-partitioned into shards of about that size, with one pass per shard, and the matches are
    joined back with ``sparse_join``.

    Texts are never truncated, empty input returns no rows, and input columns that share a name
    with an output column are overwritten.
    """
    matches_col = unused_name("findings")
    df = _with_matches(docs, benchmark, text, matches_col, window, shard_bytes)
    return with_fields(df, _summarize_matches(col(matches_col))).drop(matches_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags and return the rest unchanged."""
    matches_col = unused_name("findings")
    df = _with_matches(docs, benchmark, text, matches_col, window, shard_bytes)
    return df.filter(~_summarize_matches(col(matches_col))["contaminated"]).drop(
        matches_col
    )


class _PassageMatcher:
    """Search tables for a set of benchmark items, built once and shared by all tasks."""

    def __init__(self, items: pa.Table, window: int):
        self._ids = items["item_id"].combine_chunks()
        self._searchers = build_searchers(
            map(split_words, values_of(items["text"])), window
        )

    def find(self, text: bytes) -> tuple[int, list, list]:
        """Return the word count, matched passages and matched item ids of a UTF-8 text."""
        words = split_words(text)
        occurrences = []
        items = set()
        passages = []
        for searcher in self._searchers:
            matches = list(searcher.search(words))
            occurrences += matches
            items.update(*map(searcher.owners, {pattern for *_, pattern in matches}))
        for start, end, _ in sorted(occurrences):
            if passages and start <= passages[-1][1]:
                passages[-1] = (passages[-1][0], max(end, passages[-1][1]))
            else:
                passages.append((start, end))
        return (
            len(words),
            passages,
            list({self._ids[item].as_py() for item in items} - {None}),
        )


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str,
    output: str,
    window: int,
    shard_bytes: int,
) -> DataFrame:
    content = text_or_empty(text).cast("binary")
    items = benchmark.select(
        col("item_id").cast("string"),
        text_or_empty("text").cast("binary").alias("text"),
    ).distinct()
    item_size = length("text") + coalesce(length("item_id"), lit(0))
    n_shards = math.ceil((items.agg(F.sum(item_size)).first()[0] or 1) / shard_bytes)

    def search_shard(shard: int) -> Column:
        shard_df = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        )
        matcher_bc = docs.sparkSession.sparkContext.broadcast(
            _PassageMatcher(shard_df.toArrow(), window)
        )
        return task_udf(lambda: matcher_bc.value.find, _MATCHES_SCHEMA)(content)

    if n_shards == 1:
        return docs.withColumn(output, search_shard(0))

    def stage_matches(shard: int) -> DataFrame:
        matches_df = docs.select(
            md5(content).alias("digest"), inline(array(search_shard(shard)))
        )
        return stage(matches_df.filter(size("passages") > 0).drop("n_words"))

    digest_col = unused_name("digest")
    array_cols = {name: unused_name(name) for name in ("passages", "item_ids")}
    all_matches = reduce(
        DataFrame.union, map(stage_matches, range(n_shards))
    ).distinct()
    aggs = (
        flatten(collect_list(name)).alias(temp_col)
        for name, temp_col in array_cols.items()
    )
    matches_by_digest = stage(all_matches.groupBy("digest").agg(*aggs))
    matches = struct(
        count_words(text_or_empty(text)).alias("n_words"),
        *(
            coalesce(temp_col, array()).alias(name)
            for name, temp_col in array_cols.items()
        ),
    )
    joined_df = sparse_join(
        docs.withColumn(digest_col, md5(content)), digest_col, matches_by_digest, "left"
    )
    return joined_df.withColumn(output, matches).drop(digest_col, *array_cols.values())


def _summarize_matches(matches: Column) -> Column:
    positions = transform(
        matches["passages"], lambda p: sequence(p["start"], p["end"] - 1)
    )
    n_hit = size(array_distinct(flatten(positions))).cast("bigint")
    return struct(
        matches["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        sort_array(matches["passages"]).alias("passages"),
        sort_array(array_distinct(matches["item_ids"])).alias("item_ids"),
        ((n_hit > 0) & (ONE_WORD_IN * n_hit >= matches["n_words"])).alias(
            "contaminated"
        ),
    )
