"""Extract the main text of web pages by diffing each against the page with the closest URL.

Adjacent pages on a host use the same template, so the lines they share, in the same order, are
removed as boilerplate. Markup resolves the cases that diffing cannot: ads and comments differ
between pages but are not main text, and a sentence that two articles happen to share is not part
of the template.
"""

import os
from collections.abc import Sequence

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    lag,
    lead,
    md5,
    size,
    spark_partition_id,
    struct,
    transform,
    unhex,
)

from bidwright.llm.alignment import longest_common_subsequence
from bidwright.llm.frames import task_udf, text_or_empty, unused_name
from bidwright.llm.html_lines import FURNITURE, PROSE, extract_lines
from bidwright.llm.sparse_join import sparse_join
from bidwright.llm.url_filter import url_host, url_path
from bidwright.operators.skew import with_columns_no_pushdown
from bidwright.sources.scratch import stage

# A neighbor that has a page's longest line and this fraction of its text is a near-duplicate.
DUPLICATE_THRESHOLD = 0.9

_LINES_SCHEMA = "array<struct<text: string, prose: boolean>>"


def extract_main_text(
    pages: DataFrame, url: str = "url", html: str = "html", output: str = "text"
) -> DataFrame:
    """Replace the HTML column with ``output``, the main text, and ``n_shared_lines``.

    Blocks stay in page order, separated by a blank line; null or empty HTML gives an empty string.
    Each page is diffed against the previous or next page on its host in path order, whichever has
    the longer common path prefix, with ties going to the previous one. Near-duplicate neighbors
    are skipped. A page with no usable neighbor or no host is cleaned using its markup alone.
    Duplicate rows get identical results, and no other column is read.

    Pages are paired on their line hashes; only candidate main text is ever shuffled.

    Pages are never truncated, empty input returns no rows, and input columns that share a name
    with an output column are overwritten.
    """
    content, page_col, lines_col, shared_col = text_or_empty(html), *map(
        unused_name, ("page", "lines", "shared")
    )
    page_id = unhex(md5(concat(md5(text_or_empty(url)), content)))
    fingerprint_udf = task_udf(
        lambda: _fingerprint_lines, "hashes array<bigint>, weights array<int>"
    )
    fingerprints = pages.select(
        url_host(col(url)).alias("host"),
        url_path(col(url)).alias("path"),
        page_id.alias("page"),
        fingerprint_udf(content).alias("outline"),
    ).filter("host != ''")

    shared_lines_udf = task_udf(lambda: shared_lines, "array<int>")
    shared_expr = shared_lines_udf(col("own"), col("before"), col("after"))
    templates = with_columns_no_pushdown(
        with_adjacent_pages(fingerprints),
        **{page_col: col("own.page"), shared_col: shared_expr}
    )
    templates = stage(
        templates.select(page_col, shared_col).filter(size(shared_col) > 0)
    )

    def parse_html(df: DataFrame) -> DataFrame:
        return df.withColumn(
            lines_col,
            task_udf(lambda: _extract_candidate_lines, _LINES_SCHEMA)(content),
        ).drop(html)

    joined_df = sparse_join(
        pages.withColumn(page_col, page_id), page_col, templates, "left", parse_html
    )
    shared_indices = coalesce(shared_col, array().cast("array<int>"))
    results = {
        output: _remove_shared_lines(col(lines_col), shared_indices),
        "n_shared_lines": size(shared_indices),
    }
    return joined_df.withColumns(results).drop(page_col, lines_col, shared_col)


def with_adjacent_pages(fingerprints: DataFrame) -> DataFrame:
    """Return each distinct page as ``own``, with the pages ``before`` and ``after`` it on its host.

    One host may account for most of a crawl, so pages are range-partitioned evenly, and only each
    partition's first and last page are passed to its neighbors. The result does not depend on the
    partition boundaries.
    """
    sort_keys = ("host", "path", "page")
    partitioned_df = stage(fingerprints.dropDuplicates(sort_keys)).repartitionByRange(
        *sort_keys
    )
    page = struct("path", "page", "outline.hashes", "outline.weights").alias("own")
    partitioned_df = stage(
        partitioned_df.select(spark_partition_id().alias("range"), "host", page)
    )

    first = F.min("own").alias("first")
    last = F.max("own").alias("last")
    boundaries = partitioned_df.groupBy("host", "range").agg(first, last)
    host_window = Window.partitionBy("host").orderBy("range")
    boundary_neighbors = boundaries.select(
        "host",
        "range",
        lag("last").over(host_window).alias("before"),
        lead("first").over(host_window).alias("after"),
    )
    partition_window = Window.partitionBy("host", "range").orderBy(
        "own.path", "own.page"
    )
    return partitioned_df.join(boundary_neighbors, ["host", "range"]).select(
        "own",
        coalesce(lag("own").over(partition_window), "before").alias("before"),
        coalesce(lead("own").over(partition_window), "after").alias("after"),
    )


def shared_lines(own: dict, before: dict | None, after: dict | None) -> Sequence[int]:
    """Return the indices of the lines a page shares with its nearest non-duplicate neighbor."""

    def path_distance(neighbor: dict) -> int:
        return -len(os.path.commonprefix([own["path"], neighbor["path"]]))

    for neighbor in sorted(filter(None, (before, after)), key=path_distance):
        shared_indices = longest_common_subsequence(own["hashes"], neighbor["hashes"])
        if not _is_near_duplicate(
            [own["weights"][i] for i in shared_indices], own["weights"]
        ):
            return shared_indices
    return []


def _is_near_duplicate(shared_lengths: list[int], all_lengths: list[int]) -> bool:
    has_longest = max(shared_lengths, default=0) == max(all_lengths, default=0)
    return has_longest and sum(shared_lengths) >= DUPLICATE_THRESHOLD * sum(all_lengths)


def _fingerprint_lines(html: str) -> tuple[list[int], list[int]]:
    """Return the hash and length of each line, with length zero for boilerplate."""
    lines = extract_lines(html)
    hashes = [xxhash.xxh3_64_intdigest(line.text.encode()) >> 1 for line in lines]
    return hashes, [0 if line.role == FURNITURE else len(line.text) for line in lines]


def _extract_candidate_lines(html: str) -> list[tuple[str | None, bool]]:
    """Return each line's text (``None`` for boilerplate) and whether it is prose."""
    return [
        (None if role == FURNITURE else text, role == PROSE)
        for text, role in extract_lines(html)
    ]


def _remove_shared_lines(lines: Column, shared_indices: Column) -> Column:
    template_indices = F.filter(shared_indices, lambda i: ~lines[i]["prose"])
    content_indices = array_except(transform(lines, lambda _, i: i), template_indices)
    return array_join(transform(content_indices, lambda i: lines[i]["text"]), "\n\n")
