"""Readers for folders of semicolon-delimited files, which may be malformed or very large.

Files are split across tasks like any text input, but record boundaries match those of a sequential
reader. A line with an unclosed quote is merged with the following lines only if together they form
one well-formed record. Otherwise it becomes its own record and parsing resumes at the next line, so
an unclosed quote cannot corrupt adjacent records. Only LF and CRLF are line terminators.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    struct,
    substr,
    substring_index,
    url_decode,
    when,
)

from bidwright.functions.fields import (
    ends_inside_quotes,
    is_well_quoted,
    separator_count,
)
from bidwright.operators.running import (
    max_preceding,
    count_preceding,
    count_in_group,
    with_running_aggregates,
    sum_preceding,
)
from bidwright.operators.skew import skew_aware_join
from bidwright.sources import files
from bidwright.sources.schemas import FIELDS_BY_KIND, TABLES, SchemaError, to_cast_exprs
from bidwright.sources.scratch import stage
from bidwright.sources.tables import small_table

RECORD_SCHEMA = TABLES["csv_lines"] | {"line_no": "bigint"}

# Prepend a quote to parse the line as if it started inside a quoted field.
_OPEN_QUOTE_LINE_EXPR = """'"' || line"""


def read_delivery(
    spark: SparkSession, folder: str, quoted_headers: bool = False
) -> DataFrame:
    """Read all files under a folder into a staged DataFrame with the ``csv_lines`` columns.

    ``file_name`` is the path relative to the folder, and ``kind`` is inferred from the header. An
    unrecognised file yields only its first line (null if the file is empty), with a null kind.
    ``line_no`` is the line on which a record starts, and ``line_id`` numbers the lines across all
    files in path order.
    """
    text_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    root = files.absolute_path(spark, folder)
    lines = _index_lines(text_df, _relative_path(root, col("_metadata.file_path")))
    file_uris = small_table(
        spark, [(uri,) for uri in text_df.inputFiles()], {"uri": "string"}
    )
    file_names = file_uris.select(_relative_path(root, col("uri")).alias("file_name"))
    file_metadata = _get_file_metadata(file_names, lines, quoted_headers)

    known_files = file_metadata.filter("kind IS NOT NULL").select(
        "file_name", "n_fields"
    )
    lines = skew_aware_join(lines, known_files, ["file_name"], "inner")
    lines_with_spans = skew_aware_join(
        lines, _find_multiline_records(lines), ["file_name", "line_no"]
    )
    fragment_expr = "IF(line_no < last_line, line || line_end, line) AS piece"
    multiline_records = (
        lines_with_spans.filter("first_line IS NOT NULL")
        .groupBy("file_name", "first_line")
        .agg(
            expr(
                f"sort_array(collect_list(struct(line_no, {fragment_expr}))).piece AS pieces"
            )
        )
        .selectExpr(
            "file_name", "first_line AS line_no", "array_join(pieces, '') AS line"
        )
    )
    unknown_headers = file_metadata.filter("kind IS NULL").selectExpr(
        "file_name", "1L", "header"
    )
    records = (
        lines_with_spans.filter("first_line IS NULL")
        .select(*multiline_records.columns)
        .union(multiline_records)
        .union(unknown_headers)
    )
    records_with_metadata = skew_aware_join(
        records, file_metadata.drop("header"), ["file_name"]
    )
    records_with_ids = records_with_metadata.withColumn(
        "line_id", expr("earlier_lines + line_no")
    )
    return stage(records_with_ids.selectExpr(*to_cast_exprs(RECORD_SCHEMA)))


def read_records(spark: SparkSession, folder: str, *kinds: str) -> DataFrame:
    """Read a folder with ``read_delivery``, raising if a file's kind is not in ``kinds``."""
    records = read_delivery(spark, folder, quoted_headers=True).filter(
        "line IS NOT NULL"
    )
    is_expected = col("kind").isin(*kinds).eqNullSafe(True)
    if (
        invalid_file := records.filter("line_no = 1")
        .filter(~is_expected)
        .select("file_name")
        .first()
    ):
        headers = " or ".join(";".join(FIELDS_BY_KIND[kind]) for kind in kinds)
        raise SchemaError(
            f"{invalid_file.file_name} does not start with the header {headers}"
        )
    return records


def _relative_path(root: str, uri: Column) -> Column:
    """Return a file's path relative to ``root``, or its name if ``root`` is the file itself."""
    path = regexp_replace(uri, r"^[^:/]+:(//[^/]*)?", "")
    path = url_decode(replace(path, lit("+"), lit("%2B")))
    start = lit(len(root.rstrip("/")) + 2)
    return when(path == root, substring_index(path, "/", -1)).otherwise(
        substr(path, start)
    )


def _index_lines(text_df: DataFrame, file_name: Column) -> DataFrame:
    """Number the physical lines and parse each as if it started inside a quoted field.

    ``stops`` marks lines on which such a record would end rather than continue, so a preceding open
    quote can only span lines with the same ``last_stop``. ``separators`` is the per-file running
    total of the separators that the lines would add to that record.
    """
    lines = text_df.select(
        file_name.alias("file_name"),
        col("_metadata.file_size"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
        col("value").alias("line"),
    )
    continuation_line = expr(_OPEN_QUOTE_LINE_EXPR)
    continuation_cols = {
        "stops": ~ends_inside_quotes(continuation_line),
        "own": separator_count(continuation_line),
    }
    aggregates = {
        "earlier": count_preceding(),
        "n_lines": count_in_group(),
        "offset": sum_preceding(octet_length("line") + 1),
        "separators": sum_preceding(col("own")),
        "last_stop": max_preceding(expr("IF(stops, place, NULL)")),
    }
    # Allow for a three-byte BOM, which the reader strips if present.
    is_unterminated = (
        "earlier + 1 = n_lines AND file_size - offset - octet_length(line) IN (0, 3)"
    )
    is_crlf = rf"endswith(line, '\r') AND NOT ({is_unterminated})"
    return stage(
        with_running_aggregates(
            stage(lines.withColumns(continuation_cols)),
            ["file_name"],
            ["place"],
            aggregates,
        ).selectExpr(
            "file_name",
            "earlier + 1 AS line_no",
            f"IF({is_crlf}, left(line, length(line) - 1), line) AS line",
            rf"IF({is_crlf}, '\r\n', '\n') AS line_end",
            "separators + own AS separators",
            "n_lines",
            "place",
            "stops",
            "last_stop",
        )
    )


def _get_file_metadata(
    file_names: DataFrame, lines: DataFrame, quoted_headers: bool
) -> DataFrame:
    """Return each file's ``header``, ``kind``, ``n_fields`` and line offset in the delivery."""
    headers = lines.filter("line_no = 1").selectExpr(
        "file_name", "line AS header", "n_lines"
    )
    header = replace("header", lit('"')) if quoted_headers else col("header")
    header_matches = [
        when(header == ";".join(fields), struct(lit(kind), lit(len(fields))))
        for kind, fields in FIELDS_BY_KIND.items()
    ]
    file_metadata = file_names.join(headers, "file_name", "left").select(
        "*",
        lit(0).alias("delivery"),
        inline(array(coalesce(*header_matches))).alias("kind", "n_fields"),
    )
    aggregates = {"earlier_lines": sum_preceding(coalesce("n_lines", lit(1)))}
    return stage(
        with_running_aggregates(
            stage(file_metadata), ["delivery"], ["file_name"], aggregates
        )
    )


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Map each line of a multiline record to that record's ``first_line`` and ``last_line``."""
    # An opening and a closing line match if their span has exactly one record's separator count.
    join_keys = ["file_name", "last_stop", "balance"]
    expected_separators = expr("separators + n_fields - 1") - separator_count(
        col("line")
    )
    opening_lines = (
        lines.filter(ends_inside_quotes(col("line")))
        .withColumns(
            {
                "last_stop": expr("IF(stops, place, last_stop)"),
                "balance": expected_separators,
            }
        )
        .groupBy(*join_keys)
        .agg(
            expr("min(line_no) AS opener"),
            expr("min(line_no) FILTER (WHERE NOT stops) AS free_opener"),
        )
    )
    closing_lines = lines.filter(
        is_well_quoted(expr(_OPEN_QUOTE_LINE_EXPR))
    ).selectExpr(
        "file_name", "last_stop", "separators AS balance", "line_no AS last_line"
    )
    spans = _resolve_overlapping_spans(
        stage(skew_aware_join(closing_lines, opening_lines, join_keys, "inner"))
    )
    line_no_expr = "explode(sequence(first_line, last_line)) AS line_no"
    return spans.selectExpr("file_name", "first_line", "last_line", line_no_expr)


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Set each candidate span's ``first_line``, or null if an earlier record consumed that line.

    The last line of a record can also parse as the first line of another. In a chain of such spans
    every other one is valid, counting from the most recent span with an unshared opening line.
    """
    partition_by = ["file_name"]
    order_by = ["last_line"]
    aggregates = {
        "rank": count_preceding(),
        "previous_end": max_preceding(col("last_line")),
    }
    ranked_spans = with_running_aggregates(
        spans, partition_by, order_by, aggregates
    ).selectExpr("*", "opener <=> previous_end AS chained")
    unambiguous_rank = expr("IF(NOT chained OR free_opener IS NOT NULL, rank, NULL)")
    annotated_spans = with_running_aggregates(
        stage(ranked_spans),
        partition_by,
        order_by,
        {"last_certain": max_preceding(unambiguous_rank)},
    )
    is_opener_consumed = "chained AND (rank - last_certain) % 2 = 1"
    return annotated_spans.selectExpr(
        "*", f"IF({is_opener_consumed}, free_opener, opener) AS first_line"
    )
