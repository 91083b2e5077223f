"""Predefined queries that run the corpus operators on the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count_if,
    crc32,
    length,
    sha2,
    size,
    sort_array,
    when,
)

from bidwright.llm import personal_data, secret_scan
from bidwright.llm.decontamination import find_contamination
from bidwright.llm.frames import text_or_empty
from bidwright.llm.html_extraction import extract_main_text
from bidwright.llm.license_templates import COMMON_NAMES
from bidwright.llm.licenses import find_licenses
from bidwright.llm.near_duplicates import near_duplicate_groups
from bidwright.llm.piece_model import PieceModel
from bidwright.llm.quality import score_quality
from bidwright.llm.spans import Detector, filter_by_kind, format_spans
from bidwright.llm.tables import read_corpus, read_texts
from bidwright.llm.tokenization import encode_pieces
from bidwright.llm.toxicity import learn_lexicon, score_toxicity
from bidwright.llm.words import count_words
from bidwright.operators.skew import skew_aware_join

TOXICITY_THRESHOLD = 0.3


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main quality signals, quality probability and keep flag for each document."""
    return score_quality(read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fixed 25% of the labels for evaluation."""
    docs = read_texts(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    scored_df = score_toxicity(
        docs, lexicon=learn_lexicon(docs, labels.filter(~is_held_out))
    )
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("clauses").alias("n_clauses"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they decode to the original text."""
    encoded_df = encode_pieces(read_texts(spark, data_dir), PieceModel.load())
    return encoded_df.select("doc_id", "n_tokens", "round_trip", "token_ids")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the personal data (PII) spans detected in each document."""
    spans_df = personal_data.find_personal_data(read_texts(spark, data_dir))
    return _summarize_spans(spans_df, personal_data.KNOWN_FORMATS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential spans detected in each document."""
    spans_df = secret_scan.find_secrets(read_texts(spark, data_dir))
    return _summarize_spans(spans_df, secret_scan.KNOWN_FORMATS)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicate_groups(read_texts(spark, data_dir)).drop("n_rows")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and top score. Base columns cover only ``COMMON_NAMES``."""
    docs = read_texts(spark, data_dir)
    is_common = col("template") < len(COMMON_NAMES)
    licenses_by_doc = find_licenses(docs).groupBy("doc_id")
    licenses_by_doc = licenses_by_doc.agg(
        count_if(is_common).alias("n_base"),
        F.min(when(is_common, col("start"))).cast("bigint").alias("first_word"),
        F.max(when(is_common, col("start"))).cast("bigint").alias("last_word"),
        _concat_distinct(when(is_common, col("label"))).alias("base_labels"),
        _concat_distinct(col("label")).alias("labels"),
        F.max("score").alias("score"),
    )
    word_counts_df = docs.select(
        "doc_id", count_words(text_or_empty("text")).alias("n_words")
    )
    no_match_defaults = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return skew_aware_join(word_counts_df, licenses_by_doc, ["doc_id"]).fillna(
        no_match_defaults
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a SHA-256 digest of the matched item IDs."""
    docs = read_texts(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(read_texts(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars, "n_shared_lines")


def _concat_distinct(label: Column) -> Column:
    return array_join(sort_array(collect_set(label)), ",")


def _summarize_spans(spans_df: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return span counts per known format, a digest of those spans, and all spans as a string."""
    spans = col("spans")
    kinds = [detector.kind for detector in detectors]
    return spans_df.select(
        "doc_id",
        *(
            size(filter_by_kind(spans, kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_by_kind(spans, *kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents),
words AS (SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words QUALIFY i <= greatest(n - 4, 1)),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY 1),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
    GROUP BY 1, 2),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 75 * (x.n + y.n - common.n)),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY 1, 2
"""

_SEARCH_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION_SQL = f"""
WITH
split AS (SELECT doc_id, {_SEARCH_WORDS_SQL} AS w FROM documents),
words AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM split),
ahead AS (
    SELECT *, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
    FROM words),
items AS (SELECT item_id::VARCHAR AS item, {_SEARCH_WORDS_SQL} AS w FROM benchmark),
windows AS (
    SELECT item, w[i : i + 12] AS w
    FROM items, unnest(generate_series(1, greatest(len(w) - 12, 1))) AS starts(i)),
hits AS (
    SELECT doc_id, item, unnest(range(i, i + len(w))) AS hit
    FROM ahead JOIN windows
    ON word = w[1] AND starts_with(passage, array_to_string(w, ' ') || ' ')),
found AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM split LEFT JOIN hits USING (doc_id) GROUP BY 1)
SELECT doc_id, len(w) AS n_words, n_hit, n_items, sha256(coalesce(items, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= len(w) AS contaminated
FROM split JOIN found USING (doc_id)
"""
