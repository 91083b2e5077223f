"""Lemmatization, term counts and TF-IDF weights for purchase text.

Tokens are exploded and joined to the dictionary. Cleaned purchases are already partitioned by
purchase, so regrouping the tokens needs no shuffle as long as the dictionary is small enough for
Spark to broadcast.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    broadcast,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    posexplode_outer,
)

from bidwright.functions.tokens import terms, words
from bidwright.operators.skew import skew_aware_join
from bidwright.plans.cleaning import TEXT_COLUMNS, get_latest_records
from bidwright.sources.scratch import stage

# Part-of-speech tags that describe what is being bought: adjectives, nouns and proper nouns.
CONTENT_POS_TAGS = ("ADJ", "NOUN", "PROPN")

# Broadcast the dictionary terms up to this in-memory size, regardless of the session threshold.
DICTIONARY_BROADCAST_BYTES = 32 << 20
BYTES_PER_ENTRY = 64


def tokenize_purchase_text() -> Column:
    """Tokenize a cleaned purchase's name, class names and description, in that order."""
    return words(concat_ws(" ", *TEXT_COLUMNS))


def lemmatize_purchases(
    purchases: DataFrame, word_forms: DataFrame, *extra_columns: str
) -> DataFrame:
    """Lemmatize each purchase's content words, preserving order and duplicates."""
    tokens = purchases.select(
        "purchase",
        *extra_columns,
        posexplode_outer(tokenize_purchase_text()).alias("place", "surface"),
    )
    lemmatized = tokens.join(
        _filter_content_words(word_forms).select("surface", "lemma"), "surface", "left"
    )
    return collect_ordered_lemmas(lemmatized, "purchase", *extra_columns)


def collect_ordered_lemmas(tokens: DataFrame, *group_columns: str) -> DataFrame:
    """Collect each document's non-null ``lemma`` values, ordered by ``place``."""
    lemma_expr = "IF(lemma IS NULL, NULL, struct(place, lemma))"
    lemmas = tokens.groupBy(*group_columns).agg(
        expr(f"sort_array(collect_list({lemma_expr})).lemma AS lemmas")
    )
    return lemmas.selectExpr("*", "array_join(lemmas, ' ') AS lemma_text")


def find_unknown_words(purchases: DataFrame, word_forms: DataFrame) -> DataFrame:
    """Count ``occurrences`` and ``purchases`` for each word missing from the dictionary."""
    tokens = purchases.select(
        "purchase", explode(tokenize_purchase_text()).alias("word")
    )
    return (
        tokens.join(word_forms.selectExpr("surface AS word"), "word", "left_anti")
        .groupBy("purchase", "word")
        .count()
        .groupBy("word")
        .agg(expr("sum(count) AS occurrences"), expr("count(*) AS purchases"))
    )


def term_counts(documents: DataFrame, word_forms: DataFrame) -> DataFrame:
    """Count each term's occurrences in each purchase's lemmas, as ``term_count``.

    ``documents`` are cleaned purchases with a ``bids`` column, used as a sample weight in fitting
    instead of duplicating the document. Every purchase also gets exactly one row with a null
    term, so that documents without terms are still counted and still get a vector.
    """
    entries = _get_dictionary_terms(word_forms)
    surface_forms = explode(
        array_append(tokenize_purchase_text(), lit(None).cast("string"))
    )
    return (
        documents.select("purchase", "bids", surface_forms.alias("surface"))
        .join(
            broadcast(entries) if _is_broadcastable(entries) else entries,
            "surface",
            "left",
        )
        .groupBy("purchase", "bids", "term")
        .agg(expr("count(*) AS term_count"))
    )


def build_term_lists(counts: DataFrame) -> DataFrame:
    """Aggregate term counts into one row per purchase with ``terms`` and ``term_counts`` arrays."""
    entries = expr(
        "collect_list(IF(term IS NULL, NULL, struct(term, term_count))) AS entries"
    )
    grouped = counts.groupBy("purchase", "bids").agg(entries)
    return grouped.selectExpr(
        "purchase", "bids", "entries.term AS terms", "entries.term_count AS term_counts"
    )


def build_latest_term_lists(
    versions: DataFrame, weights: DataFrame, word_forms: DataFrame
) -> DataFrame:
    """Build term lists for the latest version of each purchase that has ``bids`` in ``weights``.

    If the dictionary is small enough to broadcast, the text is encoded map-side, so only term IDs
    are sorted and shuffled.
    """
    entries = _get_dictionary_terms(word_forms)
    if not _is_broadcastable(entries):
        documents = get_latest_records(versions, ["purchase"], TEXT_COLUMNS).join(
            weights, "purchase"
        )
        return build_term_lists(term_counts(documents, word_forms))
    dictionary = _encode_dictionary(entries.toArrow())
    broadcast_dictionary = versions.sparkSession.sparkContext.broadcast(dictionary)
    n_terms = len(dictionary[0])
    id_dtype = np.min_scalar_type(n_terms).newbyteorder("<")

    def pack_term_ids(token_lists: pa.Array) -> pa.Array:
        _, surface_forms, term_ids = broadcast_dictionary.value
        matched_ids = term_ids.take(pc.index_in(token_lists.flatten(), surface_forms))
        row_indices = (
            pc.list_parent_indices(token_lists)
            .take(pc.list_parent_indices(matched_ids))
            .to_numpy()
        )
        packed = matched_ids.flatten().to_numpy().astype(id_dtype).tobytes()
        offsets = (
            np.searchsorted(row_indices, np.arange(len(token_lists) + 1))
            * id_dtype.itemsize
        )
        return pa.array(
            [packed[start:end] for start, end in pairwise(offsets)], pa.binary()
        )

    def count_terms(packed: pa.Array) -> pa.Array:
        term_ids = np.frombuffer(b"".join(packed.to_pylist()), id_dtype)
        row_base_keys = np.arange(len(packed) + 1) * n_terms
        base_keys = row_base_keys[:-1].repeat(
            pc.binary_length(packed).to_numpy() // id_dtype.itemsize
        )
        keys, counts = np.unique(base_keys + term_ids, return_counts=True)
        offsets = keys.searchsorted(row_base_keys)
        columns = [broadcast_dictionary.value[0].take(keys % n_terms), counts]
        list_arrays = [pa.ListArray.from_arrays(offsets, column) for column in columns]
        return pa.StructArray.from_arrays(list_arrays, ["terms", "term_counts"])

    encoded = versions.withColumn(
        "packed", arrow_udf(pack_term_ids, "binary")(tokenize_purchase_text())
    )
    documents = get_latest_records(encoded, ["purchase"], ["packed"]).join(
        weights, "purchase"
    )
    counts_struct = arrow_udf(
        count_terms, "terms array<string>, term_counts array<bigint>"
    )("packed")
    return documents.withColumn("counted", counts_struct).select(
        "purchase", "bids", "counted.*"
    )


def explode_term_lists(term_lists: DataFrame) -> DataFrame:
    """Explode term lists into one row per term, plus one null-term row per purchase."""
    entries_expr = "arrays_zip(array_append(terms, string(NULL)), term_counts)"
    return term_lists.selectExpr(
        "purchase", "bids", f"inline({entries_expr}) AS (term, term_count)"
    )


def fit_vocabulary(counts: DataFrame) -> DataFrame:
    """Compute each term's ``doc_freq`` and smoothed ``idf``, treating each bid as one document."""
    train_counts = counts.filter("bids > 0")
    doc_freqs = stage(train_counts.groupBy("term").agg(expr("sum(bids) AS doc_freq")))
    total_row = doc_freqs.filter("term IS NULL").first()
    n_documents = total_row.doc_freq if total_row else 0
    return doc_freqs.filter("term IS NOT NULL").selectExpr(
        "*", f"1 + ln({1 + n_documents} / (1 + doc_freq)) AS idf"
    )


def build_tfidf_matrix(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build one sparse row per purchase: in-vocabulary ``terms``, ``term_counts`` and ``weights``.

    Weights are term count times IDF, L2-normalized per row.
    """
    raw_weights = skew_aware_join(
        counts, vocabulary.select("term", "idf"), ["term"]
    ).selectExpr("*", "term_count * idf AS product")
    entry_expr = "IF(idf IS NULL, NULL, struct(term, term_count, product))"
    grouped = raw_weights.groupBy("purchase", "bids").agg(
        expr(f"collect_list({entry_expr}) AS entries"),
        expr("sqrt(sum(product * product)) AS norm"),
    )
    return grouped.selectExpr(
        "purchase",
        "bids",
        "entries.term AS terms",
        "entries.term_count AS term_counts",
        "transform(entries.product, product -> product / norm) AS weights",
    )


def build_tfidf_matrix_broadcast(
    term_lists: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Build the TF-IDF matrix from staged term lists and a vocabulary small enough to broadcast.

    The vocabulary must contain every term in ``term_lists``. Weights are computed in the task that
    consumes them, so they are neither shuffled nor materialized.
    """
    idf_table = vocabulary.select("term", "idf").toArrow()
    sc = term_lists.sparkSession.sparkContext
    broadcast_vocabulary = sc.broadcast(
        (idf_table["term"].combine_chunks(), idf_table["idf"].to_numpy())
    )

    def compute_weights(terms: pa.Array, counts: pa.Array) -> pa.Array:
        vocabulary_terms, idf = broadcast_vocabulary.value
        row_indices = pc.list_parent_indices(terms).to_numpy()
        term_ids = pc.index_in(terms.flatten(), vocabulary_terms).to_numpy()
        raw_weights = counts.flatten().to_numpy() * idf[term_ids]
        norms = np.sqrt(np.bincount(row_indices, raw_weights * raw_weights, len(terms)))
        offsets = np.searchsorted(row_indices, np.arange(len(terms) + 1))
        return pa.ListArray.from_arrays(offsets, raw_weights / norms[row_indices])

    weights_udf = arrow_udf(compute_weights, "array<double>")
    return term_lists.withColumn("weights", weights_udf("terms", "term_counts"))


def explode_tfidf_matrix(matrix: DataFrame) -> DataFrame:
    """Explode a TF-IDF matrix into one row per purchase and term."""
    return matrix.selectExpr(
        "purchase",
        "inline(arrays_zip(terms, term_counts, weights)) AS (term, term_count, weight)",
    )


def _filter_content_words(word_forms: DataFrame) -> DataFrame:
    return word_forms.filter(col("pos").isin(*CONTENT_POS_TAGS))


def _get_dictionary_terms(word_forms: DataFrame) -> DataFrame:
    return _filter_content_words(word_forms).select(
        "surface", explode(terms("lemma")).alias("term")
    )


def _encode_dictionary(entries: pa.Table) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Return the distinct terms, the distinct surface forms and each surface form's term IDs."""
    distinct_terms = entries["term"].unique().sort()
    encoded = entries.append_column(
        "number", pc.index_in(entries["term"], distinct_terms)
    )
    by_surface = encoded.group_by("surface").aggregate([("number", "list")])
    return (
        distinct_terms,
        by_surface["surface"].combine_chunks(),
        by_surface["number_list"].combine_chunks(),
    )


def _is_broadcastable(entries: DataFrame) -> bool:
    size_expr = (
        f"nvl(sum({BYTES_PER_ENTRY} + octet_length(concat_ws('', surface, term))), 0)"
    )
    return entries.selectExpr(size_expr).first()[0] <= DICTIONARY_BROADCAST_BYTES
