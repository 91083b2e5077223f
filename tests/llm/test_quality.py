import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from bidwright.llm.label_model import MAX_RULES, fit_label_model
from bidwright.llm.quality import score_quality, filter_by_quality, measure
from bidwright.llm.queries import document_quality
from bidwright.sources.tables import small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_key,
    documents,
    get_executed_plan,
    prose,
    read_parquet_rows,
    with_conflicting_columns,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    starts_by_ngram = {}
    for i in range(len(words) - 7):
        starts_by_ngram.setdefault(" ".join(words[i : i + 8]), []).append(i)
    repeated_positions = {
        i + k
        for starts in starts_by_ngram.values()
        if len(starts) > 1
        for i in starts
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
    )


@given(
    st.lists(
        st.sampled_from(
            ["a ", "a ", "a ", "é", "\n", "#", "\r", "\u00a0", "\x1c", "😀 "]
        )
    )
)
def test_signals_match_reference_counts(fragments):
    text = "".join(fragments)
    assert measure(text.encode())[:5] == reference_counts(text)


def test_em_recovers_true_accuracies_and_outperforms_majority_and_unanimous_voting(
    spark,
):
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.62, 0.6, 0.58])
    true_labels = np.where(rng.random(20_000) < 0.7, 1, -1)
    votes = (
        np.where(rng.random((len(true_labels), 5)) < accuracies, 1, -1)
        * true_labels[:, None]
    )
    votes *= rng.random(votes.shape) < 0.8
    rule_names = list("abcde")
    labeled_votes = np.column_stack([votes, true_labels]).tolist()
    labeled_votes = small_table(
        spark, labeled_votes, dict.fromkeys([*rule_names, "truth"], "int")
    )
    vote_columns = {name: col(name) for name in rule_names}

    model = fit_label_model(labeled_votes, vote_columns)
    assert list(model.accuracies.values()) == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    n_correct = labeled_votes.filter(
        (model.posterior(vote_columns) > 0.5) == (col("truth") > 0)
    ).count()
    assert n_correct > ((votes.sum(axis=1) >= 0) == (true_labels > 0)).sum()
    assert n_correct > ((votes.min(axis=1) >= 0) == (true_labels > 0)).sum()


def test_label_model_rejects_too_many_rules(spark):
    with pytest.raises(ValueError):
        fit_label_model(spark.range(1), {str(i): lit(1) for i in range(MAX_RULES + 1)})


def test_rejects_low_quality_documents_but_tolerates_one_failed_rule(spark):
    high_quality_texts = [prose(seed, 120) for seed in range(40)]
    low_quality_texts = [text.replace(" ", " | ") for text in high_quality_texts[:4]]
    low_quality_texts += [
        text.upper().replace(" ", "!! ") for text in high_quality_texts[:4]
    ]
    duplicate_lines_text = "\n".join(
        f"{line}\nRefrain." for line in prose(99, 240).split("\n")
    )
    results_by_id = index_by_key(
        score_quality(
            documents(
                spark, [duplicate_lines_text, *high_quality_texts, *low_quality_texts]
            )
        )
    )
    assert results_by_id[0]["n_dup_lines"] > 0.3 * results_by_id[0]["n_lines"]
    assert [results_by_id[i]["kept"] for i in range(49)] == [True] * 41 + [False] * 8


def test_query_matches_reference_counts_and_unseen_labels(spark, medium_dir):
    results_by_id = index_by_key(document_quality(spark, medium_dir))
    for doc in read_parquet_rows(medium_dir, "documents"):
        row, counts = results_by_id[doc["doc_id"]], reference_counts(doc["text"])
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row["base_failed"] == (
            counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        )
        assert not (row["base_failed"] and row["kept"])
    labels = [
        row
        for row in read_parquet_rows(medium_dir, "labels")
        if results_by_id[row["doc_id"]]["n_words"] >= 20
    ]
    assert (
        np.mean(
            [results_by_id[row["doc_id"]]["kept"] == row["quality"] for row in labels]
        )
        > 0.98
    )


def test_scoring_and_filtering_handle_edge_cases(spark):
    long_text = prose(1, 60_000)
    docs_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, long_text, long_text, long_text],
        [*range(len(EDGE_CASE_TEXTS)), 9, 9, None],
    )
    docs_df = with_conflicting_columns(docs_df, "kept", "n_words", "count", "vote_0")
    scored_rows = score_quality(docs_df).collect()
    assert sorted((row.base_failed, row.kept) for row in scored_rows) == (
        [(False, True)] * 3 + [(True, False)] * len(EDGE_CASE_TEXTS)
    )
    filtered_df = filter_by_quality(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and "Exchange" not in get_executed_plan(filtered_df)
    )
    assert filtered_df.select("doc_id", "kept").collect() == [
        (9, "clash"),
        (9, "clash"),
        (None, "clash"),
    ]


def test_empty_table(spark):
    docs_df = documents(spark, [])
    assert (
        score_quality(docs_df).collect() == filter_by_quality(docs_df).collect() == []
    )
