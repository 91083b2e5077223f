import random
import re

import pytest

from bidwright.llm.license_templates import COMMON_NAMES, NOTICES, Template
from bidwright.llm.licenses import find_licenses
from bidwright.llm.queries import document_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    index_by_key,
    documents,
    prose,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples


def tokenize_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def places(text):
    words = tokenize_words(text)
    names = [(name.label, name.words) for name in COMMON_NAMES]
    starts = range(len(words))
    return [
        (i, label)
        for i in starts
        for label, phrase in names
        if words[i : i + len(phrase)] == phrase
    ]


def test_license_names_match_naive_search_on_random_texts(spark):
    fragments = [
        "CC ",
        "by-",
        "GNU general ",
        "public\n",
        "License_",
        "mit ",
        "apache.",
        "é",
        "MİT ",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    matches_df = find_licenses(documents(spark, texts), templates=COMMON_NAMES)
    expected = [(i, *match) for i, text in enumerate(texts) for match in places(text)]
    assert to_sorted_tuples(matches_df.select("doc_id", "start", "label")) == expected
    assert_no_python_udfs(matches_df)


def test_query_matches_naive_search(spark, medium_dir):
    report = index_by_key(document_licenses(spark, medium_dir))
    for doc in read_parquet_rows(medium_dir, "documents"):
        row, matches = report[doc["doc_id"]], places(doc["text"])
        starts = [start for start, _ in matches]
        labels = {label for _, label in matches}
        assert (row["n_words"], row["n_base"]) == (
            len(tokenize_words(doc["text"])),
            len(matches),
        )
        assert row["first_word"] == min(starts, default=None)
        assert row["last_word"] == max(starts, default=None)
        assert row["base_labels"] == ",".join(sorted(labels))
        assert labels <= set(row["labels"].split(",")) and row["score"] == bool(
            row["labels"]
        )
    assert any(row["labels"] == "cc-by,cc-by-nc" for row in report.values())


def test_returns_best_matching_template_and_span_for_each_notice(spark):
    texts = [
        f"{prose(i, 30)} {notice.text} {prose(i, 9)}"
        for i, notice in enumerate(NOTICES)
    ]
    matches_df = find_licenses(documents(spark, texts), templates=NOTICES)
    expected = [
        (i, i, n.label, 30, 30 + len(n.words), 1.0) for i, n in enumerate(NOTICES)
    ]
    assert to_sorted_tuples(matches_df) == expected


def test_tolerates_edits_but_rejects_scattered_or_partial_notices(spark):
    words = NOTICES[0].words
    edited = (
        words[:12]
        + ["or", "any", "firm"]
        + words[12:24]
        + words[26:38]
        + ["x"]
        + words[39:]
    )
    scattered = [
        w for i in range(0, len(words), 6) for w in words[i : i + 6] + ["filler"] * 6
    ]
    texts = [edited, words[:20], scattered, words[::-1], words + words]
    matches_df = find_licenses(
        documents(spark, [" ".join(text) for text in texts]), templates=NOTICES
    )
    n = len(words)
    assert to_sorted_tuples(matches_df.select("doc_id", "start", "end", "score")) == [
        (0, 0, n + 1, (n - 3) / (n + 1)),
        (4, 0, n, 1.0),
        (4, n, 2 * n, 1.0),
    ]


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 60_000) + " MIT license"
    texts = [*EDGE_CASE_TEXTS, long_text, long_text, "cc by " * 3000]
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), 9, 9, None]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_ids), "words", "doc", "label", "hash", "score"
    )
    assert to_sorted_tuples(find_licenses(docs).select("doc_id", "start")) == [
        *((None, start) for start in range(0, 6000, 2)),
        (9, 60_000),
    ]


def test_handles_empty_inputs_and_rejects_invalid_templates(spark):
    assert find_licenses(documents(spark, [])).collect() == []
    assert find_licenses(documents(spark, ["cc by"]), templates=[]).collect() == []
    with pytest.raises(ValueError):
        find_licenses(
            documents(spark, []), templates=[Template("short", "word", exact=True)]
        )
