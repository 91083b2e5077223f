"""The abusive sentences here are synthetic test data."""

import math
import random
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from bidwright.llm import toxic_grammar as grammar
from bidwright.llm.queries import document_toxicity
from bidwright.llm.tables import CORPUS_TABLES, read_corpus
from bidwright.llm.toxicity import (
    SEED_LEXICON,
    build_clause_scorer,
    learn_lexicon,
    score_toxicity,
)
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
from tests.support import roc_auc

WEIGHTS = grammar.GrammarWeights()
COMPOSED_GRAMMAR = grammar.build_grammar(WEIGHTS)
SCORER = build_clause_scorer(SEED_LEXICON, WEIGHTS)
GRAMMAR_COMPONENTS = [
    grammar.build_insult_transducer(),
    grammar.build_threat_transducer(WEIGHTS),
    grammar.build_target_transducer(WEIGHTS),
    grammar.build_negation_transducer(WEIGHTS),
    grammar.build_reported_speech_transducer(WEIGHTS),
]


def enumerate_transducer_paths(transducer, symbols):
    paths = [((), 0, 1.0)]
    for symbol in symbols:
        paths = [
            ((*outputs, arc.output), arc.target, weight * arc.weight)
            for outputs, state, weight in paths
            for arc in transducer.arcs[state][symbol]
        ]
    return [
        (outputs, weight * transducer.finals[state]) for outputs, state, weight in paths
    ]


def create_labels_df(spark, pairs):
    return small_table(
        spark,
        [(doc_id, None, toxic) for doc_id, toxic in pairs],
        CORPUS_TABLES["labels"],
    )


@given(
    st.lists(
        st.sampled_from([s for s in grammar.ALPHABET if s != grammar.ATTACK]),
        max_size=9,
    )
)
def test_composed_grammar_weight_matches_sequential_transducers(symbols):
    paths = [(symbols, 1.0)]
    for transducer in GRAMMAR_COMPONENTS:
        paths = [
            (outputs, path_weight * w)
            for inputs, path_weight in paths
            for outputs, w in enumerate_transducer_paths(transducer, inputs)
        ]
    expected = sum(weight for _, weight in paths)
    assert COMPOSED_GRAMMAR.weigh((symbol, 1.0) for symbol in symbols) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    "text, toxic",
    [
        ("You are an idiot.", True),
        ("YOU'RE SO STUPID", True),
        ("I will kill you.", True),
        ("Du bist ein Trottel!", True),
        ("That is not true. You are an idiot.", True),
        ("You are never not an idiot.", True),
        ("You are not an idiot.", False),
        ("You aren’t stupid.", False),
        ("I will never hurt you.", False),
        ("She called him an idiot.", False),
        ('The sign read "Go away. You idiot" in red.', False),
        ("Take out the trash.", False),
        ("Kill the process.", False),
        ("The idiotype binds the antigen.", False),
    ],
)
def test_toxicity_depends_on_clause_context(text, toxic):
    assert (SCORER(text)[0] >= 0.3) == toxic


def test_scorer_returns_clause_spans_and_combined_score():
    text = "Fine 😀 day. You idiot! Fine again; you moron"
    score, clauses = SCORER(text)
    assert [text[start:end] for start, end, _ in clauses] == [
        " You idiot",
        " you moron",
    ]
    assert score == pytest.approx(1 - math.exp(-4))


def test_lexicon_learning_finds_inflected_insults_and_is_robust_to_duplicates(spark):
    rng = random.Random(1)
    toxic_texts = [
        f"{prose(i, 30)} zorblat{rng.choice('aeiou')} grunk" for i in range(30)
    ]
    duplicate_texts = ["zorblata zorblati grunk on a harmless quizzical afternoon"] * 20
    texts = toxic_texts + duplicate_texts + [prose(100 + i, 30) for i in range(200)]
    labels = [(i, int(i < 50)) for i in range(250)] + [(None, 1), (60, None), (0, 1)]
    docs_df = with_conflicting_columns(documents(spark, texts), "toxic", "word", "key")
    lexicon = learn_lexicon(docs_df, create_labels_df(spark, labels))
    scorer = build_clause_scorer(lexicon, WEIGHTS)
    assert scorer("what a zorblatesque thing")[0] > 0.3 and scorer("grunk")[0] > 0.3
    assert scorer("a harmless quizzical afternoon")[0] == 0
    assert max(scorer(prose(1000 + i, 30))[0] for i in range(100)) < 0.3


def test_held_out_accuracy(spark, medium_dir):
    results_by_id = index_by_key(document_toxicity(spark, medium_dir))
    for doc_id, row in results_by_id.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    label_rows = [
        row
        for row in read_parquet_rows(medium_dir, "labels")
        if results_by_id[row["doc_id"]]["held_out"]
    ]
    scored_rows = [results_by_id[row["doc_id"]] for row in label_rows]
    true_labels = [row["toxic"] for row in label_rows]
    assert roc_auc(true_labels, [row["score"] for row in scored_rows]) > 0.75
    assert sum(
        row["predicted"] == label for row, label in zip(scored_rows, true_labels)
    ) > 0.92 * len(scored_rows)


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    read_corpus(spark, small_dir).write.parquet(f"{tmp_path}/documents.parquet")
    flip_label_expr = "IF(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    labels_df = read_corpus(spark, small_dir, "labels").selectExpr(
        "doc_id", "quality", flip_label_expr
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert index_by_key(document_toxicity(spark, tmp_path)) == index_by_key(
        document_toxicity(spark, small_dir)
    )


def test_scoring_handles_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, *[prose(1, 60_000) + " you idiot"] * 2, '"' * 5001]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "score", "clauses"
    )
    scored_df = score_toxicity(docs_df)
    assert [row.score > 0.3 for row in scored_df.collect()] == [False] * 7 + [
        True,
        True,
        False,
    ]
    assert "Exchange" not in get_executed_plan(scored_df)
    assert {row.score for row in score_toxicity(docs_df, lexicon={}).collect()} == {0.0}


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 1), (1, 1)]])
def test_empty_or_single_class_labels_return_seed_lexicon(spark, labels):
    docs_df = documents(spark, [prose(1, 50), None])
    assert learn_lexicon(docs_df, create_labels_df(spark, labels)) == SEED_LEXICON


def test_empty_table(spark):
    docs_df = documents(spark, [])
    lexicon = learn_lexicon(docs_df, create_labels_df(spark, [(1, 1)]))
    assert score_toxicity(docs_df, lexicon=lexicon).collect() == []
