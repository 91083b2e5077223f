from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from bidwright.llm.piece_model import NORMAL, UNKNOWN, PieceModel
from bidwright.llm.piece_search import NO_PIECE, PieceAutomaton, PieceEncoder
from bidwright.llm.queries import document_tokens
from bidwright.llm.tokenization import decode_pieces, encode_pieces, build_piece_decoder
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

FRAGMENTS = [
    " ",
    "   ",
    "the",
    "in",
    "g",
    "tion",
    "aa",
    "ß",
    "ла",
    "\n",
    "1",
    "--",
    "😀",
    "𓀀",
    "▁",
]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.serialized)


@pytest.fixture(scope="module")
def codec(model):
    return PieceEncoder(model), build_piece_decoder(model)


def ids_of(encoder, text):
    return next(encoder.encode([text])).tolist()


def enumerate_segmentations(text, pieces):
    if not text:
        yield []
    for i, piece in enumerate(pieces):
        if text.startswith(piece):
            yield from (
                [i, *rest]
                for rest in enumerate_segmentations(text[len(piece) :], pieces)
            )


@given(st.sets(st.text("ab", min_size=1, max_size=4)), st.text("abc"))
def test_output_links_list_all_pieces_ending_at_each_position(pieces, text):
    pieces, state = sorted(pieces), 0
    automaton = PieceAutomaton({piece: i for i, piece in enumerate(pieces)})
    for end, character in enumerate(text, 1):
        match = state = automaton.step(state, character)
        matched_ids = set()
        while match:
            matched_ids.add(automaton.piece[match])
            match = automaton.output_link[match]
        assert matched_ids - {NO_PIECE} == {
            i for i, p in enumerate(pieces) if text[:end].endswith(p)
        }


@settings(max_examples=500, deadline=None)
@given(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_encoding_and_decoding_match_sentencepiece(codec, library, text):
    ids = ids_of(codec[0], text)
    assert ids == library.encode(text)
    assert codec[1](ids) == library.decode(ids)


def test_batch_encoding_matches_sentencepiece_on_random_pieces(model, codec, library):
    rng = np.random.default_rng(1)
    pieces = list(model.ids_of(NORMAL))
    sampled_indices = [
        rng.integers(limit, size=8)
        for limit in (150, 3000, len(pieces))
        for _ in range(1500)
    ]
    texts = ["".join(pieces[i] for i in indices) for indices in sampled_indices]
    assert [ids.tolist() for ids in codec[0].encode(texts)] == library.encode(texts)


def test_unigram_model_selects_highest_scoring_segmentation(model):
    pieces = ["<unk>", "▁", "a", "b", "▁a", "ab", "ba", "aba", "bb", "b▁a"]
    rng = np.random.default_rng(1)
    scores = (-rng.uniform(1, 6, len(pieces))).tolist()
    piece_types = [UNKNOWN] + [NORMAL] * 9
    encoder = PieceEncoder(
        replace(model, pieces=pieces, scores=scores, kinds=piece_types, is_bpe=False)
    )
    for _ in range(200):
        text = "".join(rng.choice(list("aabb "), 9))
        segmentations = enumerate_segmentations("▁" + text.replace(" ", "▁"), pieces)
        best_score = max(
            sum(scores[i] for i in segmentation) for segmentation in segmentations
        )
        assert sum(scores[i] for i in ids_of(encoder, text)) == pytest.approx(
            best_score
        )
    assert ids_of(encoder, "bxyb") == [1, 3, 0, 3]


def test_rejects_unsupported_model_type(model):
    with pytest.raises(ValueError):
        PieceModel.parse(model.serialized + bytes([0x12, 2, 0x18, 3]))


def test_query_matches_sentencepiece_and_round_trips(spark, small_dir, library):
    results_by_id = index_by_key(document_tokens(spark, small_dir))
    for doc in read_parquet_rows(small_dir, "documents"):
        row = results_by_id[doc["doc_id"]]
        assert row["token_ids"] == library.encode(doc["text"])
        assert row["round_trip"] and row["n_tokens"] == len(row["token_ids"])


def test_round_trip_handles_edge_cases(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, "one", prose(1, 30_000), " " * 1001, "a▁b"]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "token_ids", "n_tokens"
    )
    round_trip_df = decode_pieces(
        encode_pieces(docs_df, model), model, output="decoded"
    )
    rows = round_trip_df.collect()
    assert [row.token_ids for row in rows] == [
        library.encode(text or "") for text in texts
    ]
    assert [row.decoded for row in rows] == [text or "" for text in texts[:-1]] + [
        "a b"
    ]
    assert [row.round_trip for row in rows] == [True] * (len(texts) - 1) + [False]
    assert "Exchange" not in get_executed_plan(round_trip_df)


def test_decoding_handles_invalid_and_special_token_ids(spark, model, library):
    hello_ids = library.encode("hello")
    id_sequences = [
        None,
        [],
        [-1],
        [len(model.pieces)],
        [5, None],
        [1, *hello_ids, 2],
        [0],
        [3 + 0xFF],
    ]
    tokens_df = small_table(
        spark, [(ids,) for ids in id_sequences], {"token_ids": "array<int>"}
    )
    decoded = [row.text for row in decode_pieces(tokens_df, model).collect()]
    assert decoded == [None, "", None, None, None, "hello", " ⁇ ", "\ufffd"]


def test_empty_table(spark, model):
    assert (
        decode_pieces(encode_pieces(documents(spark, []), model), model).collect() == []
    )
