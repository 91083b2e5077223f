"""Encode text as SentencePiece token IDs and decode IDs back to text.

The model file is read on the driver and broadcast, so executors do not need a local copy. Encoding
and decoding are row-wise and require no shuffle: duplicate rows get identical results, and only
the input column affects the output.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, forall, when

from bidwright.llm.frames import (
    batch_udf,
    task_udf,
    text_or_empty,
    values_of,
    with_fields,
)
from bidwright.llm.piece_model import CONTROL, SPACE, PieceModel
from bidwright.llm.piece_search import PieceEncoder
from bidwright.sources.schemas import Schema, to_ddl

ENCODED_SCHEMA: Schema = {
    "token_ids": "array<int>",
    "n_tokens": "bigint",
    "round_trip": "boolean",
}

# Bytes of text encoded at once. Larger batches re-encode fewer words; smaller ones use less memory.
BYTES_PER_BATCH = 7 << 20


def encode_pieces(
    docs: DataFrame, model: PieceModel, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the IDs decode to the input).

    The IDs match SentencePiece's output, without BOS and EOS tokens. Null or empty text yields no
    tokens. A round trip fails only when the model itself is lossy: through normalization, an
    out-of-vocabulary character, or treating a literal U+2581 as a space.

    Text is never truncated, empty input returns no rows, and existing columns with the same name
    as an output column are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model.serialized)

    def build_batch_encoder() -> Callable[[pa.Array], Iterator[tuple]]:
        local_model = PieceModel.parse(broadcast_model.value)
        encoder = PieceEncoder(local_model)
        decode = build_piece_decoder(local_model)

        def encode(batch: pa.Array) -> Iterator[tuple]:
            chunk_ids = np.cumsum(pc.binary_length(batch)) // BYTES_PER_BATCH
            for start, end in pairwise(
                [*np.unique(chunk_ids, return_index=True)[1], len(batch)]
            ):
                texts = batch[start:end]
                for ids, text in zip(
                    encoder.encode(values_of(texts)), values_of(texts)
                ):
                    yield ids, len(ids), decode(ids) == text

        return encode

    return with_fields(
        docs,
        batch_udf(build_batch_encoder, to_ddl(ENCODED_SCHEMA))(text_or_empty(text_col)),
    )


def decode_pieces(
    df: DataFrame, model: PieceModel, ids_col: str = "token_ids", output: str = "text"
) -> DataFrame:
    """Decode ``ids_col`` into ``output``; a null array or an out-of-range ID yields null."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(model.serialized)
    decode_udf = task_udf(
        lambda: build_piece_decoder(PieceModel.parse(broadcast_model.value)), "string"
    )
    is_valid = forall(
        ids_col, lambda piece_id: piece_id.between(0, len(model.pieces) - 1)
    )
    safe_ids = when(is_valid, col(ids_col)).otherwise(array())
    return df.withColumn(output, when(is_valid, decode_udf(safe_ids)))


def build_piece_decoder(model: PieceModel) -> Callable[[np.ndarray | list[int]], str]:
    """Build a function that decodes IDs to text. Invalid UTF-8 byte pieces become U+FFFD."""
    surface_forms = pa.array(
        [model.surface(i) for i in range(len(model.pieces))], pa.large_binary()
    )

    def decode(ids: np.ndarray | list[int]) -> str:
        first_content_id = next((i for i in ids if model.kinds[i] != CONTROL), None)
        if first_content_id is None:
            return ""
        piece_bytes = surface_forms.take(ids)
        start = int(
            model.dummy_prefix and model.pieces[first_content_id].startswith(SPACE)
        )
        return str(
            piece_bytes.buffers()[2][start : piece_bytes.total_values_length],
            "utf-8",
            "replace",
        )

    return decode
