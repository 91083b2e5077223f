"""Parse the vocabulary and settings from a SentencePiece model file."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"

# Piece types, model types and field numbers from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_DUMMY_PREFIX = 3


@dataclass(frozen=True)
class PieceModel:
    """Text, score and type of each piece, indexed by ID. ``serialized`` holds the raw model file."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    dummy_prefix: bool
    serialized: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, defaulting to the one in the ``TOKENIZER_DIR`` directory."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a unigram or BPE model, rejecting features that would be encoded incorrectly."""
        pieces = []
        settings = {_TRAINER: {}, _NORMALIZER: {}}
        for field_number, value in _fields(serialized):
            if field_number == _PIECE:
                pieces.append(dict(_fields(value)))
            elif field_number in settings:
                settings[field_number].update(_fields(value))
        model_type = settings[_TRAINER].get(_MODEL_TYPE, UNIGRAM)
        kinds = [piece.get(_KIND, NORMAL) for piece in pieces]
        if model_type not in (UNIGRAM, BPE) or settings[_TRAINER].get(_SPACE_AS_SUFFIX):
            raise ValueError(
                "only unigram and BPE models with spaces as prefixes are supported"
            )
        if {USER_DEFINED, UNUSED} & set(kinds):
            raise ValueError("user-defined and unused pieces are not supported")
        return cls(
            pieces=[piece[_TEXT].decode() for piece in pieces],
            scores=[
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
            ],
            kinds=kinds,
            is_bpe=model_type == BPE,
            dummy_prefix=bool(settings[_NORMALIZER].get(_DUMMY_PREFIX, True)),
            serialized=serialized,
        )

    def ids_of(self, kind: int) -> dict[str, int]:
        """Return a piece-to-ID mapping for the given piece type."""
        return {
            self.pieces[i]: i
            for i, piece_kind in enumerate(self.kinds)
            if piece_kind == kind
        }

    def surface(self, piece_id: int) -> bytes:
        """Return the UTF-8 bytes that a piece decodes to."""
        piece = self.pieces[piece_id]
        kind = self.kinds[piece_id]
        if kind == BYTE:
            return bytes.fromhex(piece[3:5])
        return (
            {CONTROL: "", UNKNOWN: " ⁇ "}.get(kind, piece.replace(SPACE, " ")).encode()
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            size = {1: 8, 5: 4}.get(wire_type)
            if size is None:
                size, position = _read_varint(message, position)
            value = message[position : position + size]
            position = position + size
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] >= 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1
