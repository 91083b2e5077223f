"""Single-pass SentencePiece tokenization using Viterbi search over an Aho-Corasick automaton.

After each character, the automaton's output links list all pieces ending at that position, and each
is a candidate for the position's best score. In a unigram model, a piece contributes its own score.

BPE scores are merge priorities, so summing them is not meaningful. However, a piece sequence is a
valid BPE encoding if and only if every adjacent pair stays separate when encoded in isolation. A
piece therefore scores zero after a compatible piece and negative infinity after any other. The only
remaining path is the one standard BPE merging produces.
"""

import math
from array import array
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import compress, count, pairwise
from operator import ne
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from bidwright.llm.frames import values_of
from bidwright.llm.piece_model import BYTE, NORMAL, SPACE, UNKNOWN, PieceModel

NO_PIECE = -1
NEG_INFINITY = -math.inf
UNKNOWN_PENALTY = 10.0

# Limits memory usage per task without affecting results.
MAX_CACHED_PAIRS = 300_000


class MergeStep(NamedTuple):
    """The priority of a piece's next merge, and its first and last symbols before that merge."""

    priority: float
    first: str
    last: str


class PieceAutomaton:
    """An Aho-Corasick trie of pieces with failure links and output links to the next shorter match."""

    def __init__(self, ids: dict[str, int]):
        self.moves: list[dict[str, int]] = [{}]
        self.piece, self.depth = [NO_PIECE], [0]
        for text, piece_id in ids.items():
            self.piece[self._insert(text)] = piece_id
        self.failure = [0] * len(self.moves)
        self.output_link = [0] * len(self.moves)
        queue = deque(self.moves[0].values())
        while queue:
            state = queue.popleft()
            for character, child in self.moves[state].items():
                suffix = self.failure[child] = self.step(self.failure[state], character)
                is_piece = self.piece[suffix] != NO_PIECE
                self.output_link[child] = (
                    suffix if is_piece else self.output_link[suffix]
                )
                queue.append(child)

    def step(self, state: int, character: str) -> int:
        """Consume a character and return the state for the longest suffix that is a piece prefix."""
        while state and character not in self.moves[state]:
            state = self.failure[state]
        return self.moves[state].get(character, 0)

    def _insert(self, text: str) -> int:
        state = 0
        for depth, character in enumerate(text, 1):
            state = self.moves[state].setdefault(character, len(self.moves))
            if state == len(self.moves):
                self.moves.append({})
                self.piece.append(NO_PIECE)
                self.depth.append(depth)
        return state


class PieceEncoder:
    """Encodes batches of texts, tokenizing each distinct word only once per batch."""

    def __init__(self, model: PieceModel):
        ids = model.ids_of(NORMAL)
        self._model = model
        self._priorities = {piece: model.scores[i] for piece, i in ids.items()}
        self._byte_ids = {model.surface(i)[0]: i for i in model.ids_of(BYTE).values()}
        self._unknown_id = model.kinds.index(UNKNOWN)
        self._unknown_score = (
            0.0 if model.is_bpe else min(model.scores) - UNKNOWN_PENALTY
        )
        self._automaton = PieceAutomaton(ids)
        self._normalize = SentencePieceProcessor(model_proto=model.serialized).normalize
        self._pieces_span_words = any(SPACE in piece.lstrip(SPACE) for piece in ids)
        self._merges: dict[int, list[MergeStep]] = {}
        self._pair_scores: dict[int, float] = {}

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Yield the piece IDs for each text."""
        words, word_offsets = self._split(
            pa.array(map(self._normalize, texts), pa.string())
        )
        words = words.dictionary_encode()
        order = pc.sort_indices(words.dictionary).to_numpy()
        ids, offsets = array("i"), array("i", [0])
        for word, last_pieces in self._best_paths(
            values_of(words.dictionary.take(order))
        ):
            ids.extend(self._trace_back(word, last_pieces))
            offsets.append(len(ids))
        encoded_words = pa.ListArray.from_arrays(
            np.asarray(offsets), np.asarray(ids)
        ).take(np.argsort(order))
        for start, end in pairwise(word_offsets):
            yield encoded_words.take(words.indices[start:end]).values.to_numpy()

    def _split(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Return all words with their leading spaces, and each text's offset into that array."""
        _, offsets, content = texts.buffers()
        bounds = np.frombuffer(offsets, np.int32, len(texts) + 1)
        data = np.frombuffer(content, np.uint8, bounds[-1])
        is_start = np.zeros(bounds[-1] + 1, bool)
        if not self._pieces_span_words:
            first, second, third = SPACE.encode()
            is_start[:-3] = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_start[3:] &= ~is_start[:-3]
        is_start[bounds] = True
        split_offsets = np.flatnonzero(is_start).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(split_offsets) - 1, pa.py_buffer(split_offsets), content
        )
        return words, np.searchsorted(split_offsets, bounds)

    def _best_paths(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield each word with the last piece of the best segmentation of each of its prefixes.

        Search state is reused for the prefix shared with the previous word, so sorted input is faster.
        """
        automaton = self._automaton
        score_fn = self._bpe_score if self._model.is_bpe else self._own_score
        piece_at = automaton.piece
        depth = automaton.depth
        output_link = automaton.output_link
        scores = [0.0]
        last_pieces = [NO_PIECE]
        states = [0]
        previous_word = ""
        for word in words:
            prefix_len = next(
                compress(count(), map(ne, word, previous_word)), len(previous_word)
            )
            del (
                scores[prefix_len + 1 :],
                last_pieces[prefix_len + 1 :],
                states[prefix_len + 1 :],
            )
            for character in word[prefix_len:]:
                state = automaton.step(states[-1], character)
                best_score, best_piece = NEG_INFINITY, NO_PIECE
                match = state if piece_at[state] != NO_PIECE else output_link[state]
                while (
                    match and best_score < 0
                ):  # Scores are never positive, so stop early at 0.
                    start = -depth[match]
                    score = scores[start] + score_fn(
                        last_pieces[start], piece_at[match]
                    )
                    if score > best_score:
                        best_score, best_piece = score, piece_at[match]
                    match = output_link[match]
                # If no piece can end here, the character falls back to bytes or the unknown token.
                scores.append(
                    best_score
                    if best_piece != NO_PIECE
                    else scores[-1] + self._unknown_score
                )
                last_pieces.append(best_piece)
                states.append(state)
            previous_word = word
            yield word, last_pieces

    def _trace_back(self, word: str, last_pieces: list[int]) -> list[int]:
        ids, end = [], len(word)
        while end:
            if last_pieces[end] != NO_PIECE:
                ids.append(last_pieces[end])
                end -= len(self._model.pieces[last_pieces[end]])
                continue
            end -= 1
            if self._byte_ids:
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(word[end].encode())
                )
            elif not ids or ids[-1] != self._unknown_id:
                ids.append(self._unknown_id)
        return ids[::-1]

    def _own_score(self, previous_id: int, piece_id: int) -> float:
        return self._model.scores[piece_id]

    def _bpe_score(self, previous_id: int, piece_id: int) -> float:
        cache_key = previous_id << 24 | piece_id
        if (score := self._pair_scores.get(cache_key)) is None:
            if len(self._pair_scores) == MAX_CACHED_PAIRS:
                self._pair_scores.clear()
            score = self._pair_scores[cache_key] = (
                0.0 if self._stay_apart(previous_id, piece_id) else NEG_INFINITY
            )
        return score

    def _stay_apart(self, previous_id: int, piece_id: int) -> bool:
        """Replay both pieces' merges and check that no merge across their boundary takes priority."""
        for current_id in (previous_id, piece_id):
            if current_id not in self._merges:
                self._merges[current_id] = self._merge_steps(current_id)
        left_steps = self._merges[previous_id]
        right_steps = self._merges[piece_id]
        if right_steps[-1].first != self._model.pieces[piece_id]:
            return False
        i = j = 0
        while True:
            (left_priority, _, left), (right_priority, right, _) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_priority = (
                self._priorities.get(left + right, NEG_INFINITY)
                if left
                else NEG_INFINITY
            )
            if left_priority < boundary_priority >= right_priority:
                return False
            if left_priority == right_priority == NEG_INFINITY:
                return True
            i, j = (i + 1, j) if left_priority >= right_priority else (i, j + 1)

    def _merge_steps(self, piece_id: int) -> list[MergeStep]:
        """Return the BPE merge steps for a piece in isolation: highest priority first, then leftmost."""
        symbols = [""] if piece_id == NO_PIECE else list(self._model.pieces[piece_id])
        steps = []
        while True:
            priorities = [
                self._priorities.get(left + right, NEG_INFINITY)
                for left, right in pairwise(symbols)
            ]
            steps.append(
                MergeStep(
                    max(priorities, default=NEG_INFINITY), symbols[0], symbols[-1]
                )
            )
            if steps[-1].priority == NEG_INFINITY:
                return steps
            index = priorities.index(steps[-1].priority)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
