"""Multi-pattern search (Wu and Manber, 1994) over words instead of characters.

The patterns are sliding windows over the source texts. They are stored as offset ranges, and all
tables are flat arrays, so millions of patterns can be indexed once and broadcast to every executor.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from zlib import crc32

import numpy as np
from xxhash import xxh3_64_intdigest

from bidwright.llm.words import Words

# Two-word blocks give the longest shifts, but pattern sets above this size contain most common
# bigrams, so they use three-word blocks. Both block sizes find the same matches.
SMALL_PATTERN_SET_SIZE = 2000
# At most one in this many non-pattern blocks gets a shorter shift because of a hash collision.
SLOTS_PER_BLOCK = 8
MIN_SLOTS = 1 << 18
# Patterns per entry in the directory, which maps a block hash to its bucket's approximate position.
PATTERNS_PER_ENTRY = 4


class WuManber:
    """Matcher for all ``length``-word n-grams of texts keyed by ID. Shorter texts match in full.

    A window as long as the shortest pattern slides over a document. Its suffix block gives the
    shift to the next position where a pattern could end, usually almost a full window. When the
    shift is zero, the block's hash bucket lists the candidate patterns. Buckets are sorted by
    pattern digest, so a phrase shared by many patterns costs only a binary search.

    Each value in ``texts`` must contain at least one word, with exactly one space after every word.
    """

    def __init__(self, texts: Mapping[int, bytes], length: int):
        self._text = b"".join(texts.values())
        spaces = np.flatnonzero(np.frombuffer(self._text, np.uint8) == ord(" "))
        offsets = np.append(0, spaces + 1).astype(np.int32)
        starts, ends, text_ids = _compute_pattern_bounds(texts, length)
        self._lengths = np.unique(ends - starts).tolist()
        self._window = self._lengths[0]
        self._block = min(
            2 if len(starts) <= SMALL_PATTERN_SET_SIZE else 3, self._window
        )
        suffix_offset = self._window - self._block

        block_hashes = self._hashes(
            crc32, offsets[: -self._block], offsets[self._block :]
        )
        self._shifts = _build_shift_table(block_hashes, starts, suffix_offset)

        digests = self._hashes(xxh3_64_intdigest, offsets[starts], offsets[ends])
        keys = block_hashes[starts + suffix_offset] << 32 | digests >> 32
        order = np.lexsort((digests, keys))
        group_starts = np.append(0, 1 + np.flatnonzero(np.diff(digests[order])))
        unique_idx = order[group_starts]
        self._keys = keys[unique_idx]
        self._n_entries = 1 + len(unique_idx) // PATTERNS_PER_ENTRY
        entries = self._entry(self._keys >> 32).astype(np.int64)
        self._directory = entries.searchsorted(np.arange(self._n_entries + 1)).astype(
            np.int32
        )
        self._ranges = np.column_stack(
            [offsets[starts[unique_idx]], offsets[ends[unique_idx]]]
        )
        self._owners = text_ids[order]
        self._first_owners = np.append(group_starts, len(order)).astype(np.int32)

    def search(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, pattern_id)`` for every match, including overlapping matches."""
        shifts = self._shifts.data
        block_size = self._block
        end = self._window
        n_slots, n_words = len(shifts), len(words)
        while end <= n_words:
            crc = crc32(b" ".join(words[end - block_size : end]) + b" ")
            shift = shifts[crc % n_slots]
            if not shift:
                yield from self._confirmed(words, end - self._window, crc)
            end += shift or 1

    def owners(self, pattern_id: int) -> list[int]:
        """Return the IDs of the texts that contain a pattern."""
        return self._owners[
            slice(*self._first_owners[pattern_id : pattern_id + 2])
        ].tolist()

    def _confirmed(
        self, words: Words, start: int, crc: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield verified matches at ``start`` from the bucket for the suffix block hash ``crc``."""
        keys, entry = self._keys.data, self._entry(crc)
        low, high = self._directory[entry : entry + 2].tolist()
        bucket_start = bisect_left(keys, crc << 32, low, high)
        if bucket_start == high or keys[bucket_start] >> 32 != crc:
            return
        for end in (
            start + length for length in self._lengths if start + length <= len(words)
        ):
            ngram = _join_words(words[start:end])
            key = crc << 32 | xxh3_64_intdigest(ngram) >> 32
            pattern_id = bisect_left(keys, key, bucket_start, high)
            while pattern_id < high and keys[pattern_id] == key:
                if self._text[slice(*self._ranges[pattern_id].tolist())] == ngram:
                    yield start, end, pattern_id
                pattern_id += 1

    def _entry(self, crc: int | np.ndarray) -> int | np.ndarray:
        return crc * self._n_entries >> 32

    def _hashes(
        self, hash_fn: Callable, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        substrings = (
            self._text[start:end] for start, end in zip(starts.data, ends.data)
        )
        return np.fromiter(map(hash_fn, substrings), np.uint64, len(starts))


def build_searchers(texts: Iterable[Words], length: int) -> list[WuManber]:
    """Build one searcher per power-of-two range of pattern lengths.

    Grouping by length stops a short pattern from limiting every shift. Text IDs are zero-based
    input positions. Empty texts produce no patterns.
    """
    length_groups = defaultdict(dict)
    for text_id, words in enumerate(texts):
        if words:
            length_groups[min(len(words), length).bit_length()][text_id] = _join_words(
                words
            )
    return [WuManber(group, length) for group in length_groups.values()]


def _join_words(words: Words) -> bytes:
    return b" ".join(words) + b" "


def _compute_pattern_bounds(
    texts: Mapping[int, bytes], length: int
) -> tuple[np.ndarray, ...]:
    """Return each pattern's start and end word index in the concatenated texts, and its text ID."""
    word_counts = np.array([text.count(b" ") for text in texts.values()], np.int32)
    lengths = np.minimum(word_counts, length)
    counts = word_counts - lengths + 1
    skipped = np.cumsum(lengths - 1, dtype=np.int32) - (lengths - 1)
    starts = np.arange(counts.sum(), dtype=np.int32) + skipped.repeat(counts)
    return (
        starts,
        starts + lengths.repeat(counts),
        np.fromiter(texts, np.int32).repeat(counts),
    )


def _build_shift_table(
    hashes: np.ndarray, starts: np.ndarray, suffix_offset: int
) -> np.ndarray:
    """Map each hash slot to the minimum distance from any of its blocks to the end of a window."""
    n_slots = max(SLOTS_PER_BLOCK * len(hashes), MIN_SLOTS)
    shifts = np.full(n_slots, suffix_offset + 1, np.min_scalar_type(suffix_offset + 1))
    slots = hashes % n_slots
    for offset in range(suffix_offset + 1):
        shifts[slots[starts + offset]] = suffix_offset - offset
    return shifts
