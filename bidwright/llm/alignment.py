"""Longest common subsequence (LCS) of two lists of integers.

Hirschberg's (1975) divide-and-conquer algorithm keeps memory linear. Each row of the dynamic
programming table is computed bit-parallel in a single integer (Crochemore et al., 2001).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

# Maximum number of cached match masks. Each takes one bit per list element.
MAX_CACHED_MASKS = 2048


def longest_common_subsequence(
    source: Sequence[int], target: Sequence[int]
) -> list[int]:
    """Return the ascending positions in ``source`` of an LCS of ``source`` and ``target``."""
    common = set(source) & set(target)
    positions = [i for i, value in enumerate(source) if value in common]
    left = [source[i] for i in positions]
    right = [value for value in target if value in common]
    return [positions[i] for i in _iter_lcs_positions(left, right, 0)]


def _iter_lcs_positions(
    left: list[int], right: list[int], offset: int
) -> Iterator[int]:
    if _is_subsequence(left, right):
        yield from range(offset, offset + len(left))
    elif len(left) > 1 and right:
        mid = len(left) // 2
        forward = _lengths(left[:mid], right)
        backward = _lengths(left[mid:][::-1], right[::-1])
        split = int(np.argmax(forward + backward[::-1]))
        yield from _iter_lcs_positions(left[:mid], right[:split], offset)
        yield from _iter_lcs_positions(left[mid:], right[split:], offset + mid)


def _is_subsequence(candidate: list[int], sequence: list[int]) -> bool:
    remaining = iter(sequence)
    return all(value in remaining for value in candidate)


def _lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    n_bytes = (len(right) + 7) // 8
    positions = defaultdict(list)
    for position, value in enumerate(right):
        positions[value].append(position)

    @lru_cache(MAX_CACHED_MASKS)
    def match_mask(value: int) -> int:
        bits = bytearray(n_bytes)
        for position in positions[value]:
            bits[position // 8] |= 1 << position % 8
        return int.from_bytes(bits, "little")

    # A bit of ``dp_row`` is set where extending the prefix does not increase the LCS length.
    dp_row = all_bits = (1 << len(right)) - 1
    for value in filter(positions.get, left):
        matched = dp_row & match_mask(value)
        dp_row = ((dp_row + matched) | (dp_row - matched)) & all_bits
    deltas = np.frombuffer((dp_row ^ all_bits).to_bytes(n_bytes, "little"), np.uint8)
    return np.append(
        0, np.unpackbits(deltas, count=len(right), bitorder="little")
    ).cumsum()
