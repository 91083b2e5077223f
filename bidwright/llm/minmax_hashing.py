"""Word shingles and their min-max hash signatures (Ji et al., 2013).

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard
similarity, and the same holds for the maximum. Using both gives two unbiased estimates per
permutation. Because they are slightly negatively correlated, it also reduces variance.
"""

from dataclasses import dataclass

import numpy as np
import xxhash

# Permute shingles in batches to bound memory usage on long texts.
_SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    With the defaults, the false negative rate is 1 in 50,000 for a pair at the threshold and 1 in
    8 million at 80% similarity. ``bands`` must be even: half use minima and half use maxima.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 40
    band_values: int = 5
    seed: int = 1

    def __post_init__(self):
        if self.bands % 2 or not 0 < self.min_percent <= 100:
            raise ValueError("bands must be even, and min_percent between 1 and 100")

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the distinct shingles of UTF-8 text. Text with too few words forms one shingle."""
        words = text.lower().split()
        shingle_size = min(self.shingle_words, len(words))
        return set(
            map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
        )

    def are_linked(self, left: set[bytes], right: set[bytes]) -> bool:
        """Check whether two shingle sets meet the Jaccard threshold. Empty sets never match."""
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.min_percent * (
            len(left) + len(right) - overlap
        )


def shingle_hashes(shingles: set[bytes]) -> np.ndarray:
    """Return the 64-bit hashes of the shingles in ascending order."""
    return np.sort(
        np.fromiter(map(xxhash.xxh3_64_intdigest, shingles), np.uint64, len(shingles))
    )


class MinMaxHasher:
    """Computes min-max hash signatures using seeded permutations of the 32-bit integers."""

    def __init__(self, similarity: Similarity):
        self._similarity = similarity
        rng = np.random.default_rng(similarity.seed)
        n_permutations = similarity.bands * similarity.band_values // 2
        self._factors = (
            rng.integers(1 << 32, size=(n_permutations, 1), dtype=np.uint32) | 1
        )
        self._offsets = rng.integers(1 << 32, size=(n_permutations, 1), dtype=np.uint32)
        shape = (similarity.bands, similarity.band_values)
        self._band_factors = rng.integers(1 << 64, size=shape, dtype=np.uint64) | 1

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the minimum under each permutation, followed by the maximum under each."""
        values = hashes.astype(np.uint32)
        minima = []
        maxima = []
        for start in range(0, len(values), _SHINGLES_PER_BATCH):
            permuted = self._factors * values[start : start + _SHINGLES_PER_BATCH]
            permuted += self._offsets
            minima.append(permuted.min(axis=1))
            maxima.append(permuted.max(axis=1))
        return np.concatenate([np.min(minima, axis=0), np.max(maxima, axis=0)])

    def sketch(self, text: bytes) -> tuple[int, bytes | None, np.ndarray | None]:
        """Return the shingle count, a 128-bit digest of the shingle set, and one key per band.

        No band contains two values from the same permutation, so its values collide independently.
        """
        hashes = shingle_hashes(self._similarity.shingles(text))
        if not len(hashes):
            return 0, None, None
        bands = self.signature(hashes).reshape(self._band_factors.shape)
        band_keys = (bands * self._band_factors).sum(axis=1).view(np.int64)
        return len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), band_keys
