"""Truncated singular value decomposition of the TF-IDF matrix, without centring.

Uses randomised subspace iteration with the Nystrom approximation (Halko, Martinsson and Tropp,
2011). Each step is one pass over the matrix; all other work uses matrices of a few hundred columns.
"""

import itertools

import numpy as np
from pyspark.sql import DataFrame

from bidwright.models.basis import Basis, create_random_basis

OVERSAMPLING_COLUMNS = 60
MIN_PASSES = 3
LEADING_COMPONENTS = 10

# Relative convergence tolerances for the leading singular values, the remaining singular values,
# and the sum of all their squares.
LEADING_TOLERANCE = 0.01
TRAILING_TOLERANCE = 0.10
ENERGY_TOLERANCE = 0.03

# Eigenvalues below this fraction of the largest one are treated as floating-point noise.
RELATIVE_NOISE_FLOOR = 1e-13


def truncated_svd(
    tfidf_df: DataFrame, vocabulary_df: DataFrame, k: int, seed: int
) -> tuple[Basis, np.ndarray]:
    """Return the top ``k`` right singular vectors and singular values, zero-padded beyond the rank.

    ``tfidf_df`` is the output of ``build_tfidf_matrix`` and should be cheap to rescan. Each row is
    counted ``bids`` times.
    """
    basis = create_random_basis(vocabulary_df, k + OVERSAMPLING_COLUMNS, seed)
    if vocabulary_df.isEmpty():
        return basis.times(np.eye(k + OVERSAMPLING_COLUMNS, k)), np.zeros(k)

    for n_passes in itertools.count(1):
        sketch = basis.through(tfidf_df)
        factor = sketch.times(_compute_whitening(basis.inner(sketch))[1])
        estimates, whitening = _compute_whitening(factor.inner(factor))
        basis = factor.times(whitening)
        if n_passes >= MIN_PASSES:
            # Rayleigh-Ritz step: project the rows to rank components by the energy they capture.
            eigenvalues, rotation = _eigendecompose(basis.energy(tfidf_df))
            if _has_converged(estimates, eigenvalues, k, n_passes):
                selector = np.eye(len(eigenvalues), k)
                return basis.times(rotation @ selector), np.sqrt(eigenvalues) @ selector


def _eigendecompose(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return eigenvalues above the noise floor, descending, and sign-normalised eigenvectors."""
    eigenvalues, eigenvectors = np.linalg.eigh((gram + gram.T) / 2)
    indices = np.flatnonzero(eigenvalues > RELATIVE_NOISE_FLOOR * eigenvalues[-1])[::-1]
    eigenvectors = eigenvectors[:, indices]
    largest_entries = eigenvectors[
        np.abs(eigenvectors).argmax(axis=0), np.arange(len(indices))
    ]
    return eigenvalues[indices], eigenvectors * np.sign(largest_entries)


def _compute_whitening(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a Gram matrix's eigenvalues and the whitening transform that makes it the identity."""
    eigenvalues, eigenvectors = _eigendecompose(gram)
    return eigenvalues, eigenvectors / np.sqrt(eigenvalues)


def _has_converged(
    previous: np.ndarray, current: np.ndarray, k: int, n_passes: int
) -> bool:
    """Check convergence using two estimates of the squared singular values, half a pass apart.

    Conservatively assumes that the error decays as 1/n_passes, as it does for a flat spectrum.
    """
    n_components = min(k, len(previous), len(current))
    previous = previous[:n_components]
    current = current[:n_components]
    errors = 2 * n_passes * (1 - np.sqrt(previous / current))
    return (
        errors[:LEADING_COMPONENTS].max() <= LEADING_TOLERANCE
        and errors.max() <= TRAILING_TOLERANCE
        and 2 * n_passes * (1 - previous.sum() / current.sum()) <= ENERGY_TOLERANCE
    )
