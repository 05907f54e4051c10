"""NumPy helpers for working with L2-normalized embedding matrices within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from docintake.llm.arrays import flatten_lists


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, leaving zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def to_unit_vectors(
    embeddings: pa.Array | pa.ChunkedArray, dtype: type = np.float32
) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with L2-normalized rows."""
    vectors = (
        flatten_lists(embeddings)[0].astype(np.float64).reshape(len(embeddings), -1)
    )
    # Scaling by a power of two preserves precision and prevents overflow when squaring extreme values.
    return normalise_rows(
        np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    ).astype(dtype)


def sample_at_cosine_similarity(
    unit_vectors: np.ndarray, similarity: float, seed: int = 0
) -> np.ndarray:
    """Sample a random unit vector with the given cosine ``similarity`` to each row of ``unit_vectors``."""
    noise = np.random.default_rng(seed % 2**64).standard_normal(unit_vectors.shape)
    orthogonal = normalise_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return similarity * unit_vectors + np.sqrt(1 - similarity**2) * orthogonal
