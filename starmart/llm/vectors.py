"""Conversion of embeddings to NumPy matrices."""

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import lengths_to_parent_indices, concat_ranges


def l2_normalize(embeddings: pa.ListArray, n_dimensions: int) -> np.ndarray:
    """Normalize finite, non-zero embeddings to float64 unit vectors, zero-padding short ones."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(embeddings), n_dimensions))
    matrix[lengths_to_parent_indices(lengths), concat_ranges(0, lengths)] = (
        embeddings.flatten().to_numpy()
    )
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    matrix = np.ldexp(matrix, -exponents)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
