"""Helpers for hashing and for ragged arrays (many short lists flattened into one numpy array)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit integers. The mapping is collision-free."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def salted_hash(values: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
    """Hash each value with a salt. Different salts give uncorrelated hashes."""
    return mix64(values + (np.atleast_1d(salts).astype(np.uint64) + 1) * GOLDEN_GAMMA)


def get_lengths(items: Sequence) -> np.ndarray:
    """Return the length of each item."""
    return np.fromiter(map(len, items), np.int64, len(items))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def count_distinct_per_list(
    values: np.ndarray, parent_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each list's distinct hashes with their parent indices and counts, in list order."""
    keys = salted_hash(values, parent_indices)
    order = np.argsort(keys)
    group_starts = np.flatnonzero(mark_group_starts(keys[order]))
    counts = np.zeros(len(values), np.int64)
    counts[order[group_starts]] = np.diff(group_starts, append=len(values))
    distinct_indices = np.flatnonzero(counts)
    return (
        values[distinct_indices],
        parent_indices[distinct_indices],
        counts[distinct_indices],
    )


def hash_occurrences(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hash each occurrence of a value separately, so that set operations respect multiplicity."""
    return salted_hash(np.repeat(values, counts), concat_ranges(0, counts))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and list lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )
