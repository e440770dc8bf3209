"""Suffix array construction with the difference cover {1, 2} modulo 3 (DC3).

See Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction" (2006).
"""

from collections.abc import Sequence

import numpy as np

from starmart.llm.arrays import (
    mark_group_starts,
    get_lengths,
    lengths_to_offsets,
    concat_ranges,
)

# Three symbols are packed into one 64-bit sort key.
_SYMBOL_BITS = 21
MAX_SYMBOLS = 2**_SYMBOL_BITS - 1


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. Symbols must be in 1..`MAX_SYMBOLS`."""
    n = len(symbols)
    if max(n, symbols.max(initial=0)) > MAX_SYMBOLS:
        raise ValueError(f"neither the length nor a symbol may exceed {MAX_SYMBOLS}")
    text = np.concatenate([symbols, np.zeros(3, np.int64)])

    # Sort the triples at the sample positions, recursing on their ranks if there are ties.
    sample = np.concatenate([np.arange(1, n + 1, 3), np.arange(2, n, 3)])
    triples = _key(text[sample], text[sample + 1], text[sample + 2])
    order = np.argsort(triples)
    is_group_start = mark_group_starts(triples[order])
    if not is_group_start.all():
        triple_ranks = np.empty_like(order)
        triple_ranks[order] = np.cumsum(is_group_start)
        order = build_suffix_array(triple_ranks)
    sampled = sample[order]
    sampled = sampled[sampled < n]
    ranks = np.zeros_like(text)
    ranks[sampled] = np.arange(1, len(sampled) + 1)

    # After one or two symbols, an unsampled suffix and a sampled one both reach sample positions,
    # where they can be compared by rank.
    def one_symbol_key(positions: np.ndarray) -> np.ndarray:
        return _key(text[positions], ranks[positions + 1], 0)

    def two_symbol_key(positions: np.ndarray) -> np.ndarray:
        return _key(text[positions], text[positions + 1], ranks[positions + 2])

    unsampled = np.argsort(one_symbol_key(np.arange(0, n, 3))) * 3
    is_mod1 = sampled % 3 == 1
    merge_positions = (
        np.arange(len(unsampled))
        + np.searchsorted(one_symbol_key(sampled[is_mod1]), one_symbol_key(unsampled))
        + np.searchsorted(two_symbol_key(sampled[~is_mod1]), two_symbol_key(unsampled))
    )
    merged = np.empty(n, np.int64)
    is_sampled = np.ones(n, bool)
    is_sampled[merge_positions] = False
    merged[merge_positions], merged[is_sampled] = unsampled, sampled
    return merged


def find_repeat_offsets(
    chunks: Sequence[bytes], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk index and offset of each repeated `length`-byte substring, in order.

    Repeats are found as common prefixes of adjacent entries in the suffix array.
    """
    sizes = get_lengths(chunks)
    offsets = lengths_to_offsets(sizes + 1)
    buffer = b"\0".join([*chunks, bytes(8)])
    symbols = np.frombuffer(buffer, np.uint8, offsets[-1]).astype(np.int64) + 1
    symbols[offsets[1:] - 1] = 257 + np.arange(len(chunks))
    is_long_enough = np.zeros(len(symbols), bool)
    is_long_enough[concat_ranges(offsets[:-1], np.maximum(sizes - length + 1, 0))] = (
        True
    )
    suffixes = build_suffix_array(symbols)
    suffixes = suffixes[is_long_enough[suffixes]]

    # Compare adjacent suffixes eight bytes at a time, dropping each pair at its first mismatch.
    windows = np.ndarray(len(symbols), "<u8", buffer, strides=1).copy()
    left, right = suffixes[:-1], suffixes[1:]
    for offset in range(0, length, 8):
        mask = np.uint64(2 ** (8 * min(length - offset, 8)) - 1)
        is_match = (windows[left + offset] ^ windows[right + offset]) & mask == 0
        left, right = left[is_match], right[is_match]
    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[left] = is_repeated[right] = True
    starts = np.flatnonzero(is_repeated)
    chunk_indices = np.searchsorted(offsets, starts, "right") - 1
    return chunk_indices, starts - offsets[chunk_indices]


def _key(first: np.ndarray, second: np.ndarray, third: np.ndarray | int) -> np.ndarray:
    return (first << 2 * _SYMBOL_BITS) | (second << _SYMBOL_BITS) | third
