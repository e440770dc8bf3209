"""Vectorized character classification, tokenization and hashing for batches of texts."""

import unicodedata
from collections.abc import Sequence

import numpy as np

from starmart.llm.arrays import (
    GOLDEN_GAMMA,
    get_lengths,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_true_runs,
)

SPACE, SYMBOL, DIGIT, LOWER, UPPER = range(5)


def _classify_char(character: str) -> int:
    if character.isspace():
        return SPACE
    if unicodedata.category(character)[0] in "LM":
        return UPPER if character.isupper() else LOWER
    return DIGIT if character.isnumeric() else SYMBOL


# Characters outside the Basic Multilingual Plane, mostly emoji, are treated as caseless symbols.
_BASIC_PLANE = [chr(code) for code in range(0x10000)]
_CHAR_CLASSES = np.array(
    [_classify_char(character) for character in _BASIC_PLANE], np.uint8
)
_LOWER_CASE = np.array(
    [ord(character.lower()[0]) for character in _BASIC_PLANE], np.uint16
)
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


class CodePointBuffer:
    """Concatenated code points of a batch of texts, with a newline after each text."""

    def __init__(self, texts: Sequence[bytes]):
        strings = [text.decode(errors="replace") for text in texts]
        self.offsets = lengths_to_offsets(get_lengths(strings) + 1)
        self.codes = np.frombuffer(
            "\n".join([*strings, ""]).encode("utf-32-le"), np.uint32
        )
        self.kinds = _CHAR_CLASSES.take(self.codes, mode="clip")

        # Precompute polynomial hash prefix sums so that any span can be hashed in constant time.
        lowered = self.codes.astype(np.uint64)
        upper_indices = np.flatnonzero(self.kinds == UPPER)
        lowered[upper_indices] = _LOWER_CASE[self.codes[upper_indices]]
        lowered += 1
        lowered *= np.cumprod(np.broadcast_to(GOLDEN_GAMMA, len(lowered)))
        self._sums = np.zeros(len(lowered) + 1, np.uint64)
        np.cumsum(lowered, out=self._sums[1:])
        self._inverse_powers = np.cumprod(
            np.broadcast_to(_GOLDEN_GAMMA_INVERSE, len(lowered))
        )

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each whitespace-delimited word."""
        return find_true_runs(self.kinds != SPACE)

    def terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each alphanumeric run."""
        return find_true_runs(self.kinds >= DIGIT)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each non-empty line."""
        return find_true_runs(self.codes != ord("\n"))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a case-insensitive 64-bit hash of each span."""
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count the positions that fall in each text. `positions` must be sorted ascending."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def shingles(self, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and text index of each shingle of `n_words` consecutive words.

        A shorter text yields one shingle of all its words, and a text with no words yields none.
        """
        starts, ends = self.words()
        word_hashes = self.hashes(starts, ends)
        counts = self.per_text(starts)
        n_shingles = np.maximum(counts - n_words + 1, counts > 0)
        shingle_starts = concat_ranges(lengths_to_offsets(counts)[:-1], n_shingles)
        text_ids = lengths_to_parent_indices(n_shingles)
        hashes = np.zeros(len(shingle_starts), np.uint64)
        words_in_text = counts[text_ids]
        for offset in range(n_words):
            hashes *= GOLDEN_GAMMA
            hashes += word_hashes.take(shingle_starts + offset, mode="clip") * (
                offset < words_in_text
            )
        return mix64(hashes), text_ids
