"""Encoding and decoding of text with an existing byte-pair encoding (BPE) vocabulary.

Both run in a single pass without a shuffle. A task encodes each distinct word in a slice once and
reuses the result for its other occurrences.
"""

import json
import re
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from starmart.llm.arrays import (
    get_lengths,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from starmart.llm.batches import map_column, map_texts
from starmart.llm.bpe_merges import MergeRules

# Larger slices deduplicate more words, but a slice needs 40 times its size in memory.
SLICE_BYTES = 2**20

_EMPTY_MODEL = {"type": "BPE", "vocab": {}, "merges": []}

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and above.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(0x100)) - set(_PRINTABLE))
_ALPHABET_END = 0x100 + len(_UNPRINTABLE)
_BYTE_TO_CODE_POINT = [
    b if b in _PRINTABLE else 0x100 + _UNPRINTABLE.index(b) for b in range(0x100)
]

# Fast path: a space plus lowercase Latin letters is already one word, saving most pre-tokenization.
_LOWERCASE_LETTERS = "".join(
    filter(str.islower, map(chr, [*range(0x80), *range(0xDF, 0x100)]))
)
_PLAIN_WORD = re.compile(f" [{_LOWERCASE_LETTERS}]+")

_IS_SEPARATOR = np.isin(np.arange(0x100), list(b" \n"))
_IS_PUNCTUATION = np.isin(np.arange(0x100), list(b".,:;!?"))
_IS_LOWERCASE = np.isin(np.arange(0x100), range(ord("a"), ord("z") + 1))
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(0x100), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def encode(
    docs: DataFrame, tokenizer: "Tokenizer", keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and each row's `token_ids`, without adding special tokens.

    Rows are encoded independently, so null ids and duplicate rows pass through. Null or empty text
    yields no tokens, and words of any length are encoded in full.
    """
    added_schema = {"token_ids": "array<int>"}
    return map_texts(
        docs, lambda texts: [tokenizer.encode(texts)], added_schema, keep, SLICE_BYTES
    )


def decode(
    encoded_df: DataFrame, tokenizer: "Tokenizer", keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and the `text` decoded from each row's `token_ids`.

    Special tokens are included. Null and unknown ids are skipped. A null list is treated as empty.
    """
    ids = coalesce("token_ids", array())
    return map_column(
        encoded_df, ids, lambda ids: [tokenizer.decode(ids)], {"text": "string"}, keep
    )


def round_trip(
    docs: DataFrame, tokenizer: "Tokenizer", keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return `encode` output plus the `decoded` text, using one Python worker per task, not two."""

    def encode_and_decode(texts: Sequence[bytes]) -> tuple[pa.ListArray, list[str]]:
        token_ids = tokenizer.encode(texts)
        return token_ids, tokenizer.decode(token_ids)

    added_schema = {"token_ids": "array<int>", "decoded": "string"}
    return map_texts(docs, encode_and_decode, added_schema, keep, SLICE_BYTES)


class Tokenizer:
    """A byte-level BPE tokenizer loaded from a `tokenizers` JSON file.

    Only the driver reads the file. Distinct words go through the file's own normalizer and
    pre-tokenizer, so they follow the same Unicode version as the library. The BPE merges are
    applied by this package.
    """

    def __init__(self, path: str | Path):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        n_tokens = max((vocab | special_tokens).values()) + 1
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = MergeRules(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], n_tokens
        )

        spec_without_vocab = spec | {"added_tokens": [], "model": _EMPTY_MODEL}
        hf_tokenizer = tokenizers.Tokenizer.from_str(json.dumps(spec_without_vocab))
        self._splitter = hf_tokenizer.pre_tokenizer
        self._normalizer = hf_tokenizer.normalizer or tokenizers.normalizers.Sequence(
            []
        )
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # Represent each special token as a one-character word outside the byte-level alphabet.
        self._letter_of = {
            text: chr(_ALPHABET_END + i) for i, text in enumerate(special_tokens)
        }
        alphabet = [chr(code) for code in range(_ALPHABET_END)]
        self._inner_symbol, self._final_symbol = (
            np.array(
                [
                    *(vocab.get(char + end, -1) for char in alphabet),
                    *special_tokens.values(),
                ]
            )
            for end in ("", suffix)
        )

        (self._plain_start,) = (word.removesuffix("a") for word in self._prepared(" a"))
        if self._prepared(f" {_LOWERCASE_LETTERS}") != self._words(
            f" {_LOWERCASE_LETTERS}".encode()
        ):
            raise ValueError("a run of small letters must stay one unchanged word")

        # Without a decoder, the library joins the raw token strings with spaces.
        self._separator = b"" if spec["decoder"] else b" "
        to_bytes = _token_to_bytes if spec["decoder"] else str.encode
        pieces = {token: to_bytes(text) for text, token in vocab.items()}
        pieces |= {token: text.encode() for text, token in special_tokens.items()}
        self._pieces = pa.array(
            [pieces.get(token) for token in range(n_tokens + 1)], pa.binary()
        )

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        chunks, chunk_offsets = _split_into_chunks(texts)
        chunks = chunks.dictionary_encode()
        words_by_chunk = [self._words(chunk) for chunk in chunks.dictionary.to_pylist()]
        words = pa.array(
            chain.from_iterable(words_by_chunk), pa.string()
        ).dictionary_encode()

        distinct_words = words.dictionary.to_pylist()
        lengths = get_lengths(distinct_words)
        code_points = np.frombuffer(
            "".join(distinct_words).encode("utf-32-le"), np.uint32
        )
        symbols = self._inner_symbol[code_points]
        last_positions = np.cumsum(lengths) - 1
        symbols[last_positions] = self._final_symbol[code_points[last_positions]]
        if (symbols < 0).any():
            raise ValueError("the vocabulary has no token for one of the text's bytes")

        tokens, counts = self.merges.encode(symbols, lengths)
        word_offsets = lengths_to_offsets(get_lengths(words_by_chunk))
        tokens, counts = _gather_tokens(
            tokens.astype(np.int32), counts, words.indices, word_offsets
        )
        return to_list_array(
            *_gather_tokens(tokens, counts, chunks.indices, chunk_offsets)
        )

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._pieces) - 1
        pieces = self._pieces.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        valid_offsets = lengths_to_offsets(
            pieces.is_valid().to_numpy(zero_copy_only=False)
        )
        counts = np.diff(
            valid_offsets[lengths_to_offsets(token_ids.value_lengths().to_numpy())]
        )
        joined = pc.binary_join(
            to_list_array(pieces.drop_null(), counts), self._separator
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _words(self, chunk: bytes) -> tuple[str, ...]:
        if _PLAIN_WORD.fullmatch(text := chunk.decode(errors="replace")):
            return (
                self._plain_start
                + chunk[1:].decode("latin-1").translate(_BYTE_TO_CODE_POINT),
            )
        return self._prepared(text)

    def _prepared(self, text: str) -> tuple[str, ...]:
        words = []
        for part in self._special.split(text):
            if part in self._letter_of:
                words.append(self._letter_of[part])
            else:
                normalized = self._normalizer.normalize_str(part)
                words += [
                    word for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return tuple(words)


def _split_into_chunks(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe word boundaries and return the chunks and each text's chunk offset.

    Splits occur before a separator that ends a whitespace run and between a letter and punctuation.
    """
    joined = b"".join(texts)
    offsets = lengths_to_offsets(get_lengths(texts))
    data = np.frombuffer(joined + b"  ", np.uint8)
    is_boundary = _IS_SEPARATOR[data[:-1]] & ~_IS_WHITESPACE_LEAD_BYTE[data[1:]]
    is_boundary[1:] |= _IS_LOWERCASE[data[:-2]] & _IS_PUNCTUATION[data[1:-1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(joined)]
    chunks = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return chunks, np.searchsorted(boundaries, offsets)


def _gather_tokens(
    tokens: np.ndarray, counts: np.ndarray, indices: pa.Array, group_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand dictionary indices into their tokens and return them with each group's token count."""
    indices = indices.to_numpy()
    gathered_counts = counts[indices]
    gathered_tokens = tokens[
        concat_ranges(lengths_to_offsets(counts)[indices], gathered_counts)
    ]
    return gathered_tokens, np.diff(lengths_to_offsets(gathered_counts)[group_offsets])


def _token_to_bytes(token: str) -> bytes:
    return bytes(
        code if code < 0x100 else _UNPRINTABLE[code - 0x100] for code in map(ord, token)
    )


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {"type": None}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if model["type"] != "BPE" or any(model.get(name) for name in unsupported_options):
        raise ValueError(
            f"the model must be BPE without {', '.join(unsupported_options)}"
        )
    if last_step["type"] != "ByteLevel" or last_step["add_prefix_space"]:
        raise ValueError(
            "words must be spelled in bytes, with no space put before the text"
        )
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError("the decoder must be byte-level or absent")
    for token in spec["added_tokens"]:
        match_flags = (
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        )
        if any(match_flags) or re.search(r"[\s.,:;!?]", token["content"]):
            raise ValueError(
                f"{token['content']!r} must match literally, with no space or stop"
            )
