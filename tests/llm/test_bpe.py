import hashlib
import os
import random
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import bpe, queries
from starmart.llm.bpe_merges import MergeRules
from tests.llm.support import make_documents, generate_text, make_df_from_columns
from tests.support.frames import collect_multiset, physical_plan, rows_of

EDGE_CASE_TEXTS = [
    "",
    " \n\t ",
    "It's  THEY'LL 12,5% x\n\n y 　z  \x85\x1c\x00",
    "ΟΔΟΣ İstanbul é ́ straße 日本語 😀😀",
    "a<|endoftext|>b <|startoftext|><|endoftext|>. <|ENDOFTEXT|> <|endoftext",
    "a" * 1001 + " " + "a" * 7,
    "".join(random.Random(1).choices("etaoinshr", k=30_000)),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = Path(os.environ["TOKENIZER_DIR"]) / request.param
    return bpe.Tokenizer(path), tokenizers.Tokenizer.from_file(str(path))


def encode_with_library(reference, text):
    return reference.encode(text or "", add_special_tokens=False).ids


def assert_equals_library(tokenizer_pair, texts):
    tokenizer, reference = tokenizer_pair
    ids = tokenizer.encode([text.encode() for text in texts])
    expected = [encode_with_library(reference, text) for text in texts]
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids) == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_edge_case_texts_match_reference(both):
    assert_equals_library(both, EDGE_CASE_TEXTS)


TEXT_FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "'s", ".", "the", "ing", "ß", "̈", "<|endoftext|>"]
)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_arbitrary_texts_match_reference(both, texts):
    assert_equals_library(both, texts)


# Tokens 0 to 2 are a, b and c, followed by bc, ab, aa, abc (unreachable) and aaaa.
MERGE_RULES = [(1, 2, 3), (0, 1, 4), (0, 0, 5), (4, 2, 6), (5, 5, 7)]


def apply_merges_sequentially(word):
    tokens = list(word)
    for left, right, merged in MERGE_RULES:
        for i, _ in enumerate(tokens):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    return tokens


def test_speculative_encoding_is_compatible_iff_correct():
    merges = MergeRules(MERGE_RULES, 8)
    outcomes = set()
    for word in (word for n in range(1, 7) for word in product(range(3), repeat=n)):
        symbols = np.array(word)
        lengths = np.array([len(word)])
        candidate, _ = merges.speculate(symbols, lengths)
        outcomes.add(
            is_compatible := merges.compatible(candidate[:-1], candidate[1:]).all()
        )
        assert is_compatible == (candidate.tolist() == apply_merges_sequentially(word))
        assert merges.encode(symbols, lengths)[0].tolist() == apply_merges_sequentially(
            word
        )
    assert outcomes == {True, False}


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="after those of its parts"):
        MergeRules([(2, 0, 3), (0, 1, 2)], 4)


def test_encodes_nulls_duplicates_and_long_texts(spark, both):
    tokenizer, reference = both
    rows = [
        (1, None),
        (None, "no id"),
        (2, "twice"),
        (2, "twice"),
        (3, generate_text(3, 100_000)),
    ]
    encoded = bpe.encode(make_documents(spark, rows), tokenizer)
    actual = Counter((doc_id, tuple(ids)) for doc_id, ids in encoded.collect())
    assert actual == Counter(
        (doc_id, tuple(encode_with_library(reference, text))) for doc_id, text in rows
    )
    assert (
        bpe.decode(bpe.encode(make_documents(spark, []), tokenizer), tokenizer).count()
        == 0
    )


def test_decode_skips_null_and_unknown_ids(spark, both):
    tokenizer, reference = both
    token_ids = [[320, None, -5, 99_999, 321], None, []], pa.list_(pa.int32())
    decoded = bpe.decode(
        make_df_from_columns(spark, "token_ids array<int>", token_ids=token_ids),
        tokenizer,
        keep=(),
    )
    assert rows_of(decoded) == [(reference.decode([320, 321]),), ("",), ("",)]


def test_corpus_round_trip_matches_reference_without_shuffle(spark, data_dir):
    path = Path(os.environ["TOKENIZER_DIR"]) / queries.VOCABULARY_FILE
    reference = tokenizers.Tokenizer.from_file(str(path))
    expected = Counter()
    for row in queries.read_table(spark, data_dir / "sf0.001", "documents").collect():
        ids = encode_with_library(reference, row.text)
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected[
            row.doc_id,
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        ] = 1
    result = queries.token_round_trip(spark, data_dir / "sf0.001")
    assert collect_multiset(result) == expected
    assert "Exchange" not in physical_plan(result)
