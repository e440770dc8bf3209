import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.arrays import find_true_runs
from starmart.llm.difference_cover import build_suffix_array
from starmart.llm.suffix_dedup import _split_into_segments, remove_repeats
from tests.llm.support import make_documents, generate_text
from tests.support.frames import collect_multiset


def brute_force_dedup(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        hash(data[start : start + length])
        for _, data in texts
        for start in range(len(data) - length + 1)
    )
    for doc_id, data in texts:
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if window_counts[hash(data[start : start + length])] > 1:
                duplicate_mask[start : start + length] = True
        retained_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(data), tuple(
            zip(*find_true_runs(duplicate_mask))
        ), retained_bytes


def assert_equals_brute_force(spark, rows, length, **options):
    result = remove_repeats(make_documents(spark, rows), length, **options).collect()
    actual = Counter(
        (*row[:2], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in result
    )
    assert actual == Counter(brute_force_dedup(rows, length))


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_array_is_in_lexicographic_order(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_remove_repeats_handles_boundaries_nulls_duplicates_and_long_texts(spark):
    passage = generate_text(1, 200).replace("ü", "u")
    rows = [
        *[
            (1, f"<{passage[:400]}>"),
            (2, f"[{passage[:400]}]"),
            (3, f"({passage[:399]})"),
        ],
        *[(4, passage[:200]), (5, passage[200:400])],
        *[(6, "a" * 400), (7, "b" * 401), (8, "xü" * 900)],
        *[
            (9, None),
            (10, ""),
            (None, f"{passage[:450]}!"),
            (None, generate_text(2, 90)),
        ],
        *[
            (11, generate_text(3, 90)),
            (11, generate_text(3, 90)),
            (11, generate_text(4, 90)),
            (12, "short"),
            (12, "short"),
        ],
        (
            13,
            f"{generate_text(5, 40_000)} {passage[500:1100]} {generate_text(6, 30)} {passage[500:1100]}",
        ),
    ]
    assert_equals_brute_force(spark, rows, 400)


@pytest.mark.parametrize(
    ("length", "max_core_segments"), [(7, 256), (80, 256), (80, 3)]
)
def test_removes_overlapping_repeats_including_high_frequency_cores(
    spark, length, max_core_segments
):
    rng = random.Random(length)
    passages = [generate_text(n, 30) for n in range(4)]

    def generate_fragment():
        start = rng.randrange(100)
        return rng.choice(passages)[start : start + rng.randrange(200)] + rng.choice(
            "#%&"
        )

    rows = [
        (n, "".join(generate_fragment() for _ in range(rng.randrange(4))))
        for n in range(60)
    ]
    assert_equals_brute_force(spark, rows, length, max_core_segments=max_core_segments)


@pytest.mark.parametrize(
    ("length", "max_core_segments"), [(1, 256), (40, 256), (40, 3)]
)
def test_interrupted_and_duplicated_periodic_runs_match_brute_force(
    spark, length, max_core_segments
):
    rng = random.Random(length)

    def generate_periodic_run():
        unit = rng.choice(["a", "b", "ab", "abc", "-=ü", "0123456"])
        return unit * rng.randrange(70) + rng.choice(
            ["", "#", generate_text(rng.random(), 3)]
        )

    rows = [
        (n, "".join(generate_periodic_run() for _ in range(rng.randrange(4))))
        for n in range(40)
    ]
    rows += [(40, "q" * length), (41, "r" * 500), (42, f"<{'r' * length}>")]
    assert_equals_brute_force(spark, rows, length, max_core_segments=max_core_segments)


@pytest.mark.parametrize("unit", [b" ", b"ha", b"<td></td>"])
def test_long_periodic_text_produces_few_segments(unit):
    chunk = {"doc_id": [1], "text_hash": [1], "start": [0], "data": [unit * 200_000]}
    assert sum(map(len, _split_into_segments([pa.record_batch(chunk)], 400, 133))) <= 4


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).count() == 0


def test_corpus_repeated_passages_match_brute_force(spark, data_dir):
    rows = queries.read_table(spark, data_dir / "sf0.01", "documents")[
        "doc_id", "text"
    ].collect()
    assert collect_multiset(
        queries.repeated_passages(spark, data_dir / "sf0.01")
    ) == Counter(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_dedup(rows, 400)
    )
