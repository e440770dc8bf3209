import random

import numpy as np
import pytest

from starmart.llm import fingerprints
from tests.llm.support import make_documents, make_df_with_collisions
from tests.support.frames import rows_of

VERSIONS_SCHEMA = {"doc_id": "bigint", "text": "string", "later": "string"}


def lines(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def compute_digests(text):
    return set(
        np.array(fingerprints.paragraph_digests(text.encode()), np.uint64).view(
            np.int64
        )
    )


def compute_changes(spark, rows):
    versions_df = make_df_with_collisions(spark, VERSIONS_SCHEMA, rows)
    return fingerprints.compare_versions(versions_df, {"change": "later"}).orderBy(
        "doc_id"
    )


def test_peeling_recovers_exact_paragraph_diff(spark):
    rng = random.Random(0)
    sizes = [*range(40), 300, 20_000]
    rows = [
        (n, *(lines(rng.choices(range(2 * n), k=n)) for _ in range(2))) for n in sizes
    ]
    results = compute_changes(spark, rows).collect()
    for (_, old, new), row in zip(rows, results, strict=True):
        before = compute_digests(old)
        after = compute_digests(new)
        assert row.change.removed == sorted(before - after)
        assert row.change.added == sorted(after - before)
        jaccard_distance = len(before ^ after) / (len(before | after) or 1)
        assert row.change.likeness == pytest.approx(1 - jaccard_distance)
    assert (
        results[1].change.n_cells == fingerprints.N_CELLS < results[-1].change.n_cells
    )
    assert len({len(row.fingerprint) for row in results}) == 1


def test_similarity_handles_nulls_blank_lines_reordering_and_duplicates(spark):
    rows = [(None, "a", None), (1, None, " \n"), (2, "a\n\n b \r\n", "b\na")]
    rows += [(3, "a\na", "a")] * 2
    expected = [(None, 0.0), (1, 1.0), (2, 1.0), (3, 0.5), (3, 0.5)]
    assert (
        rows_of(compute_changes(spark, rows), "doc_id", "change.likeness") == expected
    )
    assert compute_changes(spark, []).count() == 0


def test_stored_fingerprints_recover_small_diff_in_long_text(spark):
    texts = [lines(range(5000)), lines(range(1, 5001)), lines(range(900, 5000))]
    stored_df = fingerprints.fingerprint(
        make_documents(spark, enumerate(texts))
    ).orderBy("doc_id")
    baseline, similar, dissimilar = (row.fingerprint for row in stored_df.collect())
    larger_fingerprint = fingerprints.fingerprint(
        make_documents(spark, [(0, texts[0])]), n_cells=96
    ).first()[1]
    pairs = [
        (n, baseline, other)
        for n, other in enumerate(
            [similar, baseline, dissimilar, None, larger_fingerprint]
        )
    ]
    pairs_df = make_df_with_collisions(spark, VERSIONS_SCHEMA, pairs)
    changes_df = fingerprints.compare_fingerprints(pairs_df, "text", "later")
    small_diff, empty_diff, *undecodable = (
        row.change for row in changes_df.orderBy("doc_id").collect()
    )
    assert (set(small_diff.removed), set(small_diff.added)) == (
        compute_digests(lines([0])),
        compute_digests(lines([5000])),
    )
    assert (small_diff.likeness, empty_diff.likeness) == (pytest.approx(4999 / 5001), 1)
    assert undecodable == [None] * 3
