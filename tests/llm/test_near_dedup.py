import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from starmart.llm import queries
from starmart.llm.bag_minhash import compute_signatures
from starmart.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    make_documents,
    reference_connected_components,
    generate_text,
)
from tests.support.frames import collect_multiset


def count_shingles(text):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def brute_force_dedup(rows):
    shingles = {doc_id: count_shingles(text) for doc_id, text in rows}
    edges = [
        (left, right)
        for left, right in combinations(shingles, 2)
        if not shingles[left].keys().isdisjoint(shingles[right])
        and 5 * (shingles[left] & shingles[right]).total()
        >= 4 * (shingles[left] | shingles[right]).total()
    ]
    return {
        (n, cluster_id, n == cluster_id): 1
        for n, cluster_id in reference_connected_components(shingles, edges).items()
    }


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    "weights",
    [([1, 1, 1, 0], [0, 1, 1, 1]), ([3], [7]), ([900, 5, 2, 0], [600, 9, 1, 70])],
)
def test_signature_match_rate_approximates_weighted_jaccard_similarity(weights):
    weights = np.array(weights)
    text_indices, elements = np.nonzero(weights)
    left, right = compute_signatures(
        elements.astype(np.uint64),
        text_indices,
        weights[text_indices, elements],
        2,
        2000,
    )
    expected = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (left == right).mean() == pytest.approx(expected, abs=0.04)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [generate_text(n, 30 * n).encode() for n in range(5)]
    unbatched_signatures = [
        SimilarityConfig().sign([text])[2][0].as_py() for text in texts
    ]
    assert SimilarityConfig().sign(texts)[2].to_pylist() == unbatched_signatures


def test_threshold_is_inclusive_and_repeated_shingles_are_counted(spark):
    words = generate_text(1, 104).split()
    long_text = generate_text(3, 150_000)
    texts = [
        " ".join(words),
        " ".join(words[:84]).upper(),
        " ".join(words[21:]),
        None,
        "",
        " \n",
    ]
    texts += [f"{generate_text(2, 20)} " * 2, f"{generate_text(2, 20)} " * 4]
    texts += ["a b", "A  b", "b a", long_text, f"{long_text} x"]
    cluster_ids = [0, 0, 2, 3, 3, 3, 6, 7, 8, 8, 10, 11, 11]
    result = cluster_near_duplicates(make_documents(spark, enumerate(texts)))
    assert collect_multiset(result) == {
        (n, cluster_id, n == cluster_id): 1 for n, cluster_id in enumerate(cluster_ids)
    }


@pytest.mark.parametrize("block_bytes", [2**18, 1500])
def test_large_clusters_edit_chains_and_boilerplate_match_brute_force(
    spark, block_bytes
):
    rng = random.Random(0)
    texts = [generate_text(1, 100)]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], rng, 2))
    texts += [
        apply_random_edits(generate_text(2, 100), rng, rng.randrange(5))
        for _ in range(120)
    ]
    texts += [
        f"{generate_text(3, 60)} {generate_text(100 + n, rng.randrange(4, 40))}"
        for n in range(120)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result = cluster_near_duplicates(
        make_documents(spark, rows), SimilarityConfig(block_bytes=block_bytes)
    )
    assert collect_multiset(result) == brute_force_dedup(rows)


def test_large_single_pivot_cluster_is_not_split_with_broadcast_disabled(
    spark, no_broadcast
):
    text = generate_text(1, 100)
    rows = [(n, f"{text} {n}" if n < 600 else generate_text(n, 30)) for n in range(900)]
    expected = {(n, 0, n == 0) if n < 600 else (n, n, True): 1 for n in range(900)}
    assert (
        collect_multiset(cluster_near_duplicates(make_documents(spark, rows)))
        == expected
    )


def test_drop_near_duplicates_keeps_one_unchanged_row_per_cluster(spark):
    text = generate_text(1, 200)
    expected_rows = [(1, text), (3, "twice"), (4, None), (None, text), (None, text)]
    docs = make_documents(
        spark, [*expected_rows, (2, f"{text} more"), (2, text), (3, "twice"), (5, "")]
    )
    assert collect_multiset(drop_near_duplicates(docs)) == collect_multiset(
        make_documents(spark, expected_rows)
    )
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0


def test_corpus_clusters_match_brute_force(spark, data_dir):
    rows = queries.read_table(spark, data_dir / "sf0.001", "documents")[
        "doc_id", "text"
    ].collect()
    assert collect_multiset(
        queries.near_duplicates(spark, data_dir / "sf0.001")
    ) == brute_force_dedup(rows)
