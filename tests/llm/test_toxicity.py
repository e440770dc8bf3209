import random
from itertools import product

import numpy as np
import pytest

from starmart.llm import crf, queries, toxicity
from tests.llm.support import make_documents, generate_text
from tests.support.frames import collect_multiset, make_df, physical_plan

LABELS_SCHEMA = {"doc_id": "bigint", "toxic": "int"}

# These insults are made up for the test.
INSULTS = ("grumbulon", "grumbulas", "grumbuli", "snarf", "wretchix")


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    for insult in rng.sample(INSULTS, 2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 60))
        for n in range(300)
    ]
    rows += [rows[0], (None, "no id"), (300, None), (301, "")]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (300, 0),
        (301, None),
        (None, 1),
        (1, 0),
    ]
    return toxicity.train_toxicity(
        make_documents(spark, rows), make_df(spark, LABELS_SCHEMA, labels)
    )


@pytest.mark.parametrize("block_tokens", [1, 3, 64])
def test_forward_backward_matches_sum_over_all_tag_sequences(monkeypatch, block_tokens):
    monkeypatch.setattr(crf, "BLOCK_TOKENS", block_tokens)
    scores = np.random.default_rng(0).normal(-1, 3, 10)
    coupling = 2.5
    is_first = np.isin(np.arange(10), [0, 4, 5])
    tag_sequences = np.array(list(product([0, 1], repeat=10)))
    pair_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1]) @ ~is_first[1:]
    weights = np.exp(tag_sequences @ scores + coupling * pair_counts)
    log_partition, marginals, expected_pairs = crf.forward_backward(
        scores, coupling, is_first
    )
    assert log_partition == pytest.approx(np.log(weights.sum()))
    assert marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert expected_pairs == pytest.approx(weights @ pair_counts / weights.sum())


def test_crf_learns_tags_that_depend_on_adjacent_words():
    words = np.tile(np.array([1, 7, 8, 2, 3, 8, 4, 5], np.uint64), 50)
    tags = np.tile(np.isin(range(8), [1, 2]), 50)
    is_first = np.arange(400) % 8 == 0
    crf_model = crf.fit_crf(
        np.arange(9, dtype=np.uint64)[None], words, tags, is_first, ridge=0.05
    )
    assert ((crf_model.marginals(words[None], is_first) > 0.5) == tags).all()


def test_spans_locate_insults_even_at_end_of_long_text(spark, model):
    long_text = generate_text(1000, 200_000)
    toxic_text = f"{long_text} snarf ba grumbuli ke snarf"
    docs = make_documents(
        spark, [(1, "😀 bake SNARF, wretchix! limo"), (2, long_text), (3, toxic_text)]
    )
    scored_by_id = {
        row.doc_id: row for row in toxicity.score_toxicity(docs, model).collect()
    }
    assert [tuple(span) for span in scored_by_id[1].spans] == [(7, 22)]
    assert [toxic_text[start:end] for start, end in scored_by_id[3].spans] == [
        "snarf",
        "grumbuli",
        "snarf",
    ]
    assert (
        min(scored_by_id[1].score, scored_by_id[3].score)
        > toxicity.THRESHOLD
        > scored_by_id[2].score
    )


def test_drop_toxic_removes_toxic_rows_and_preserves_clean_rows(spark, model):
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "bake"),
        (3, generate_text(500, 80)),
        (3, generate_text(500, 80)),
    ]
    docs = make_documents(
        spark,
        [*clean_rows, (4, generate_toxic_text(501)), (None, generate_toxic_text(502))],
    )
    assert collect_multiset(toxicity.drop_toxic(docs, model)) == collect_multiset(
        make_documents(spark, clean_rows)
    )
    assert toxicity.drop_toxic(make_documents(spark, []), model).count() == 0


@pytest.mark.parametrize("marks", [[], [(1, 0), (2, 0)], [(1, 1)]])
def test_model_trained_without_both_classes_drops_no_rows(spark, marks):
    docs = make_documents(spark, [(1, "snarf snarf"), (2, None)])
    degenerate_model = toxicity.train_toxicity(
        docs, make_df(spark, LABELS_SCHEMA, marks)
    )
    assert toxicity.drop_toxic(docs, degenerate_model).count() == 2


def test_error_rates_are_low_on_held_out_documents(spark, data_dir):
    scores_df = queries.toxicity_scores(spark, data_dir / "sf0.1")
    labels_df = queries.read_table(spark, data_dir / "sf0.1", "labels")
    confusion = collect_multiset(
        scores_df.filter("held_out").join(labels_df, "doc_id"), "toxic", "predicted"
    )
    assert confusion[1, 1] > 0.8 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[0, 1] < 0.02 * confusion[0, 0]
    assert "Exchange" not in physical_plan(scores_df)
