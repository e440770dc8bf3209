import math

import pytest
from pyspark.sql.functions import col, lit

from starmart.llm import quality, queries
from tests.llm.support import generate_text, make_df_with_collisions
from tests.support.frames import collect_multiset, make_df, rows_of

EVIDENCE_SCHEMA = {
    "doc_id": "bigint",
    "host": "string",
    "path": "string",
    "text_hash": "bigint",
    "evidence": "double",
}
PAGES_SCHEMA = {"doc_id": "bigint", "text": "string", "url": "string"}
LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int"}


def compute_combined_scores(spark, site_counts, target_sites):
    """Score one zero-evidence document per target site, given (good, bad) counts per site."""
    observations = [
        (*site, e)
        for site, (n_good, n_bad) in site_counts.items()
        for e in [9.0] * n_good + [-9.0] * n_bad
    ]
    rows = [
        (None, host, path, n, evidence)
        for n, (host, path, evidence) in enumerate(observations)
    ]
    rows += [(n, host, path, -1, 0.0) for n, (host, path) in enumerate(target_sites)]
    scored_df = quality.combine_with_site_priors(
        make_df(spark, EVIDENCE_SCHEMA, rows), base_log_odds=0
    )
    return [
        row.score
        for row in scored_df.filter("doc_id IS NOT NULL").orderBy("doc_id").collect()
    ]


def test_sparse_sites_shrink_towards_parent_prior(spark):
    site_counts = {
        ("good", "a"): (200, 5),
        ("good", "spam"): (1, 30),
        ("bad", "a"): (5, 170),
    }
    site_counts |= {("tiny", "a"): (0, 1)}
    target_sites = [("good", "a"), ("good", "new"), (None, None)]
    target_sites += [("tiny", "a"), ("good", "spam"), ("bad", "a")]
    scores = compute_combined_scores(spark, site_counts, target_sites)
    assert scores == sorted(scores, reverse=True)
    assert (
        scores[0] > 0.9
        and scores[2] == pytest.approx(0.5, abs=0.01)
        and scores[-1] < 0.1
    )


def test_sites_with_similar_rates_shrink_to_global_prior(spark):
    site_counts = {(f"host{n}", "a"): (40 + n % 2, 10) for n in range(8)}
    host0_score, host1_score = compute_combined_scores(
        spark, site_counts, [("host0", "a"), ("host1", "a")]
    )
    assert (
        host0_score
        == pytest.approx(host1_score, abs=1e-4)
        == pytest.approx(0.8, abs=0.01)
    )


def test_site_priors_count_duplicates_once_and_exclude_own_evidence(spark):
    rows = [(n, "copied", "a", 1, -math.log(3)) for n in range(50)]
    rows += [(50, "lone", "a", 2, math.log(3))]
    scored_df = quality.combine_with_site_priors(
        make_df(spark, EVIDENCE_SCHEMA, rows), base_log_odds=0
    )
    rounded_df = scored_df.selectExpr("round(path_rate, 6)", "round(score, 6)")
    assert collect_multiset(rounded_df) == {(0.5, 0.25): 50, (0.5, 0.75): 1}


def test_parses_host_and_path_from_url(spark):
    urls = [
        "https://WWW.Example.org/news/1?x=/y/",
        "http://example.org/page",
        "not a url",
        None,
    ]
    sites_df = make_df(spark, {"url": "string"}, zip(urls)).select(
        *quality.parse_host_and_path(col("url"))
    )
    assert rows_of(sites_df) == [
        ("example.org", "news"),
        ("example.org", ""),
        *[(None, None)] * 2,
    ]


def test_score_quality_handles_edge_case_rows(spark):
    # Deliberately corrupt every fourth text to create low-quality examples.
    texts = [
        generate_text(n, 20 + n).replace(" ", "$$$ " if n % 4 == 0 else " ")
        for n in range(80)
    ]
    rows = [(n, text, f"http://host{n % 3}.example/") for n, text in enumerate(texts)]
    labels = [(n, int(n % 4 > 0)) for n in range(40)] + [(None, 1), (41, None), (1, 1)]
    edge_case_rows = [(None, "no id", None), (100, None, None), (101, "", "")]
    edge_case_rows += [rows[1], (103, generate_text(1, 150_000))]
    docs = make_df_with_collisions(spark, PAGES_SCHEMA, rows + edge_case_rows)
    site_columns = quality.parse_host_and_path(col("url"))
    model = quality.train_quality(docs, make_df(spark, LABELS_SCHEMA, labels))
    scored_rows = quality.score_quality(docs, model, *site_columns).collect()
    assert len(scored_rows) == 85 and all(0 < row.score < 1 for row in scored_rows)
    regular_rows = [row for row in scored_rows if row.doc_id in range(80)]
    assert all((row.score > 0.5) == (row.doc_id % 4 > 0) for row in regular_rows)


def test_empty_input_returns_zero_evidence_and_no_rows(spark):
    empty_df = make_df_with_collisions(spark, PAGES_SCHEMA, [])
    model = quality.train_quality(empty_df, make_df(spark, LABELS_SCHEMA, []))
    assert model.evidence([b"any text"]) == pytest.approx(0)
    assert quality.score_quality(empty_df, model, col("url"), lit("")).count() == 0


def test_error_rates_are_low_on_held_out_documents(spark, data_dir):
    scores_df = queries.quality_scores(spark, data_dir / "sf0.1").filter(
        queries.is_held_out()
    )
    labels_df = queries.read_table(spark, data_dir / "sf0.1", "labels")
    confusion = collect_multiset(scores_df.join(labels_df, "doc_id"), "quality", "kept")
    assert (
        confusion[1, False] < 0.01 * confusion[1, True]
        and confusion[0, True] < 0.1 * confusion[0, False]
    )
