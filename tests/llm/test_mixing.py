from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import length

from starmart.llm import queries
from starmart.llm.mixing import (
    MixtureConfig,
    mix_sources,
    build_mixture_schedule,
    plan_budgets,
)
from tests.llm.support import make_df_with_collisions
from tests.support.frames import collect_multiset

CORPUS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}
RECIPE = MixtureConfig(domain_of={"novels": "books", "poems": "books"}, max_epochs=1)


def make_corpus(spark, sizes_by_leaf):
    """Build documents with the given word counts for each (language, source) leaf."""
    rows = [
        ("w " * size, *leaf) for leaf, sizes in sizes_by_leaf.items() for size in sizes
    ]
    return make_df_with_collisions(
        spark, CORPUS_SCHEMA, [(n, *row) for n, row in enumerate(rows)]
    )


@pytest.mark.parametrize(
    ("total", "budgets"),
    [
        (80, [10, 10, 20, 40]),
        (400, [10, 90, 100, 200]),
        (1000, [10, 200, 290, 500]),
        (2000, [10, 200, 300, 1490]),
        (9000, [10, 200, 300, 5000]),
    ],
)
def test_unused_budget_is_reallocated_to_siblings_before_ancestors(
    spark, total, budgets
):
    sizes_by_leaf = {
        ("en", "poems"): [10],
        ("en", "novels"): [200],
        ("fr", "novels"): [300],
    }
    sizes_by_leaf |= {("en", "crawl"): [5000]}
    plan_df = plan_budgets(
        make_corpus(spark, sizes_by_leaf), replace(RECIPE, total_tokens=total)
    )
    actual = {(row.lang, row.source): row.budget for row in plan_df.collect()}
    assert actual == dict(zip(sizes_by_leaf, budgets))


def test_leaf_schedule_is_seeded_epoch_order_truncated_at_token_budget(spark):
    sizes = [1 + n % 17 for n in range(600)]
    docs = make_corpus(spark, {("en", "crawl"): sizes})
    config = MixtureConfig(max_epochs=3, seed=5)
    full_schedule_df = build_mixture_schedule(docs, replace(config, total_tokens=10**9))
    sorted_rows = full_schedule_df.orderBy("epoch", "draw").collect()
    assert [row.doc_id for row in sorted_rows[:600]] != [
        row.doc_id for row in sorted_rows[600:1200]
    ]
    token_budget = int(1.4 * sum(sizes))
    cumulative_tokens = 0
    expected_prefix = Counter()
    for row in sorted_rows:
        expected_prefix[tuple(row)] += (
            cumulative_tokens + row.n_tokens / 2 <= token_budget
        )
        cumulative_tokens += row.n_tokens
    config = replace(config, total_tokens=token_budget)
    assert (
        collect_multiset(build_mixture_schedule(docs.repartition(7), config))
        == +expected_prefix
    )
    assert collect_multiset(mix_sources(docs, config)) != collect_multiset(
        mix_sources(docs, replace(config, seed=6))
    )


def test_mixing_handles_edge_case_rows_and_zero_weight_domains(spark, no_broadcast):
    included_rows = [
        (1, "a b", None, None),
        (None, "c", "en", None),
        *[(2, "w " * 200_000, None, "x")] * 2,
    ]
    excluded_rows = [
        (3, None, "en", "x"),
        (4, " ", None, "x"),
        (5, "left out", "en", "novels"),
    ]
    config = replace(
        RECIPE, domain_weights={"books": 0}, max_epochs=2, total_tokens=10**7
    )
    mixed_df = mix_sources(
        make_df_with_collisions(spark, CORPUS_SCHEMA, included_rows + excluded_rows),
        config,
    )
    assert collect_multiset(mixed_df) == collect_multiset(
        make_df_with_collisions(spark, CORPUS_SCHEMA, included_rows * 2)
    )
    assert mix_sources(make_corpus(spark, {}), RECIPE).count() == 0


def test_plan_budgets_accepts_custom_token_count_expression(spark):
    plan_df = plan_budgets(
        make_corpus(spark, {("en", "crawl"): [3, 4]}), RECIPE, length("text")
    )
    assert set(collect_multiset(plan_df, "n_docs", "n_tokens", "budget")) == {
        (2, 14, 14)
    }


def test_config_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureConfig(language_weights={"en": -1})


def test_corpus_mixture_matches_domain_weights(spark, data_dir):
    mixture_df = queries.source_mixture(spark, data_dir / "sf0.1")
    token_counts = dict(mixture_df.groupBy("domain").sum("n_tokens").collect())
    percentages = {
        domain: 100 * count / sum(token_counts.values())
        for domain, count in token_counts.items()
    }
    assert percentages == pytest.approx(queries.MIXTURE_CONFIG.domain_weights, abs=0.5)
