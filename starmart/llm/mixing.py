"""Resample a corpus to target weights over a domain, language and source hierarchy.

The token budget is allocated top-down by weight. Each leaf is capped at a maximum number of epochs,
so a node may not fill its allocation. The shortfall is redistributed to its siblings first, and
only the remainder to its parent's siblings. Each leaf is sampled with a seeded shuffle per epoch
until its budget is exhausted. Sampling decisions shuffle only ids and token counts, not text.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from starmart.operators.lookup import join_dimension
from starmart.storage.scratch import materialize

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a mixture.

    Weights are normalized across sibling nodes that have data. Unlisted and null names use
    `default_weight`, and a weight of 0 excludes the whole subtree. Sources missing from
    `domain_of` are assigned to `default_domain`. `total_tokens` defaults to the token count of
    the corpus.
    """

    domain_of: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    default_domain: str = "web"
    default_weight: float = 1.0
    total_tokens: int | None = None
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        if (
            min(*weights, self.default_weight, self.max_epochs, self.total_tokens or 0)
            < 0
        ):
            raise ValueError("weights, epochs and tokens cannot be negative")

    @property
    def weights(self) -> dict[str, Mapping[str, float]]:
        """The configured weights, keyed by hierarchy level."""
        return dict(
            zip(
                LEVELS,
                (self.domain_weights, self.language_weights, self.source_weights),
            )
        )


def word_count() -> Column:
    """Count the whitespace-separated words in `text`. This is the default token count."""
    return regexp_count("text", lit(r"\S+"))


def plan_budgets(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return `n_docs`, `n_tokens` and `budget` for each (`domain`, `lang`, `source`) leaf."""
    return _allocate_budgets(_with_token_counts(docs, config, tokens), config).drop(
        "leaf"
    )


def build_mixture_schedule(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and `epoch`, with its `doc_id`, leaf and `n_tokens`.

    `draw` gives the read order within a leaf and epoch. See `mix_sources`.
    """
    samples = _explode_epochs(docs, config, tokens).withColumn(
        "draw", _sampling_hash(config, "epoch")
    )
    return samples.select("doc_id", *LEVELS, "n_tokens", "epoch", "draw")


def mix_sources(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return each row of `docs` unchanged, once per epoch in which it is sampled.

    `tokens` is the per-row token count and defaults to the word count. Documents are never
    truncated: a leaf's last document is included if its midpoint is within the budget. Rows with
    no tokens, such as null or empty texts, are never sampled. A null language or source forms a
    regular leaf. Rows with the same id and text are included or excluded together. If the corpus
    cannot fill the budget, every leaf with a positive weight is sampled for `max_epochs` epochs.
    """
    return _explode_epochs(docs, config, tokens).select("doc.*")


def _with_token_counts(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None
) -> DataFrame:
    domain = _lookup_or_default(config.domain_of, col("source"), config.default_domain)
    rows = docs.select(
        struct("*").alias("doc"),
        "doc_id",
        xxhash64("doc_id", "text").alias("identity"),
        domain.alias("domain"),
        "lang",
        "source",
        greatest(word_count() if tokens is None else tokens, lit(0)).alias("n_tokens"),
    )
    leaf_key = xxhash64(to_json(struct(*LEVELS)))
    return rows.withColumns(
        {"leaf": leaf_key, "n_tokens": col("n_tokens").cast("bigint")}
    )


def _lookup_or_default(
    mapping: Mapping[str, str | float], key: Column, default: str | float
) -> Column:
    if not mapping:
        return lit(default)
    map_col = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return coalesce(try_element_at(map_col, key), lit(default))


def _sampling_hash(config: MixtureConfig, epoch_col: str) -> Column:
    return xxhash64(lit(config.seed), col(epoch_col).cast("int"), "identity")


def _allocate_budgets(token_counts: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate the token budget level by level, aggregating each level's nodes from the leaves."""
    aggregates = count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    leaves = materialize(
        token_counts.groupBy("leaf", *LEVELS).agg(*aggregates), "mixture-leaves"
    )
    weights = [
        _lookup_or_default(level_weights, col(level), float(config.default_weight))
        for level, level_weights in config.weights.items()
    ]
    capacity = when(least(*weights) > 0, col("n_tokens") * float(config.max_epochs))
    eligible_leaves = leaves.withColumn("supply", capacity).filter("supply > 0")
    total_budget = config.total_tokens
    if total_budget is None:
        total_budget = leaves.agg(F.sum("n_tokens")).first()[0] or 0

    allocations = None
    for depth, weight in enumerate(weights, 1):
        nodes = eligible_leaves.groupBy(*LEVELS[:depth]).agg(
            F.sum("supply").alias("supply")
        )
        nodes = nodes.withColumns(
            {"node": _node_key(depth), "parent": _node_key(depth - 1), "w": weight}
        )
        if allocations is None:
            allocations = _allocate_to_children(
                nodes.withColumn("funds", lit(float(total_budget)))
            )
        else:
            allocations = _allocate_to_children(
                nodes.join(allocations.toDF("parent", "funds"), "parent")
            )
    leaf_budgets = leaves.withColumn("node", _node_key(len(LEVELS))).join(
        allocations, "node", "left"
    )
    return leaf_budgets.selectExpr(
        *leaves.columns, "bigint(round(coalesce(share, 0))) AS budget"
    )


def _node_key(depth: int) -> Column:
    return to_json(struct(*LEVELS[:depth])) if depth else lit("root")


def _allocate_to_children(children: DataFrame) -> DataFrame:
    """Return each `node` with its weighted `share` of the parent's budget, capped at its `supply`.

    This is weighted max-min fair allocation (water-filling). Children are sorted by supply per
    unit of weight, and `rate` is the remaining budget divided by the remaining weight. The rate
    rises while children are capped and falls afterwards, so its maximum is the fair rate.
    """
    parent_window = Window.partitionBy("parent")
    ordered_window = parent_window.orderBy(col("supply") / col("w"), "node")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_budget = (
        col("funds") - F.sum("supply").over(running_window) + col("supply")
    )
    remaining_weight = (
        F.sum("w").over(parent_window) - F.sum("w").over(running_window) + col("w")
    )
    with_rate = children.withColumn(
        "rate", remaining_budget / greatest(remaining_weight, "w")
    )
    share = least("supply", col("w") * F.max("rate").over(parent_window))
    return with_rate.select("node", share.alias("share"))


def _explode_epochs(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None
) -> DataFrame:
    docs_with_counts = _with_token_counts(docs, config, tokens)
    sizes = materialize(
        docs_with_counts.select("leaf", *LEVELS, "identity", "n_tokens"),
        "mixture-sizes",
    )
    plan = (
        _allocate_budgets(sizes, config)
        .filter("budget > 0")
        .selectExpr(
            "leaf",
            "int(budget DIV n_tokens) AS full_epochs",
            "budget % n_tokens AS rest",
            "int(ceil(log2(n_docs + 1) / 2)) AS range_bits",
        )
    )
    plan = materialize(plan, "mixture-plan")
    cutoffs = _find_partial_epoch_cutoffs(
        join_dimension(sizes, plan, "leaf", ["identity"]), config
    )
    plan = materialize(plan.join(cutoffs, "leaf", "left"), "mixture-ends")

    in_partial_epoch = coalesce(
        _sampling_hash(config, "full_epochs") <= col("last_draw"), lit(False)
    )
    n_epochs = col("full_epochs") + in_partial_epoch.cast("int")
    epochs = when(
        (n_epochs > 0) & (col("n_tokens") > 0), sequence(lit(0), n_epochs - 1)
    )
    docs_with_plan = join_dimension(
        docs_with_counts, plan, "leaf", ["identity"], probe=sizes
    )
    return docs_with_plan.withColumn("epoch", explode(epochs))


def _find_partial_epoch_cutoffs(
    sizes_with_plan: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return the sampling hash (`last_draw`) at which each leaf's partial epoch ends.

    A leaf's n hashes are bucketed into about sqrt(n) ranges. Per-range token totals identify the
    range where the budget runs out, so only that range has to be sorted.
    """
    hashed = (
        sizes_with_plan.filter("rest > 0")
        .withColumn("draw", _sampling_hash(config, "full_epochs"))
        .withColumn("range_start", expr("draw & shiftleft(-1L, 64 - range_bits)"))
    )
    range_totals = hashed.groupBy("leaf", "rest", "range_start").agg(
        F.sum("n_tokens").alias("n")
    )
    running_sum_sql = "sum(n) OVER (PARTITION BY leaf ORDER BY {})"
    cutoff_ranges = range_totals.selectExpr(
        "leaf",
        "range_start",
        "n",
        f"rest - {running_sum_sql.format('range_start')} + n AS room",
    ).filter("room > 0 AND room <= n")
    cutoff_candidates = (
        hashed.join(cutoff_ranges.drop("n"), ["leaf", "range_start"])
        .groupBy("leaf", "room", "draw")
        .agg(F.sum("n_tokens").alias("n"))
        .selectExpr(
            "leaf", "draw", f"{running_sum_sql.format('draw')} - n / 2 <= room AS fits"
        )
    )
    last_draw = expr("coalesce(min(IF(fits, NULL, draw)) - 1, max(draw)) AS last_draw")
    return cutoff_candidates.groupBy("leaf").agg(last_draw)
