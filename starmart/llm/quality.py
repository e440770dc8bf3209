"""Score document quality from text features and per-site priors.

A classifier maps text features to a log-likelihood ratio (`evidence`), which is combined with a
prior: the rate of good documents on the same host and path. That rate is a beta-binomial posterior
shrunk towards the host rate, which is in turn shrunk towards the corpus rate. Shrinkage strength
is estimated from the between-site variance, so sites have no effect if they carry no signal.
The rates are computed over all documents with grouped sums.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
    try_parse_url,
    xxhash64,
)

from starmart.llm.arrays import (
    count_distinct_per_list,
    to_list_array,
    lengths_to_parent_indices,
)
from starmart.llm.batches import map_texts
from starmart.llm.fitting import fit_logistic
from starmart.llm.joins import bloom_join
from starmart.llm.letters import DIGIT, SYMBOL, UPPER, CodePointBuffer
from starmart.operators.lookup import join_dimension
from starmart.storage.scratch import materialize

THRESHOLD = 0.5
MAX_TRAINING_DOCUMENTS = 30_000
L2_PENALTY = 0.3

# Each feature is expanded into a piecewise linear basis with knots at these quantiles.
KNOT_QUANTILES = (0, 0.01, 0.03, 0.06, 0.12, 0.3, 0.7, 0.88, 0.94, 0.97, 0.99, 1)
N_FEATURES = 10

# Bounds on the strength of the parent level's prior, as a pseudo-count of documents.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e6


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression on text features, with the base log-odds of its training labels."""

    knots: np.ndarray
    weights: np.ndarray
    base_log_odds: float

    def evidence(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's log-likelihood ratio of good versus bad quality."""
        log_odds = (
            _piecewise_linear_basis(extract_features(texts), self.knots)
            @ self.weights[:-1]
            + self.weights[-1]
        )
        return log_odds - self.base_log_odds


def extract_features(texts: Sequence[bytes]) -> np.ndarray:
    """Return one row of length, character class, word and repetition features per text."""
    chars = CodePointBuffer(texts)
    (starts, ends), (line_starts, line_ends) = chars.words(), chars.lines()
    n_words = chars.per_text(starts)
    n_lines = chars.per_text(line_starts)
    n_chars = np.diff(chars.offsets)
    text_indices = lengths_to_parent_indices(n_words)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)) / n_words.clip(min=1)

    def duplicate_fraction(
        hashes: np.ndarray, parent_indices: np.ndarray
    ) -> np.ndarray:
        _, distinct_hash_parents, counts = count_distinct_per_list(
            hashes, parent_indices
        )
        n_total = np.bincount(parent_indices, minlength=len(texts))
        return np.bincount(
            distinct_hash_parents, counts - 1, len(texts)
        ) / n_total.clip(min=1)

    char_class_positions = (
        np.flatnonzero(chars.kinds == kind) for kind in (UPPER, DIGIT, SYMBOL)
    )
    return np.column_stack(
        [
            np.log1p(n_words),
            *(
                chars.per_text(positions) / n_chars
                for positions in char_class_positions
            ),
            np.log1p(mean_per_word(ends - starts)),
            mean_per_word(ends - starts <= 3),
            mean_per_word(chars.kinds[ends - 1] == SYMBOL),
            duplicate_fraction(chars.hashes(starts, ends), text_indices),
            duplicate_fraction(*chars.shingles(3)),
            duplicate_fraction(
                chars.hashes(line_starts, line_ends), lengths_to_parent_indices(n_lines)
            ),
        ]
    )


def train_quality(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> QualityModel:
    """Fit the classifier on up to `max_documents` documents with a 0/1 `quality` in `labels`.

    Documents are sampled by hash, and their features, not their texts, are collected to the
    driver. Null ids and labels are ignored, and conflicting labels resolve to 1. With no training
    examples, the model returns zero evidence for every text.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg(expr("max(int(quality)) > 0 AS good")).dropna()
    )
    matched = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    matched = matched.withColumn(
        "doc_id", col("doc_id").cast(docs.schema["doc_id"].dataType)
    )
    sample = materialize(
        matched.orderBy(xxhash64("doc_id")).limit(max_documents), "examples"
    )

    def featurize_batch(texts: Sequence[bytes]) -> list:
        return [
            to_list_array(
                extract_features(texts).ravel(), np.full(len(texts), N_FEATURES)
            )
        ]

    texts = bloom_join(docs.select("doc_id", "text"), sample, ["doc_id"])
    featurized = map_texts(
        texts, featurize_batch, {"measures": "array<double>"}, ["doc_id", "good"]
    )
    one_per_id = featurized.groupBy("doc_id", "good").agg(
        F.min("measures").alias("measures")
    )
    rows = sorted(one_per_id.collect())
    features = np.array([row.measures for row in rows]).reshape(-1, N_FEATURES)
    is_good = np.array([row.good for row in rows], bool)
    knots = np.quantile(
        features if rows else np.zeros((1, N_FEATURES)), KNOT_QUANTILES, axis=0
    )
    weights = fit_logistic(
        _piecewise_linear_basis(features, knots), is_good, L2_PENALTY
    )
    return QualityModel(
        knots, weights, math.log((is_good.sum() + 0.5) / ((~is_good).sum() + 0.5))
    )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's lowercased host without `www.`, and the first directory of its path."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return host, regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame, model: QualityModel, host: Column, path: Column
) -> DataFrame:
    """Compute the evidence for each row's full text and apply `combine_with_site_priors`.

    Null and empty texts are scored as texts with no words.
    """
    with_site = docs.select("doc_id", host.alias("host"), path.alias("path"), "text")
    with_site = with_site.withColumn("text_hash", xxhash64("text"))
    keep_cols = ["doc_id", "host", "path", "text_hash"]
    with_evidence = map_texts(
        with_site,
        lambda texts: [model.evidence(texts)],
        {"evidence": "double"},
        keep_cols,
    )
    return combine_with_site_priors(
        materialize(with_evidence, "quality-evidence"), model.base_log_odds
    )


def combine_with_site_priors(df: DataFrame, base_log_odds: float) -> DataFrame:
    """Score rows of `doc_id`, `host`, `path`, `text_hash` and `evidence`.

    `text_score` is the probability of good quality given the text alone. `host_rate` and
    `path_rate` are leave-one-out posterior rates of good documents, and `score` combines
    `path_rate` with the evidence. Duplicate texts on a path, including duplicate rows, count once
    towards the rates. A null host or path forms a regular group, and null ids pass through.
    """
    scored = df.withColumns(
        {
            "text_score": expr(f"1 / (1 + exp(-evidence - ({base_log_odds}D)))"),
            "host_key": xxhash64("host"),
            "path_key": xxhash64(to_json(struct("host", "path"))),
        }
    )
    distinct_texts = scored.groupBy("host_key", "path_key", "text_hash").agg(
        expr("max(text_score) AS p")
    )
    aggregates = expr("count(*) AS n"), expr("sum(p) AS k")
    path_stats = materialize(
        distinct_texts.groupBy("host_key", "path_key").agg(*aggregates), "quality-paths"
    )
    host_stats = path_stats.groupBy("host_key").agg(
        expr("sum(n) AS host_n"), expr("sum(k) AS host_k")
    )
    total_n, total_k = path_stats.agg(F.sum("n"), F.sum("k")).first()
    corpus_rate = lit(((total_k or 0) + 0.5) / ((total_n or 0) + 1))

    n, k, host_n, host_k, text_score = map(
        col, ("n", "k", "host_n", "host_k", "text_score")
    )
    site_stats = materialize(
        path_stats.join(host_stats, "host_key").drop("host_key"), "quality-sites"
    )
    host_strength = _estimate_prior_strength(
        host_stats, host_n, host_k, lit(total_n), corpus_rate
    )
    path_strength = _estimate_prior_strength(
        site_stats, n, k, host_n, (host_k + 0.5) / (host_n + 1)
    )
    host_rate = _posterior_mean(
        host_k - text_score, host_n - 1, corpus_rate, host_strength
    )
    return (
        join_dimension(scored, site_stats, "path_key", ["doc_id", "text_hash"])
        .withColumn("host_rate", host_rate)
        .withColumn(
            "path_rate",
            _posterior_mean(k - text_score, n - 1, col("host_rate"), path_strength),
        )
        .withColumn(
            "score", expr("path_rate / (path_rate + (1 - path_rate) * exp(-evidence))")
        )
        .select(
            "doc_id", "host", "path", "text_score", "host_rate", "path_rate", "score"
        )
    )


def _posterior_mean(k: Column, n: Column, prior: Column, strength: float) -> Column:
    return (k + strength * prior) / (n + strength)


def _estimate_prior_strength(
    site_stats: DataFrame, n: Column, k: Column, parent_n: Column, rate: Column
) -> float:
    """Estimate the prior strength (pseudo-count) of the parent `rate` by the method of moments.

    Sampling noise alone gives site rates a variance of rate * (1 - rate) / n. Any excess variance
    measures the within-site correlation, which equals 1 / (strength + 1).
    """
    dof_correction = 1 - n / parent_n
    variance = rate * (1 - rate)
    excess_variance = n * (k / n - rate) ** 2 - variance * dof_correction
    sums = (
        site_stats.filter(n < parent_n)
        .agg(F.sum(excess_variance), F.sum(variance * dof_correction * (n - 1)))
        .first()
    )
    if not sums[1] or sums[0] <= 0:
        return MAX_STRENGTH
    return min(max(sums[1] / sums[0] - 1, MIN_STRENGTH), MAX_STRENGTH)


def _piecewise_linear_basis(measures: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Encode each feature as its position within each knot interval, clipped to [-0.5, 0.5]."""
    widths = np.diff(knots, axis=0).clip(min=1e-3)
    basis = ((measures[:, None, :] - knots[:-1]) / widths).clip(0, 1) - 0.5
    return basis.reshape(len(measures), widths.size)
