"""Toxic span detection and document scoring with a conditional random field (CRF).

The CRF is trained on a bounded sample of labelled documents. Scoring is a single shuffle-free pass
over whole texts: forward-backward computes token marginals, runs of likely toxic tokens become
spans, and logistic regression maps a document's marginals to its score. Text is the only input.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, xxhash64

from starmart.llm.arrays import (
    mark_group_starts,
    to_list_array,
    lengths_to_parent_indices,
    salted_hash,
)
from starmart.llm.batches import map_texts, slice_batches, text_bytes
from starmart.llm.crf import Crf, fit_crf
from starmart.llm.cues import label_tokens
from starmart.llm.fitting import fit_logistic, sigmoid
from starmart.llm.joins import bloom_join
from starmart.llm.letters import CodePointBuffer
from starmart.operators.columns import create_small_df
from starmart.storage.scratch import materialized

THRESHOLD = 0.3
MAX_TRAINING_BYTES = 12 * 2**20
MAX_TRAINING_DOCUMENTS = 20_000
SAMPLE_SHARES = {False: 0.75, True: 0.25}
TRAINING_BATCH_SIZE = 128

# Token features are the word and its prefixes of these lengths, so inflected forms share weights.
STEM_LENGTHS = (7, 6, 5, 4)
CRF_L2_PENALTY = 0.05
SCORE_L2_PENALTY = 0.1
SPAN_MARGINAL_THRESHOLD = 0.5

SCORE_SCHEMA = {"score": "double", "spans": "array<struct<start: int, end: int>>"}


class Tokens:
    """The alphanumeric tokens of a batch of texts, with their hashed features."""

    def __init__(self, texts: Sequence[bytes]):
        buffer = CodePointBuffer(texts)
        starts, ends = buffer.terms()
        self.counts = buffer.per_text(starts)
        self.owners = lengths_to_parent_indices(self.counts)
        stems = (
            salted_hash(buffer.hashes(starts, ends.clip(max=starts + n)), n)
            for n in STEM_LENGTHS
        )
        self.features = np.array([buffer.hashes(starts, ends), *stems])
        self.starts, self.ends = (
            bounds - buffer.offsets[self.owners] for bounds in (starts, ends)
        )
        self.is_first = mark_group_starts(self.owners)

    def marginals(self, crf: Crf) -> np.ndarray:
        """Return the probability that each token is toxic."""
        return crf.marginals(self.features, self.is_first)


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF token tagger and the weights that score a document from its pooled marginals."""

    field: Crf
    score_weights: np.ndarray

    def judge(self, texts: Sequence[bytes]) -> tuple[np.ndarray, pa.ListArray]:
        """Return the toxicity score and toxic spans of each text."""
        tokens = Tokens(texts)
        marginals = tokens.marginals(self.field)
        doc_features = _pool_marginals(marginals, tokens.counts)
        scores = sigmoid(
            doc_features @ self.score_weights[:-1] + self.score_weights[-1]
        )

        in_span = marginals >= SPAN_MARGINAL_THRESHOLD
        continues_span = in_span & np.roll(in_span, 1) & ~tokens.is_first
        is_span_start = in_span & ~continues_span
        is_span_end = in_span & ~np.roll(continues_span, -1)
        bounds = [
            tokens.starts[is_span_start].astype(np.int32),
            tokens.ends[is_span_end].astype(np.int32),
        ]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        return scores, to_list_array(
            spans, np.bincount(tokens.owners[is_span_start], minlength=len(texts))
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_bytes: int = MAX_TRAINING_BYTES,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
) -> ToxicityModel:
    """Train a model on the documents whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    Whole texts are sampled by hash, up to `max_documents` and `max_bytes`. Null ids and labels are
    ignored, and conflicting labels resolve to 1. Training needs both classes; otherwise the model
    finds no spans and scores every text 0.
    """
    texts, doc_labels = _drop_toxic_near_duplicates(
        *_sample_training_data(docs, labels, max_bytes, max_documents)
    )
    batches = [(), *batched(texts, TRAINING_BATCH_SIZE)]
    features, word_ids, doc_indices = _build_vocabulary(batches)
    token_labels = label_tokens(features, word_ids, doc_indices, doc_labels)
    crf = fit_crf(
        features, word_ids, token_labels, mark_group_starts(doc_indices), CRF_L2_PENALTY
    )
    doc_features = np.concatenate(
        [
            _pool_marginals(tokens.marginals(crf), tokens.counts)
            for tokens in map(Tokens, batches)
        ]
    )
    if not token_labels.any():
        return ToxicityModel(crf, np.append(np.zeros(doc_features.shape[1]), -np.inf))
    return ToxicityModel(crf, fit_logistic(doc_features, doc_labels, SCORE_L2_PENALTY))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `keep_columns`, its `score` from 0 to 1, and its toxic `spans`.

    Spans are end-exclusive code point offsets. Null or empty texts have no spans and score like a
    text with no toxic tokens. Rows are scored independently, so null ids and duplicates are kept.
    """
    return map_texts(docs, model.judge, SCORE_SCHEMA, keep_columns)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, unchanged."""

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            scores, _ = model.judge(
                batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
            )
            yield batch.filter(scores < threshold)

    packed_docs = docs.select(
        struct("*").withField("text", lit("")).alias("doc"), "text"
    )
    clean_docs = packed_docs.mapInArrow(filter_batches, packed_docs.schema)
    return clean_docs.select(
        col("doc").withField("text", col("text")).alias("doc")
    ).select("doc.*")


def _pool_marginals(marginals: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Pool each text's marginals into their max and their raw and length-normalized sum of squares.

    Both sums are log-scaled. Squaring stops the small marginals of a long clean text accumulating.
    """
    doc_indices = lengths_to_parent_indices(token_counts)
    max_marginals = np.zeros(len(token_counts))
    np.maximum.at(max_marginals, doc_indices, marginals)
    sum_squares = np.bincount(doc_indices, marginals**2, len(token_counts))
    return np.column_stack(
        [
            max_marginals,
            np.log1p(sum_squares),
            np.log1p(100 * sum_squares / (token_counts + 100)),
        ]
    )


def _build_vocabulary(
    batches: Sequence[Sequence[bytes]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features of each distinct word, and each token's word id and document index."""
    features = np.zeros((len(STEM_LENGTHS) + 1, 0), np.uint64)
    word_ids = []
    token_counts = []
    for tokens in map(Tokens, batches):
        features = np.hstack([features, tokens.features])
        codes, _ = pd.factorize(features[0])
        features = features[:, ~pd.Index(codes).duplicated()]
        word_ids.append(codes[len(codes) - len(tokens.owners) :].astype(np.int32))
        token_counts.append(tokens.counts)
    return (
        features,
        np.concatenate(word_ids),
        lengths_to_parent_indices(np.concatenate(token_counts)).astype(np.int32),
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_bytes: int, max_documents: int
) -> tuple[list[bytes], np.ndarray]:
    doc_labels = labels.groupBy("doc_id").agg(expr("max(int(toxic)) > 0 AS toxic"))
    texts = docs.select("doc_id", text_bytes().alias("text")).withColumn(
        "draw", xxhash64("text")
    )
    labelled_sizes = texts.selectExpr("doc_id", "draw", "length(text) AS size").join(
        doc_labels, "doc_id"
    )
    deduplicated = labelled_sizes.groupBy("draw", "size").agg(
        F.max("toxic").alias("toxic")
    )
    sample_keys = []
    with materialized(deduplicated, "toxicity-examples") as examples:
        for label, fraction in SAMPLE_SHARES.items():
            remaining_bytes, class_examples = fraction * max_bytes, examples.where(
                col("toxic") == label
            )
            for text_hash, size, _ in class_examples.orderBy("draw").take(
                int(fraction * max_documents)
            ):
                if size <= remaining_bytes:
                    remaining_bytes -= size
                    sample_keys.append((text_hash, label))
    sample_keys_df = create_small_df(
        docs.sparkSession, {"draw": "bigint", "toxic": "boolean"}, sample_keys
    )
    sample = (
        bloom_join(texts, sample_keys_df, ["draw"])
        .select("draw", "text", "toxic")
        .distinct()
    )
    rows = sorted(sample.collect())
    return [bytes(row.text) for row in rows], np.array(
        [row.toxic for row in rows], bool
    )


def _drop_toxic_near_duplicates(
    texts: list[bytes], labels: np.ndarray
) -> tuple[list[bytes], np.ndarray]:
    """Drop toxic texts that share a MinHash value with an earlier one.

    Otherwise, every rare word in a cluster of near-duplicates would appear to predict the label.
    """
    toxic_indices = np.flatnonzero(labels)
    signatures = np.zeros((len(toxic_indices), 2), np.uint64)
    for row, doc_index in enumerate(toxic_indices):
        shingles, _ = CodePointBuffer([texts[doc_index]]).shingles(3)
        signatures[row] = [
            salted_hash(shingles, salt).min(initial=2**64 - 1) for salt in range(2)
        ]
    keep_mask = np.ones(len(texts), bool)
    keep_mask[toxic_indices] = ~(
        pd.Index(signatures[:, 0]).duplicated()
        | pd.Index(signatures[:, 1]).duplicated()
    )
    return list(compress(texts, keep_mask)), labels[keep_mask]
