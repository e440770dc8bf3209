"""Derive token-level labels from document-level labels.

A cue is a word feature, such as a stem, that is predictive of positive documents. A token is
labelled positive if it matches a cue and occurs in a positive document.
"""

import numpy as np
import pandas as pd

from starmart.llm.arrays import mark_group_starts

# Number of distinct cue words needed to fully cover a positive document.
CUES_PER_DOCUMENT = 3
MIN_GAIN = 3

# A precise, statistically significant cue is accepted even if other cues cover its documents.
MIN_PRECISION = 0.8
MAX_P_VALUE = 1e-5


def label_tokens(
    features: np.ndarray, word_ids: np.ndarray, doc_ids: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return a mask of the tokens that match a cue and occur in a positive document.

    `features` has one column of hashes per word. `word_ids` maps each token to its column and
    `doc_ids` to its document. `labels` marks the positive documents.
    """
    if labels.all() or not labels.any():
        return np.zeros(len(doc_ids), bool)
    pairs = np.sort(word_ids * np.int64(len(labels)) + doc_ids)
    distinct_pairs = np.divmod(pairs[mark_group_starts(pairs)], len(labels))
    occurrences = pd.concat(
        _count_cue_occurrences(row, *distinct_pairs, labels) for row in features
    )
    has_cue = np.isin(features, _select_cues(occurrences, labels)).any(axis=0)
    return has_cue[word_ids] & labels[doc_ids]


def _count_cue_occurrences(
    feature: np.ndarray, word_ids: np.ndarray, doc_ids: np.ndarray, labels: np.ndarray
) -> pd.DataFrame:
    """Count the distinct words that match each candidate cue in each document."""
    codes, cues = pd.factorize(feature)
    pairs, n_words = np.unique(
        codes[word_ids] * len(labels) + doc_ids, return_counts=True
    )
    codes, doc_ids = np.divmod(pairs, len(labels))
    n_positive = np.bincount(codes, labels[doc_ids])
    idx = np.flatnonzero(
        ((n_positive >= 2) & (2 * n_positive >= np.bincount(codes)))[codes]
    )
    return pd.DataFrame(
        {"cue": cues[codes[idx]], "owner": doc_ids[idx], "words": n_words[idx]}
    )


def _select_cues(occurrences: pd.DataFrame, labels: np.ndarray) -> np.ndarray:
    """Greedily select cues by coverage gain minus false-positive cost, then add significant ones."""
    codes, cues = pd.factorize(occurrences["cue"].to_numpy())
    doc_ids = occurrences["owner"].to_numpy()
    n_words = occurrences["words"].to_numpy()
    is_positive = labels[doc_ids]
    positive_rate = labels.mean()
    false_positives = np.bincount(
        codes, np.minimum(n_words, CUES_PER_DOCUMENT) * ~is_positive
    )
    costs = false_positives * max(1.0, 4 * positive_rate / (1 - positive_rate))

    is_selected = np.zeros(len(cues), bool)
    n_needed = CUES_PER_DOCUMENT * labels
    while len(cues):
        gains = (
            np.bincount(
                codes, np.minimum(n_words, n_needed[doc_ids]) * ~is_selected[codes]
            )
            - costs
        )
        if gains[best := gains.argmax()] < MIN_GAIN:
            break
        is_selected[best], matches = True, codes == best
        n_needed[doc_ids[matches]] = np.maximum(
            n_needed[doc_ids[matches]] - n_words[matches], 0
        )

    n_positive = np.bincount(codes, is_positive)
    n_total = np.bincount(codes)
    log_p_bound = n_positive * np.log(positive_rate) + (n_total - n_positive) * np.log(
        n_total
    )
    is_significant = (n_positive >= MIN_PRECISION * n_total) & (
        log_p_bound <= np.log(MAX_P_VALUE)
    )
    return cues[is_selected | is_significant]
