"""Linear-chain conditional random field (CRF) that tags tokens as inside or outside a span.

With binary tags, the score of a tag sequence is the sum of the feature weights of its inside
tokens, plus a transition weight (`coupling`) for each adjacent pair of inside tokens. Sequences are
batched by concatenating them into one chain, with no transition weight across their boundaries.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from starmart.llm.fitting import minimize, sigmoid

BLOCK_TOKENS = 64
MAX_LOG_ODDS = 50


@dataclass(frozen=True)
class Crf:
    """Fitted CRF. `weights` has one entry per hash in `keys`, then a zero for unknown features."""

    keys: pd.Index
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Return the probability that each token (a column of feature hashes) is inside a span."""
        scores = self.bias + sum(
            self.weights[self.keys.get_indexer(row)] for row in features
        )
        return forward_backward(scores, self.coupling, is_first)[1]


def fit_crf(
    features: np.ndarray,
    words: np.ndarray,
    tags: np.ndarray,
    is_first: np.ndarray,
    ridge: float,
) -> Crf:
    """Fit a CRF to the Boolean `tags` by L2-regularized maximum likelihood.

    `features` has one column of hashes per word, and `words` maps each token to its column.
    As is standard, only features seen inside a span get a weight. Tokens far from any such feature
    almost never border a span, so they are dropped from the chain and contribute only a count.
    """
    keys = pd.Index(np.unique(features[:, words[tags]]))
    indices = np.array([keys.get_indexer(row).astype(np.int32) for row in features])
    is_known = (indices >= 0).any(axis=0)[words]
    in_chain = is_known | np.roll(is_known, 1) | np.roll(is_known, -1)
    n_dropped = np.count_nonzero(~in_chain) + 1
    is_start = (is_first | ~np.roll(in_chain, 1))[in_chain]
    indices, tags = indices[:, words[in_chain]] % (len(keys) + 1), tags[in_chain]
    n_pairs = np.count_nonzero(tags[1:] & tags[:-1] & ~is_start[1:])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias = params[0]
        coupling = _clip_log_odds(params[1])
        weights = np.append(params[2:], 0)
        scores = _clip_log_odds(bias + weights[indices].sum(axis=0))
        log_partition, marginals, expected_pairs = forward_backward(
            scores, coupling, is_start
        )
        errors = marginals - tags
        loss = (
            log_partition
            + n_dropped * np.logaddexp(0, bias)
            - scores @ tags
            - coupling * n_pairs
        )
        weight_grad = sum(np.bincount(row, errors, len(weights)) for row in indices)[
            :-1
        ]
        gradient = [
            errors.sum() + n_dropped * sigmoid(bias),
            expected_pairs - n_pairs,
            *weight_grad,
        ]
        return loss + ridge * (params @ params) / 2, np.array(gradient) + ridge * params

    initial_params = np.zeros(len(keys) + 2)
    initial_params[0] = np.log((np.count_nonzero(tags) + 1) / (len(in_chain) + 2))
    fitted_params = minimize(loss_and_gradient, initial_params)
    return Crf(
        keys, np.append(fitted_params[2:], 0), fitted_params[0], fitted_params[1]
    )


def forward_backward(
    scores: np.ndarray, coupling: float, is_first: np.ndarray
) -> tuple[float, np.ndarray, float]:
    """Return the log partition function, token marginals and expected count of in-span pairs."""
    odds = np.exp(_clip_log_odds(scores))
    transitions = np.where(is_first, 1, np.exp(_clip_log_odds(coupling)))
    forward = _forward_odds(odds, transitions)
    backward = _forward_odds(odds[::-1], np.roll(transitions, -1)[::-1])[::-1]
    marginal_odds = forward * backward / odds
    pair_weights = forward[:-1] * transitions[1:] * backward[1:]
    pair_probs = pair_weights / (1 + forward[:-1] + backward[1:] + pair_weights)
    return (
        np.log1p(forward).sum(),
        marginal_odds / (1 + marginal_odds),
        pair_probs[~is_first[1:]].sum(),
    )


def _clip_log_odds(log_odds: np.ndarray | float) -> np.ndarray | float:
    return np.clip(log_odds, -MAX_LOG_ODDS, MAX_LOG_ODDS)


def _forward_odds(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the odds that each token is inside a span, given the tokens up to it.

    The recursion is exact but vectorized across blocks of the chain: compute each block's transfer
    matrix, propagate the odds across block boundaries, then fill in the odds within each block.
    """
    padding = (0, -len(odds) % BLOCK_TOKENS)
    odds_by_step, transitions_by_step = (
        np.pad(values, padding, constant_values=1).reshape(-1, BLOCK_TOKENS).T.copy()
        for values in (odds, transitions)
    )
    outside, inside = np.eye(2)[:, :, None].repeat(odds_by_step.shape[1], axis=2)
    for step_odds, step_transitions in zip(odds_by_step, transitions_by_step):
        outside, inside = outside + inside, step_odds * (
            outside + step_transitions * inside
        )
        outside, inside = outside / outside[0], inside / outside[0]

    entry_odds = [0.0]
    for outside_0, outside_1, inside_0, inside_1 in zip(
        *outside.tolist(), *inside.tolist()
    ):
        entry_odds.append(
            (inside_0 + inside_1 * entry_odds[-1])
            / (outside_0 + outside_1 * entry_odds[-1])
        )

    current = np.array(entry_odds[:-1])
    result = np.empty_like(odds_by_step)
    for step, (step_odds, step_transitions) in enumerate(
        zip(odds_by_step, transitions_by_step)
    ):
        result[step] = current = (
            step_odds * (1 + step_transitions * current) / (1 + current)
        )
    return result.T.ravel()[: len(odds)]
