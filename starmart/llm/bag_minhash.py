"""MinHash signatures for weighted sets, based on Ertl, "BagMinHash" (2018).

An element of weight w covers the unit levels 1 to w. Each level generates a Poisson process whose
points depend only on the element and the level. Each point maps to one signature slot, which keeps
its earliest point. Two bags match in a slot if and only if that point comes from a level that both
cover, so the match probability equals their weighted Jaccard similarity.

Levels are not simulated individually. They are the leaves of a binary tree with the branches
(0, 1], (1, 2], (2, 4], (4, 8] and so on. Each branch runs a single process at its combined rate and
assigns each point to a leaf uniformly at random, so a weight w needs only log(w) processes. A
process stops once it passes the time by which all of its bag's slots are filled.
"""

import numpy as np

from starmart.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_parent_indices,
    concat_ranges,
    salted_hash,
)


def compute_signatures(
    elements: np.ndarray,
    bag_indices: np.ndarray,
    weights: np.ndarray,
    n_bags: int,
    n_slots: int,
) -> np.ndarray:
    """Compute a signature of `n_slots` hashes per bag. All empty bags share the same signature.

    The inputs list each distinct element of a bag with its bag index and positive integer weight.
    """
    n_branches = np.frexp(weights - 1)[1] + 1
    element_indices = lengths_to_parent_indices(n_branches)
    branches = concat_ranges(0, n_branches)
    levels_below = (1 << branches) >> 1
    widths = np.maximum(levels_below, 1)
    covered_levels = weights[element_indices] - levels_below
    bags = bag_indices[element_indices]
    states = salted_hash(elements[element_indices], branches)
    times = _sample_exponential(states) / widths

    # On average, each slot of a bag receives one point per `time_step`.
    time_step = n_slots / np.bincount(bag_indices, weights, n_bags).clip(min=1)
    time_limit = time_step * np.log(n_slots)
    min_times = np.full((n_bags, n_slots), np.inf)
    active = np.arange(len(states))
    while len(active):
        time_limit += time_step
        pending = active
        while len(pending := pending[times[pending] <= time_limit[bags[pending]]]):
            random_bits = mix64(~states[pending]).view(np.int64)
            is_accepted = (random_bits & (widths[pending] - 1)) < covered_levels[
                pending
            ]
            slots = bags[pending] * n_slots + (random_bits >> 32) % n_slots
            np.minimum.at(
                min_times.ravel(), slots[is_accepted], times[pending[is_accepted]]
            )
            states[pending] += GOLDEN_GAMMA
            times[pending] += _sample_exponential(states[pending]) / widths[pending]
        active = active[np.isinf(min_times).any(axis=1)[bags[active]]]
    return mix64(min_times.view(np.uint64))


def _sample_exponential(states: np.ndarray) -> np.ndarray:
    return -np.log(((mix64(states) >> 11) + 1) / 2**53)
