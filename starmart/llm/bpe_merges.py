"""Vectorized byte-pair encoding using speculative tokenization and verification.

A token sequence is the encoding of its word if and only if every adjacent pair is compatible,
meaning that encoding just the pair's text yields the same two tokens (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). Words are therefore tokenized by greedy longest match, all
adjacent pairs are checked, and only words with an incompatible pair fall back to standard merging.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

from starmart.llm.arrays import (
    mark_group_starts,
    lengths_to_offsets,
    lengths_to_parent_indices,
)

_NO_MERGE_RANK = 2**31

# Vectorized merging takes one pass per applicable rule, so longer words use a heap instead.
LONG_WORD_THRESHOLD = 128


class MergeRules:
    """BPE merge rules, given as (left, right, merged) token ids in rank order."""

    def __init__(self, rules: Sequence[tuple[int, int, int]], n_tokens: int):
        left_ids, right_ids, self._made = np.array(rules, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(rules))
        self._n_tokens = n_tokens
        self._rules = pd.Index(left_ids * n_tokens + right_ids)
        self._left, self._right, self._rank = np.full((3, n_tokens), -1)
        self._left[self._made], self._right[self._made] = left_ids, right_ids
        self._rank[self._made] = ranks
        max_child_rank = np.maximum(self._rank[left_ids], self._rank[right_ids])
        if (self._rank[self._made] != ranks).any() or (max_child_rank >= ranks).any():
            raise ValueError(
                "each token must be made by one merge, after those of its parts"
            )
        self._build_trie(rules, self.compatible(left_ids, right_ids, ranks))

    def encode(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the base tokens of each word and return the tokens and the count per word."""
        word_ids = lengths_to_parent_indices(lengths)
        tokens, token_word_ids = self.speculate(symbols, lengths)
        pairs = np.flatnonzero(token_word_ids[:-1] == token_word_ids[1:])
        failed = np.zeros(len(lengths), bool)
        failed[
            token_word_ids[pairs[~self.compatible(tokens[pairs], tokens[pairs + 1])]]
        ] = True

        is_valid = ~failed[token_word_ids]
        is_short = (failed & (lengths < LONG_WORD_THRESHOLD))[word_ids]
        parts = [(tokens[is_valid], token_word_ids[is_valid])]
        parts += self._merge_side_by_side(symbols[is_short], word_ids[is_short])
        offsets = lengths_to_offsets(lengths)
        for word_id in np.flatnonzero(failed & (lengths >= LONG_WORD_THRESHOLD)):
            merged = self._merge_long_word(
                symbols[offsets[word_id] : offsets[word_id + 1]].tolist()
            )
            parts.append((merged, np.full(len(merged), word_id)))
        tokens, token_word_ids = map(np.concatenate, zip(*parts))
        order = np.argsort(token_word_ids, kind="stable")
        return tokens[order], np.bincount(token_word_ids, minlength=len(lengths))

    def speculate(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words by greedy longest-prefix match. Return the tokens and their word ids."""
        offsets = lengths_to_offsets(lengths)
        word_ids = lengths_to_parent_indices(lengths)
        word_ends = offsets[1:][word_ids]
        longest_matches = symbols.copy()
        match_ends = np.arange(len(symbols)) + 1
        positions = np.arange(len(symbols))
        nodes = np.zeros_like(symbols)
        depth = 0
        while len(positions):
            nodes = (
                self._edges.get_indexer(
                    nodes * self._n_tokens + symbols[positions + depth]
                )
                + 1
            )
            depth += 1
            tokens = self._token_at[nodes]
            matched = positions[tokens >= 0]
            longest_matches[matched], match_ends[matched] = (
                tokens[tokens >= 0],
                matched + depth,
            )
            is_active = (nodes > 0) & (positions + depth < word_ends[positions])
            positions = positions[is_active]
            nodes = nodes[is_active]

        is_token_start = np.zeros(len(symbols), bool)
        positions = offsets[:-1][lengths > 0]
        while len(positions):
            is_token_start[positions] = True
            positions = match_ends[positions][
                match_ends[positions] < word_ends[positions]
            ]
        return longest_matches[is_token_start], word_ids[is_token_start]

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return, per pair, whether no rule ranked before `rank_limit` merges across its boundary.

        The merges that built the two tokens are undone in reverse order. At no step may the tokens
        at the boundary have a rule that precedes the one just undone. Ties go to the leftmost pair.
        """
        is_compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        while len(pairs):
            has_conflict = self._ranks(left, right) < rank_limit
            is_compatible[pairs[has_conflict]] = False
            is_active = ~has_conflict & (
                np.maximum(self._rank[left], self._rank[right]) >= 0
            )
            pairs = pairs[is_active]
            left = left[is_active]
            right = right[is_active]
            left_is_later = self._rank[left] > self._rank[right]
            rank_limit = np.where(
                left_is_later, self._rank[left], self._rank[right] + 1
            )
            left = np.where(left_is_later, self._right[left], left)
            right = np.where(left_is_later, right, self._left[right])
        return is_compatible

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._rules.get_indexer(left * self._n_tokens + right)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    def _build_trie(
        self, rules: Sequence[tuple[int, int, int]], reachable: np.ndarray
    ) -> None:
        """Build a trie of tokens that encode to themselves. No others can appear in an encoding."""
        symbols_by_token = {
            token: (token,) for token in np.flatnonzero(self._rank < 0).tolist()
        }
        for (left, right, merged), is_reachable in zip(rules, reachable):
            if is_reachable and left in symbols_by_token and right in symbols_by_token:
                symbols_by_token[merged] = (
                    symbols_by_token[left] + symbols_by_token[right]
                )
        edges, terminal_nodes = {}, []
        for symbols in symbols_by_token.values():
            node = 0
            for symbol in symbols:
                node = edges.setdefault(node * self._n_tokens + symbol, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(list(edges))
        self._token_at = np.full(len(edges) + 1, -1)
        self._token_at[terminal_nodes] = list(symbols_by_token)

    def _merge_side_by_side(
        self, tokens: np.ndarray, word_ids: np.ndarray
    ) -> list[tuple]:
        """Apply each word's highest-priority merge in vectorized passes until no merges remain."""
        finished = []
        while len(tokens):
            ranks = np.append(self._ranks(tokens[:-1], tokens[1:]), _NO_MERGE_RANK)
            starts = np.flatnonzero(mark_group_starts(word_ids))
            ranks[starts - 1] = _NO_MERGE_RANK
            min_ranks = np.minimum.reduceat(ranks, starts).repeat(
                np.diff(starts, append=len(word_ids))
            )
            is_done = min_ranks == _NO_MERGE_RANK
            finished.append((tokens[is_done], word_ids[is_done]))

            merge_mask = (ranks == min_ranks) & ~is_done
            index = np.arange(len(tokens))
            # When pairs overlap, as in "aaaa", merge every other one.
            merge_mask &= (
                index - np.maximum.accumulate(np.where(merge_mask, 0, index + 1))
            ) % 2 == 0
            tokens[merge_mask] = self._made[ranks[merge_mask]]
            keep_mask = ~is_done & ~np.roll(merge_mask, 1)
            tokens = tokens[keep_mask]
            word_ids = word_ids[keep_mask]
        return finished

    def _merge_long_word(self, tokens: list[int | None]) -> np.ndarray:
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens)))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(pos: int) -> None:
            if pos >= 0 and next_pos[pos] < len(tokens):
                left, right = tokens[pos], tokens[next_pos[pos]]
                if (key := left * self._n_tokens + right) in self._rules:
                    heapq.heappush(heap, (self._rules.get_loc(key), pos, left, right))

        for pos in range(len(tokens)):
            push_candidate(pos)
        while heap:
            rank, pos, left, right = heapq.heappop(heap)
            if tokens[pos] == left and tokens[next_pos[pos]] == right:
                tokens[pos], tokens[next_pos[pos]] = int(self._made[rank]), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return np.array([token for token in tokens if token is not None])
