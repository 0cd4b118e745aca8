"""Per-shard processing of the probabilistic suffix tree contexts that are too rare to broadcast.

A rare context is a tree state extended with preceding words. It is partitioned by its shortest rare suffix, which
co-locates it with its rare suffixes and all its next words, and prevents frequent phrases from causing skew.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from meterline.llm.arrays import (
    extend_hashes,
    join_hashes,
    find_frequent_candidates,
    pack,
    run_length_encode,
    split_hashes,
    unpack,
)
from meterline.llm.suffix_tree import ROOT, SuffixTree

_NO_WORD = 0


class Events(NamedTuple):
    """Tokens with their full contexts. Each row of ``words`` extends the ``states`` one more word to the left.

    ``routes`` identify the shards that count the symbols. ``values`` are counts, or the keys of texts to score.
    """

    values: np.ndarray
    routes: np.ndarray
    states: np.ndarray
    symbols: np.ndarray
    words: np.ndarray

    @classmethod
    def joined(cls, batches: Iterable["Events"]) -> "Events":
        return cls(*map(np.hstack, zip(*batches)))

    @classmethod
    def from_bytes(cls, packed: bytes) -> "Events":
        values, run_lengths, routes, states, *parts = unpack(packed)
        symbols = join_hashes(*parts[:2])
        words = join_hashes(*parts[2:4])
        return cls(
            np.repeat(values, run_lengths),
            routes,
            states,
            symbols,
            words.reshape(parts[4]),
        )

    def to_bytes(self) -> bytes:
        symbols = split_hashes(self.symbols)
        words = split_hashes(self.words.ravel())
        return pack(
            *run_length_encode(self.values),
            self.routes,
            self.states,
            *symbols,
            *words,
            np.array(self.words.shape)
        )

    def at(self, indices: np.ndarray) -> "Events":
        return Events(*(column.take(indices, axis=-1) for column in self))

    def levels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per row of ``words``, the indices of the events with a word at that level and their context keys."""
        indices = np.arange(len(self.states))
        keys = self.states
        for words in self.words:
            active = np.flatnonzero(words[indices] != _NO_WORD)
            indices = indices[active]
            keys = extend_hashes(keys[active], words[indices])
            yield indices, keys

    def reaching(self, weights: Iterable[np.ndarray], min_weight: int) -> "Events":
        """Truncate events to their longest context with a total weight of at least ``min_weight``, and sum duplicates.

        ``weights`` has one array per level and must not increase with the level, so that a context qualifies only
        if its suffix does. The result is grouped by context, so that each context's words are packed only once.
        """
        words = np.full_like(self.words, _NO_WORD)
        longest_keys = np.zeros_like(self.states)
        indices = np.arange(len(self.states))
        keys = self.states
        for level, (level_words, weight) in enumerate(zip(self.words, weights)):
            keys = extend_hashes(keys, level_words[indices])
            weight = weight[indices] * (level_words[indices] != _NO_WORD)
            candidates = find_frequent_candidates(keys, min_weight, weight)
            codes = pd.factorize(
                keys[candidates], size_hint=len(candidates) // min_weight
            )[0]
            frequent = candidates[
                (np.bincount(codes, weight[candidates]) >= min_weight)[codes]
            ]
            indices, keys = indices[frequent], keys[frequent]
            words[level, indices], longest_keys[indices] = level_words[indices], keys
        indices = np.flatnonzero(words[0] != _NO_WORD)
        codes, unique_keys = pd.factorize(
            extend_hashes(longest_keys[indices], self.symbols[indices])
        )
        representatives = np.zeros_like(unique_keys)
        representatives[codes] = indices
        counts = np.bincount(codes, self.values[indices]).astype(np.int64)
        order = np.argsort(
            longest_keys[representatives] << 32 | unique_keys & (2**32 - 1)
        )
        return (
            self._replace(words=words)
            .at(representatives[order])
            ._replace(values=counts[order])
        )


class TokenHistories:
    """Each token's preceding words, derived from its position in its text. Frequent words get small ids."""

    def __init__(self, tree: SuffixTree, positions: np.ndarray, symbols: np.ndarray):
        self._tree = tree
        self._symbols = symbols
        self._states = tree.states(symbols, positions)
        self._numbers = tree.ancestors[1][symbols.clip(ROOT)] + np.minimum(
            symbols, ROOT
        )
        self._reach = np.minimum(positions + 1, tree.max_depth).astype(
            np.min_scalar_type(tree.max_depth)
        )

    def with_rare_context(self, token_indices: np.ndarray) -> np.ndarray:
        """Filter to the tokens whose context is longer than their state."""
        return token_indices[
            self._tree.depths[self._states[token_indices]] < self._reach[token_indices]
        ]

    def events(
        self, token_indices: np.ndarray, routes: np.ndarray, values: np.ndarray
    ) -> Events:
        """Build events for the given tokens, with one route and one value per token."""
        states = self._states[token_indices]
        depths = self._tree.depths[states]
        words = np.empty((self._tree.max_depth, len(token_indices)), np.int64)
        word_indices = token_indices - depths
        num_levels = self._reach[token_indices] - depths.astype(self._reach.dtype)
        for level, row in enumerate(words):
            word_indices -= 1
            self._numbers.take(word_indices, out=row, mode="wrap")
            row *= level < num_levels
        return Events(values, routes, states, self._symbols[token_indices], words)


class RareContexts:
    """Next-word distributions of rare contexts, built from event counts."""

    def __init__(self, events: Events, discount: float):
        self._events, self._discount = events, discount
        indices, keys = map(np.concatenate, zip(*events.levels()))
        codes, contexts = pd.factorize(keys, size_hint=len(keys) // 16)
        pair_codes, pairs = pd.factorize(extend_hashes(keys, events.symbols[indices]))
        pair_contexts = np.zeros_like(pairs)
        pair_contexts[pair_codes] = codes
        self._contexts = pd.Index(contexts)
        self._pairs = pd.Index(pairs)
        self._totals = np.bincount(codes, events.values[indices])
        self._kinds = np.bincount(pair_contexts)
        self._counts = np.append(np.bincount(pair_codes, events.values[indices]), 0)

    def mixtures(self, events: Events) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(mass, weights)`` such that each token's probability is ``mass + weights * P(token | state)``."""
        mass = np.zeros(len(events.states))
        weights = np.ones(len(events.states))
        for indices, _, discounted, backoff in self._steps(events, 0):
            mass[indices], weights[indices] = (
                discounted + backoff * mass[indices],
                backoff * weights[indices],
            )
        return mass, weights

    def retained(self, parent_probs: np.ndarray, min_divergence: float) -> Events:
        """Prune the events to the contexts that diverge from their parents, and the suffixes of those contexts.

        ``parent_probs`` holds each event's leave-one-out probability given its state.
        """
        events = self._events
        parent_probs = parent_probs.copy()
        deepest_level = np.full(len(parent_probs), -1)
        for level, (indices, contexts, discounted, backoff) in enumerate(
            self._steps(events, 1)
        ):
            context_probs = discounted + backoff * parent_probs[indices]
            gains = np.bincount(
                contexts,
                events.values[indices] * np.log(context_probs / parent_probs[indices]),
            )
            deepest_level[
                indices[gains[contexts] >= min_divergence * self._totals[contexts]]
            ] = level
            parent_probs[indices] = context_probs
        return events.reaching(
            (deepest_level >= level for level in range(len(events.words))), 1
        )

    def _steps(
        self, events: Events, leave_out: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield, per level, the matched events' indices, contexts, discounted probabilities and backoff weights."""
        indices = np.arange(len(events.states))
        keys = events.states
        for words in events.words:
            # A context exists only if its suffix does, so look up only the events that matched at the previous level.
            keys = extend_hashes(keys, words[indices])
            contexts = self._contexts.get_indexer(keys)
            matched = np.flatnonzero((contexts >= 0) & (words[indices] != _NO_WORD))
            indices = indices[matched]
            keys = keys[matched]
            contexts = contexts[matched]
            counts = (
                self._counts[
                    self._pairs.get_indexer(
                        extend_hashes(keys, events.symbols[indices])
                    )
                ]
                - leave_out
            )
            totals = self._totals[contexts] - leave_out
            num_distinct = self._kinds[contexts] - leave_out * (counts == 0)
            yield indices, contexts, np.maximum(
                counts - self._discount, 0
            ) / totals, self._discount * num_distinct / totals
