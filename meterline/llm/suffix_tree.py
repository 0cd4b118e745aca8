"""The broadcast part of a probabilistic suffix tree, and per-shard computations on the remaining counts.

The *nodes* are the frequent word n-grams; a node's parent is the same n-gram without its first word. A token
is described by its *state*, the longest node that ends just before it, and its *symbol*: the longest node that
ends with the token itself or, if the word is rare, its hash.

The tree stores the counts of frequent n-grams. All others are partitioned into *shards* by their shortest rare
suffix. This co-locates all the counts a token needs, and prevents frequent words or phrases from causing skew.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from meterline.llm.arrays import (
    extend_hashes,
    lengths_to_offsets,
    pack,
    concat_ranges,
    run_length_encode,
    unpack,
)
from meterline.llm.words import hash_words

ROOT = 0
# End-of-text marker, also used as the only context of a text's first word. Word hashes are negative too.
BOUNDARY = -1
PSEUDOCOUNT = 0.1

_STATE_BITS = 32
_STATE_MASK = 2**_STATE_BITS - 1


class Tokens(NamedTuple):
    """Concatenated tokens of a batch of texts: their ``hashes`` and their positions within each text (``places``)."""

    hashes: np.ndarray
    places: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize into ASCII-lowercased words, appending a boundary token to each text."""
        word_hashes, counts = hash_words(pc.ascii_lower(texts))
        hashes = np.insert(
            word_hashes | np.int64(-(2**63)), np.cumsum(counts), BOUNDARY
        )
        return cls(hashes, concat_ranges(np.zeros_like(counts), counts + 1), counts + 1)

    def longer(
        self, ends: np.ndarray, keys: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend the ``length``-grams ending at ``ends`` one word to the left, dropping any that cannot be extended."""
        if length > 1:
            can_extend = self.places[ends] + 1 >= length
            ends, keys = ends[can_extend], keys[can_extend]
        # A boundary precedes each text. For the first text, the index wraps around to the batch's final boundary.
        return ends, extend_hashes(keys, self.hashes[ends - length])


class Entries(NamedTuple):
    """Counts by symbol and state. Sorted ``keys`` pack an index into ``symbols`` (high bits) and a state (low bits)."""

    symbols: np.ndarray
    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, symbols: np.ndarray, states: np.ndarray, counts: np.ndarray
    ) -> "Entries":
        """Sum counts by (symbol, state)."""
        return cls.of_codes(*pd.factorize(symbols), states, counts)

    @classmethod
    def of_codes(
        cls,
        codes: np.ndarray,
        unique_symbols: np.ndarray,
        states: np.ndarray,
        counts: np.ndarray,
    ) -> "Entries":
        """Like ``of``, but for symbols dictionary-encoded as indices into ``unique_symbols``."""
        keys = codes << _STATE_BITS | states
        if (keys[1:] < keys[:-1]).any():
            order = np.argsort(keys)
            keys, counts = keys[order], counts[order]
        keys, run_lengths = run_length_encode(keys)
        return cls(
            unique_symbols,
            keys,
            np.diff(lengths_to_offsets(counts)[lengths_to_offsets(run_lengths)]),
        )

    @classmethod
    def from_bytes(cls, packed: bytes) -> "Entries":
        symbols, run_lengths, states, counts = unpack(packed)
        return cls(
            symbols,
            np.repeat(np.arange(len(symbols)) << _STATE_BITS, run_lengths) | states,
            counts,
        )

    def to_bytes(self) -> bytes:
        return pack(
            self.symbols,
            run_length_encode(self.keys >> _STATE_BITS)[1],
            self.keys & _STATE_MASK,
            self.counts,
        )

    def columns(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the symbol, state and count of each entry."""
        return (
            self.symbols[self.keys >> _STATE_BITS],
            self.keys & _STATE_MASK,
            self.counts,
        )


class Shard:
    """Count lookup by (symbol, context), built from entries that count each token under its state only."""

    def __init__(self, entries: Entries, tree: "SuffixTree"):
        codes = entries.keys >> _STATE_BITS
        states = entries.keys & _STATE_MASK
        counts = entries.counts
        levels = []
        state_depths = tree.depths[states]
        symbol_depths = tree.depths[entries.symbols.clip(ROOT)][codes]
        for depth in range(tree.max_depth + 1):
            rare_indices = np.flatnonzero(
                (state_depths >= depth) & (symbol_depths <= depth)
            )
            contexts = tree.ancestors[depth][states[rare_indices]]
            levels.append(
                Entries.of_codes(
                    codes[rare_indices], entries.symbols, contexts, counts[rare_indices]
                )
            )
        self._symbols = pd.Index(entries.symbols)
        self._keys = pd.Index(np.concatenate([level.keys for level in levels]))
        self._counts = np.concatenate([*(level.counts for level in levels), [0]])

    def columns(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the symbol, context and count of each rare n-gram."""
        keys = self._keys.to_numpy()
        return (
            self._symbols.to_numpy()[keys >> _STATE_BITS],
            keys & _STATE_MASK,
            self._counts[:-1],
        )

    def counts(self, symbols: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        return self._counts[
            self._keys.get_indexer(
                self._symbols.get_indexer(symbols) << _STATE_BITS | contexts
            )
        ]


@dataclass(frozen=True)
class SuffixTree:
    """Arrays indexed by node. Nodes of up to ``max_depth`` words are contexts; those one longer only store a count.

    ``prefixes`` are the nodes without their last word. ``totals`` count a node's occurrences, and hence its next
    tokens; ``kinds`` count the distinct next tokens. Only ``retained`` contexts are used for prediction.
    """

    max_depth: int
    discount: float
    keys: np.ndarray
    depths: np.ndarray
    parents: np.ndarray
    prefixes: np.ndarray
    totals: np.ndarray | None = None
    kinds: np.ndarray | None = None
    retained: np.ndarray | None = None

    @cached_property
    def ancestors(self) -> np.ndarray:
        """For each depth and node, the node's suffix of that depth, or the node itself if it is shorter."""
        nodes, rows = np.arange(len(self.keys)), []
        for depth in range(self.max_depth + 1, -1, -1):
            nodes = np.where(self.depths[nodes] > depth, self.parents[nodes], nodes)
            rows.append(nodes)
        return np.array(rows[::-1])

    def locate(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and the key of the shortest rare n-gram ending with it (0 if there is none)."""
        ends = np.arange(len(tokens.hashes))
        nodes = np.zeros_like(ends)
        rare_keys = np.zeros_like(ends)
        keys = np.zeros_like(ends)
        for length in range(self.max_depth + 1):
            ends, keys = tokens.longer(ends, keys, length)
            node_indices = self._index.get_indexer(keys)
            matched = np.flatnonzero(node_indices > ROOT)
            rare_keys[ends] = keys
            ends, keys = ends[matched], keys[matched]
            nodes[ends], rare_keys[ends] = node_indices[matched], 0
        return np.where(nodes > ROOT, nodes, tokens.hashes), rare_keys

    def states(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Derive each token's state from the previous symbol."""
        states = self.ancestors[self.max_depth][np.roll(symbols.clip(ROOT), 1)]
        is_first = positions == 0
        states[is_first] = self.ancestors[1, states[is_first]]
        return states

    def with_suffixes(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, i.e. all nodes that have it as a suffix."""
        values = values.astype(np.int64)
        for depth in range(self.max_depth + 1, 0, -1):
            nodes = np.flatnonzero(self.depths == depth)
            np.add.at(values, self.parents[nodes], values[nodes])
        return values

    def counts(
        self, shard: Shard, symbols: np.ndarray, states: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return how often each token's word followed its context of the given depth in the training data."""
        nodes = symbols.clip(ROOT)
        counts = self.totals[self.ancestors[depth + 1][nodes]]
        rare_indices = np.flatnonzero(self.depths[nodes] <= depth)
        counts[rare_indices] = shard.counts(
            symbols[rare_indices], self.ancestors[depth][states[rare_indices]]
        )
        return counts

    def base_probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return the root's smoothed unigram probabilities, reserving mass for one out-of-vocabulary word."""
        return (counts + PSEUDOCOUNT) / (
            self.totals[ROOT] + PSEUDOCOUNT * (self.kinds[ROOT] + 1)
        )

    def probabilities(
        self, shard: Shard, symbols: np.ndarray, states: np.ndarray, leave_out: int = 0
    ) -> np.ndarray:
        """Return each token's probability in its longest retained context, excluding ``leave_out`` occurrences."""
        base_probs = self.base_probabilities(
            self.counts(shard, symbols, states, 0) - leave_out
        )
        return self.in_contexts(shard, symbols, states, base_probs, leave_out)

    def in_contexts(
        self,
        shard: Shard,
        symbols: np.ndarray,
        states: np.ndarray,
        base_probs: np.ndarray,
        leave_out: int = 0,
    ) -> np.ndarray:
        """Compute ``probabilities`` from the given root probabilities.

        Uses interpolated absolute discounting: each context subtracts a fixed discount from its counts and
        redistributes that mass according to its parent's distribution.
        """
        probabilities = base_probs.copy()
        token_indices = np.arange(len(symbols))
        for depth in range(1, self.max_depth + 1):
            contexts = self.ancestors[depth][states[token_indices]]
            active = np.flatnonzero(
                (self.depths[contexts] == depth) & self.retained[contexts]
            )
            token_indices = token_indices[active]
            contexts = contexts[active]
            counts = (
                self.counts(shard, symbols[token_indices], contexts, depth) - leave_out
            )
            probabilities[token_indices] = self._discounted(
                contexts, counts, probabilities[token_indices], leave_out
            )
        return probabilities

    def gains(
        self,
        shard: Shard,
        symbols: np.ndarray,
        contexts: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Return the contribution of ``counts`` to each node's KL divergence from its parent, scaled by its total.

        Uses leave-one-out probabilities, since otherwise every rare context would appear to diverge.
        """
        candidates = np.flatnonzero((contexts != ROOT) & self.retained[contexts])
        symbols = symbols[candidates]
        contexts = contexts[candidates]
        counts = counts[candidates]
        parent_probs = self.probabilities(shard, symbols, self.parents[contexts], 1)
        context_probs = self._discounted(contexts, counts - 1, parent_probs, 1)
        return np.bincount(
            contexts, counts * np.log(context_probs / parent_probs), len(self.keys)
        )

    def _discounted(
        self,
        contexts: np.ndarray,
        counts: np.ndarray,
        parent_probs: np.ndarray,
        leave_out: int,
    ) -> np.ndarray:
        num_distinct = self.kinds[contexts] - leave_out * (counts == 0)
        mass = (
            np.maximum(counts - self.discount, 0)
            + self.discount * num_distinct * parent_probs
        )
        return mass / (self.totals[contexts] - leave_out)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)
