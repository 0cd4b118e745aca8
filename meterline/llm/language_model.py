"""Text scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, Machine Learning 1996).

A context is retained if it is frequent and predicts the next word better than its suffix does. Each token is scored
using its longest retained context. The number of frequent n-grams is bounded, so they are broadcast. Counts for the
remaining n-grams grow with the corpus and are stored in a sharded table, to which tokens are shuffled in serialized
batches. Contexts that are not broadcast are stored the same way in a second table.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby, pairwise, repeat, starmap
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from meterline.llm.arrays import (
    extend_hashes,
    join_hashes,
    find_frequent_candidates,
    lengths_to_offsets,
    pack,
    concat_ranges,
    fast_mod,
    run_length_encode,
    split_hashes,
    unpack,
)
from meterline.llm.linking import apply_to_groups
from meterline.llm.rare_contexts import Events, TokenHistories, RareContexts
from meterline.llm.suffix_tree import ROOT, Entries, Shard, SuffixTree, Tokens
from meterline.llm.tables import document_key
from meterline.llm.tasks import map_text_partitions, map_texts
from meterline.operators.joins import fits_broadcast, look_up
from meterline.operators.rows import replicate_rows
from meterline.session import get_shuffle_partitions
from meterline.sources.scratch import materialize, materialized

_TOKENS_PER_SHARD = 1_000_000
_EMPTY_ENTRIES = Entries(*np.zeros((3, 0), np.int64))
_TOTALS_SCHEMA = (
    "key long, n_tokens long, n_known long, base_score double, score double"
)
_REQUEST_SCHEMA = "route long, content binary"
_KEYS_PER_BATCH = 500_000
# A task serializes and flushes its buffered tokens once their columns reach this size.
_MAX_BUFFER_BYTES = 40 * 2**20
# Maximum number of passes for counting rare contexts and scoring texts. Only one pass needs shuffle disk at a time.
_NUM_PASSES = 3
# Partial scores are shuffled as integer multiples of this unit, so their sum is independent of aggregation order.
_SCORE_UNIT = 2.0**-32

# Token routes in ascending order, paired with columns whose last axis indexes those tokens.
_RoutedTokens = tuple[np.ndarray, Sequence[np.ndarray]]


@dataclass(frozen=True)
class LanguageModel:
    """A suffix tree, a table of serialized ``entries`` per ``shard``, and a table of retained rare contexts."""

    tree: SuffixTree
    shards: DataFrame
    shard_count: int
    contexts: DataFrame


def fit_language_model(
    docs: DataFrame,
    *,
    max_depth: int = 3,
    min_share: float = 2e-5,
    min_count: int = 20,
    min_divergence: float = 0.02,
    discount: float = 0.9,
    tokens_per_shard: int = _TOKENS_PER_SHARD,
) -> LanguageModel:
    """Fit the model on all tokens, retaining contexts of up to ``max_depth`` words that meet two criteria.

    A context must precede at least ``min_count`` tokens. Its next-word distribution, or that of a longer context
    ending in it, must also diverge from its parent's by ``min_divergence`` nats. Duplicate texts are all counted.
    ``min_share`` does not affect scores; it limits the broadcast tree to ``2 * (max_depth + 1) / min_share`` nodes.
    """
    if max_depth < 1 or not 0 < discount <= 1:
        raise ValueError(
            "Contexts need at least one word, and the discount must be above 0 and at most 1"
        )
    texts = docs.select("text")
    tree, token_count = _find_frequent_ngrams(
        texts, max_depth, min_share, min_count, discount
    )
    shard_count = max(1, math.ceil(token_count / tokens_per_shard))
    with ExitStack() as stack:
        with materialized(
            _tokenize_and_route(texts, tree, shard_count)
        ) as token_chunks:
            shard_table = _count_tokens(token_chunks, tree, shard_count)
            pass_dfs = _count_rare_contexts(
                token_chunks, tree, shard_count, max(min_count, 2)
            )
            candidates = reduce(
                DataFrame.union,
                [stack.enter_context(materialized(df)) for df in pass_dfs],
            )
        tree, is_divergent = _evaluate_node_divergence(
            shard_table, tree, min_count, min_divergence
        )
        contexts = materialize(
            _filter_divergent_contexts(
                candidates, shard_table, tree, shard_count, min_divergence
            )
        )
    is_divergent[_find_suffix_states(contexts)] = True
    return LanguageModel(
        replace(tree, retained=tree.with_suffixes(is_divergent) > 0),
        shard_table,
        shard_count,
        contexts,
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` per document.

    ``score`` is the text's log10 probability under the model, and ``base_score`` is its unigram log10 probability.
    End-of-text counts as a token, so a null or empty text has one token. A token is known if it occurred in the
    training data. A model fitted on an empty corpus assigns probability 1 to every token.
    """
    docs = docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
    id_keyed, hash_keyed = _with_row_keys(docs)
    texts = id_keyed.union(hash_keyed.dropDuplicates(["key"])).select("key", "text")
    doc_count = docs.count()
    pass_count = min(_NUM_PASSES, model.shard_count)
    splits = [
        texts.where(pmod(F.hash("key"), lit(pass_count)) == pass_index)
        for pass_index in range(pass_count)
    ]
    totals = reduce(
        DataFrame.union,
        [
            materialize(_score_by_key(df, model, doc_count // pass_count))
            for df in splits
        ],
    )
    train_tokens = lit(int(model.tree.totals[ROOT])).cast("long").alias("train_tokens")
    scored = look_up(
        id_keyed.union(hash_keyed).select("doc_id", "key"), totals, ["key"]
    )
    return scored.select(
        "doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def _find_frequent_ngrams(
    texts: DataFrame, max_depth: int, min_share: float, min_count: int, discount: float
) -> tuple[SuffixTree, int]:
    """Return a tree containing every n-gram that meets ``min_share`` and ``min_count``, and the total token count.

    The tree has no counts yet. Each chunk emits only n-grams that reach half of ``min_share`` locally. An n-gram's
    omitted occurrences therefore total less than half that share of the corpus, so no frequent n-gram is missed.
    """

    def emit_candidates(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens = Tokens.of(batch["text"])
        size = len(tokens.hashes)
        yield pa.record_batch(
            {"key": [0], "depth": [0], "parent": [0], "prefix": [0], "count": [size]}
        )
        ends = np.arange(size)
        prev_keys = np.zeros(size, np.int64)
        local_threshold = min_share / 2 * size
        for length in range(max_depth + 1):
            ends, keys = tokens.longer(ends, prev_keys[ends], length)
            candidates = find_frequent_candidates(keys, local_threshold)
            ends, keys = ends[candidates], keys[candidates]
            codes, unique_keys = pd.factorize(
                keys, size_hint=int(len(keys) / max(local_threshold, 1))
            )
            counts = np.bincount(codes, minlength=len(unique_keys))
            sample_ends = np.zeros(len(unique_keys), np.int64)
            sample_ends[codes] = ends
            is_frequent = counts >= local_threshold
            columns = {
                "key": unique_keys,
                "depth": np.full(len(unique_keys), length + 1),
                "parent": prev_keys[sample_ends],
            }
            yield pa.record_batch(
                columns | {"prefix": prev_keys[sample_ends - 1], "count": counts}
            ).filter(is_frequent)
            prev_keys[ends] = keys
            ends = ends[is_frequent[codes]]

    partial_counts = map_texts(
        texts,
        emit_candidates,
        "key long, depth long, parent long, prefix long, count long",
    )
    totals = materialize(
        partial_counts.groupBy("key", "depth", "parent", "prefix").agg(
            F.sum("count").alias("count")
        )
    )
    token_count = totals.agg(F.max("count")).first()[0] or 0
    global_threshold = (
        max(min_share * token_count, min_count) - min_share / 2 * token_count
    )
    ngrams = totals.where(
        (col("depth") > 0) & (col("count") >= global_threshold)
    ).toArrow()
    # Give frequent nodes small ids so they serialize compactly.
    ngrams = ngrams.sort_by([("count", "descending"), ("key", "ascending")])
    keys, depths, parents, prefixes = (
        np.append(0, ngrams[name]) for name in ("key", "depth", "parent", "prefix")
    )
    index = pd.Index(keys)
    tree = SuffixTree(
        max_depth,
        discount,
        keys,
        depths,
        index.get_indexer(parents),
        index.get_indexer(prefixes),
    )
    return tree, token_count


def _evaluate_node_divergence(
    shard_table: DataFrame, tree: SuffixTree, min_count: int, min_divergence: float
) -> tuple[SuffixTree, np.ndarray]:
    """Return the tree with counts populated and all frequent contexts retained, and a mask of its divergent nodes."""
    tree = replace(
        tree,
        totals=tree.with_suffixes(
            _sum_over_shards(shard_table, tree, _count_occurrences)
        ),
    )
    nodes = np.flatnonzero(tree.depths > 0)
    distinct_counts = _sum_over_shards(shard_table, tree, _kinds) + np.bincount(
        tree.prefixes[nodes], minlength=len(tree.keys)
    )
    is_frequent = tree.totals >= max(min_count, 2)
    tree = replace(
        tree,
        kinds=distinct_counts.astype(np.int64),
        retained=is_frequent & (distinct_counts > 0),
    )

    gains = _sum_over_shards(shard_table, tree, _compute_gains)
    gains += tree.gains(
        Shard(_EMPTY_ENTRIES, tree), nodes, tree.prefixes[nodes], tree.totals[nodes]
    )
    return tree, tree.retained & (gains >= min_divergence * tree.totals)


def _argsort_routes(routes: np.ndarray) -> np.ndarray:
    """Return token indices sorted by route. Downcasting allows a linear-time sort for narrow integer types."""
    return np.argsort(
        routes.astype(np.min_scalar_type(routes.max(initial=0))), kind="stable"
    )


def _group_by_shard(routes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each non-empty shard with the indices of its tokens in ascending order."""
    order = _argsort_routes(routes)
    shard_ids, sizes = run_length_encode(routes[order])
    return zip(shard_ids.tolist(), np.split(order, lengths_to_offsets(sizes)[1:-1]))


def _batch_by_route(
    chunks: Iterable[_RoutedTokens], serialize: Callable[..., bytes]
) -> Iterator[pa.RecordBatch]:
    """Buffer tokens by route and emit one serialized row per route on each flush.

    Each row has a fixed overhead, and more shards mean fewer tokens per shard in a chunk, so chunks are combined.
    """
    buffers, buffered_bytes = defaultdict(list), 0

    def flush() -> Iterator[pa.RecordBatch]:
        return _to_request_batches(
            {
                route: serialize(*map(np.hstack, zip(*buffers.pop(route))))
                for route in list(buffers)
            }
        )

    for routes, columns in chunks:
        unique_routes, sizes = run_length_encode(routes)
        for route, (start, end) in zip(
            unique_routes.tolist(), pairwise(lengths_to_offsets(sizes).tolist())
        ):
            buffers[route].append([column[..., start:end] for column in columns])
        buffered_bytes += sum(column.nbytes for column in columns)
        if buffered_bytes >= _MAX_BUFFER_BYTES:
            yield from flush()
            buffered_bytes = 0
    yield from flush()


def _serialize_events(*columns: np.ndarray) -> bytes:
    return Events(*columns).to_bytes()


def _context_shards(shards: np.ndarray) -> np.ndarray:
    """Return the shard of each token's shortest rare context, which is the previous token's shortest rare n-gram."""
    return np.roll(shards, 1)


def _tokenize_and_route(
    texts: DataFrame, tree: SuffixTree, shard_count: int
) -> DataFrame:
    """Return serialized ``tokens`` for each chunk of texts, so that tokenization runs once for all passes.

    Tokens without a rare n-gram contribute only to the tree's counts, and are distributed across shards by position.
    """
    tree_bc = texts.sparkSession.sparkContext.broadcast(tree)

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens = Tokens.of(batch["text"])
        symbols, rare_keys = tree_bc.value.locate(tokens)
        fallback_keys = (
            np.repeat(batch["text_hash"].to_numpy(), tokens.counts) + tokens.places
        )
        routes = fast_mod(
            np.where(rare_keys != 0, rare_keys, fallback_keys), shard_count
        )
        yield pa.record_batch(
            {"tokens": [pack(tokens.counts, routes, *split_hashes(symbols))]}
        )

    return map_texts(
        texts.withColumn("text_hash", xxhash64("text")), tokenize_batch, "tokens binary"
    )


def _iter_token_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Deserialize ``_tokenize_and_route`` rows into each token's position in its text, symbol and shard."""
    for batch in batches:
        for payload in batch["tokens"]:
            counts, routes, *symbols = unpack(payload.as_py())
            yield concat_ranges(np.zeros_like(counts), counts), join_hashes(
                *symbols
            ), routes


def _count_tokens(
    token_chunks: DataFrame, tree: SuffixTree, shard_count: int
) -> DataFrame:
    """Aggregate token counts into a table of serialized entries per shard."""
    tree_bc = token_chunks.sparkSession.sparkContext.broadcast(tree)

    def route_tokens(
        positions: np.ndarray, symbols: np.ndarray, routes: np.ndarray
    ) -> _RoutedTokens:
        order = _argsort_routes(routes)
        return routes[order], (
            tree_bc.value.states(symbols, positions)[order],
            symbols[order],
        )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batch_by_route(
            starmap(route_tokens, _iter_token_chunks(batches)),
            lambda states, symbols: pack(states, *split_hashes(symbols)),
        )

    def aggregate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = _EMPTY_ENTRIES
        for batch in batches:
            decoded = map(unpack, batch["content"].to_pylist())
            parts = (
                (join_hashes(*symbols), states, np.ones_like(states))
                for states, *symbols in decoded
            )
            merged = Entries.of(*map(np.concatenate, zip(merged.columns(), *parts)))
        yield pa.record_batch(
            {"shard": batch["route"][:1], "entries": [merged.to_bytes()]}
        )

    requests = token_chunks.mapInArrow(build_requests, _REQUEST_SCHEMA)
    return materialize(
        apply_to_groups(
            requests, ["route"], aggregate_counts, "shard long, entries binary"
        )
    )


def _count_occurrences(tree: SuffixTree, entries: Entries) -> np.ndarray:
    symbols, _, counts = entries.columns()
    return np.bincount(symbols.clip(ROOT), counts, len(tree.keys))


def _kinds(tree: SuffixTree, entries: Entries) -> np.ndarray:
    _, contexts, _ = Shard(entries, tree).columns()
    return np.bincount(contexts, minlength=len(tree.keys))


def _compute_gains(tree: SuffixTree, entries: Entries) -> np.ndarray:
    shard = Shard(entries, tree)
    return tree.gains(shard, *shard.columns())


def _sum_over_shards(
    shard_table: DataFrame,
    tree: SuffixTree,
    metric_fn: Callable[[SuffixTree, Entries], np.ndarray],
) -> np.ndarray:
    """Compute a per-node metric on each shard and sum the results."""
    tree_bc = shard_table.sparkSession.sparkContext.broadcast(tree)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(tree_bc.value.keys))
        for batch in batches:
            for payload in batch["entries"]:
                total += metric_fn(tree_bc.value, Entries.from_bytes(payload.as_py()))
        yield pa.record_batch(
            {"node": np.flatnonzero(total), "value": total[total != 0]}
        )

    partial_sums = shard_table.select("entries").mapInArrow(
        sum_partition, "node long, value double"
    )
    totals = partial_sums.groupBy("node").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(
        totals["node"].to_numpy(), totals["value"].to_numpy(), len(tree.keys)
    ).astype(float)


def _count_rare_contexts(
    token_chunks: DataFrame, tree: SuffixTree, shard_count: int, min_count: int
) -> list[DataFrame]:
    """Count ``events`` per ``shard`` for contexts that meet ``min_count`` but are not in the tree.

    Attaching its context makes a token several times larger, so each pass handles only a subset of the shards.
    Returns one DataFrame per pass.
    """
    tree_bc = token_chunks.sparkSession.sparkContext.broadcast(tree)
    pass_count = min(_NUM_PASSES, shard_count)

    def build_pass_requests(pass_index: int) -> DataFrame:
        def route_tokens(
            positions: np.ndarray, symbols: np.ndarray, routes: np.ndarray
        ) -> _RoutedTokens:
            histories = TokenHistories(tree_bc.value, positions, symbols)
            context_routes = _context_shards(routes)
            is_in_pass = np.arange(shard_count) % pass_count == pass_index
            indices = histories.with_rare_context(
                np.flatnonzero(is_in_pass[context_routes])
            )
            indices = indices[_argsort_routes(context_routes[indices])]
            return context_routes[indices], histories.events(
                indices, routes[indices], np.ones_like(indices)
            )

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _batch_by_route(
                starmap(route_tokens, _iter_token_chunks(batches)), _serialize_events
            )

        return token_chunks.mapInArrow(build_requests, _REQUEST_SCHEMA)

    def count_events(requests: pa.Table) -> pa.Table:
        events = Events.joined(map(Events.from_bytes, requests["content"].to_pylist()))
        event_counts = events.reaching(repeat(events.values), min_count)
        return pa.table(
            {"shard": requests["route"][:1], "events": [event_counts.to_bytes()]}
        )

    return [
        apply_to_groups(
            build_pass_requests(i), ["route"], count_events, "shard long, events binary"
        )
        for i in range(pass_count)
    ]


def _filter_divergent_contexts(
    candidates: DataFrame,
    shard_table: DataFrame,
    tree: SuffixTree,
    shard_count: int,
    min_divergence: float,
) -> DataFrame:
    """Look up each event's probability in its tree state, then keep the rare contexts that meet ``min_divergence``."""
    tree_bc = shard_table.sparkSession.sparkContext.broadcast(tree)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for context_shard, payload in _iter_rows(batches):
            events, requests = Events.from_bytes(payload), {}
            for route, indices in _group_by_shard(events.routes):
                tokens = (
                    events.states[indices],
                    *split_hashes(events.symbols[indices]),
                )
                requests[route] = pack(
                    np.array([context_shard]), np.diff(indices, prepend=0), *tokens
                )
            yield from _to_request_batches(requests)

    def look_up_probabilities(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, payload, requests in _group_by_route(batches):
            shard = Shard(Entries.from_bytes(payload), tree_bc.value)
            responses = {}
            for context_shard, index_deltas, states, *symbols in map(unpack, requests):
                probabilities = tree_bc.value.probabilities(
                    shard, join_hashes(*symbols), states, 1
                )
                responses[context_shard.item()] = pack(
                    index_deltas, probabilities.view(np.int64)
                )
            yield from _to_request_batches(responses)

    def prune_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for context_shard, payload, responses in _group_by_route(batches):
            events = Events.from_bytes(payload)
            backoff_probs = np.zeros(len(events.states))
            for index_deltas, bits in map(unpack, responses):
                backoff_probs[np.cumsum(index_deltas)] = bits.view(float)
            retained = RareContexts(events, tree_bc.value.discount).retained(
                backoff_probs, min_divergence
            )
            yield from _to_request_batches({context_shard: retained.to_bytes()})

    responses = _colocate_with_shards(
        candidates.mapInArrow(build_requests, _REQUEST_SCHEMA), shard_table
    ).mapInArrow(look_up_probabilities, _REQUEST_SCHEMA)
    return (
        _colocate_with_shards(responses, candidates)
        .mapInArrow(prune_contexts, _REQUEST_SCHEMA)
        .toDF(*candidates.columns)
    )


def _find_suffix_states(contexts: DataFrame) -> np.ndarray:
    """Return the nodes that are the longest in-tree suffix of at least one rare context."""

    def extract_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, payload in _iter_rows(batches):
            yield pa.record_batch(
                {"node": pd.unique(Events.from_bytes(payload).states)}
            )

    return (
        contexts.mapInArrow(extract_states, "node long")
        .distinct()
        .toArrow()["node"]
        .to_numpy()
    )


def _colocate_with_shards(
    requests: DataFrame, shard_table: DataFrame, replica_count: int = 1
) -> DataFrame:
    """Partition requests by route, with a replica of each route's shard sorted before its requests."""
    partition_count, (shard_col, payload_col) = (
        get_shuffle_partitions(requests.sparkSession),
        shard_table.columns,
    )
    route = col(shard_col) * replica_count + col("lane")
    replicas = replicate_rows(shard_table, lit(replica_count), "lane").select(
        route, payload_col, lit(False)
    )
    combined = requests.withColumn("is_request", lit(True)).union(replicas)
    # Routes are few and equally sized, so assign them round-robin. Hash partitioning would cause significant skew.
    partition_id = pmod("route", lit(partition_count)).cast("int")
    return combined.repartitionById(partition_count, partition_id).sortWithinPartitions(
        "route", "is_request"
    )


def _group_by_route(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bytes | None, Iterator[bytes]]]:
    """Group ``_colocate_with_shards`` rows into (route, shard or None, requests), skipping routes without requests."""
    for route, route_rows in groupby(_iter_rows(batches), itemgetter(0)):
        payload = None
        for is_request, rows in groupby(route_rows, itemgetter(2)):
            if is_request:
                yield route, payload, map(itemgetter(1), rows)
            else:
                payload = next(rows)[1]


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _to_request_batches(payloads: dict[int, bytes]) -> Iterator[pa.RecordBatch]:
    if payloads:
        yield pa.record_batch(
            {"route": list(payloads), "content": list(payloads.values())}
        )


def _with_row_keys(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a unique id, used as ``key``, and those with a null or duplicate id, keyed by hash."""
    hashed = docs.withColumn("id_hash", xxhash64("doc_id"))
    id_counts = hashed.groupBy("id_hash").agg(
        count("*").alias("rows"), count("doc_id").alias("named")
    )
    ambiguous_ids = materialize(
        id_counts.where((col("rows") > 1) | (col("named") == 0)).select("id_hash")
    )
    id_keyed, hash_keyed = docs, docs.limit(0)
    if not ambiguous_ids.isEmpty():
        can_broadcast = fits_broadcast(ambiguous_ids)
        id_keyed, hash_keyed = (
            look_up(
                hashed, ambiguous_ids, ["id_hash"], broadcast=can_broadcast, how=how
            ).drop("id_hash")
            for how in ("left_anti", "left_semi")
        )
    return id_keyed.withColumn("key", col("doc_id")), hash_keyed.withColumn(
        "key", xxhash64(document_key())
    )


def _score_by_key(texts: DataFrame, model: LanguageModel, key_count: int) -> DataFrame:
    """Compute totals for each of about ``key_count`` keys. Small models are replicated so that all tasks have work."""
    spark = texts.sparkSession
    tree_bc = spark.sparkContext.broadcast(model.tree)
    shard_count = model.shard_count
    partition_count = get_shuffle_partitions(spark)
    replica_count = max(1, partition_count // shard_count)
    bucket_count = max(partition_count, math.ceil(key_count / _KEYS_PER_BATCH))

    def route_tokens(batch: pa.RecordBatch) -> _RoutedTokens:
        tokens = Tokens.of(batch["text"])
        symbols, rare_keys = tree_bc.value.locate(tokens)
        keys = np.repeat(batch["key"].to_numpy(), tokens.counts)
        histories = TokenHistories(tree_bc.value, tokens.places, symbols)
        salts = batch["spread"].to_numpy()
        fallback_keys, replica_ids = (
            np.repeat(part, tokens.counts) for part in np.divmod(salts, replica_count)
        )
        shards = fast_mod(
            np.where(rare_keys != 0, rare_keys, fallback_keys), shard_count
        )
        routes = shards * replica_count + replica_ids
        context_routes = _context_shards(shards) * replica_count + replica_ids
        order = _argsort_routes(context_routes)
        return context_routes[order], histories.events(
            order, routes[order], keys[order]
        )

    def build_context_requests(
        chunks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _batch_by_route(map(route_tokens, chunks), _serialize_events)

    def compute_mixtures(batches: Iterator[pa.RecordBatch]) -> Iterator[_RoutedTokens]:
        for _, payload, requests in _group_by_route(batches):
            contexts = (
                RareContexts(Events.from_bytes(payload), tree_bc.value.discount)
                if payload
                else None
            )
            for columns in _merge_requests(map(Events.from_bytes, requests)):
                yield _route_scoring_events(Events(*columns), contexts)

    def build_scoring_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _batch_by_route(compute_mixtures(batches), _serialize_request)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_tokens = [], 0
        for scores in _score_requests(tree_bc.value, batches):
            buffer.append(scores)
            buffered_tokens += scores.shape[1]
            if buffered_tokens >= _KEYS_PER_BATCH:
                yield _bucket_sums(_sum_by_key(buffer), bucket_count)
                buffer, buffered_tokens = [], 0
        if buffer:
            yield _bucket_sums(_sum_by_key(buffer), bucket_count)

    requests = map_text_partitions(
        texts.withColumn("spread", xxhash64("key")),
        build_context_requests,
        _REQUEST_SCHEMA,
    )
    requests = _colocate_with_shards(
        requests, model.contexts, replica_count
    ).mapInArrow(build_scoring_requests, _REQUEST_SCHEMA)
    partial_sums = _colocate_with_shards(
        requests, model.shards, replica_count
    ).mapInArrow(score_partition, "bucket long, sums binary")
    return apply_to_groups(partial_sums, ["bucket"], _totals, _TOTALS_SCHEMA)


def _merge_requests(
    requests: Iterator[tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate the columns of multiple requests to avoid small batches. The last column gives the token count."""
    buffer, buffered_tokens = [], 0
    for columns in requests:
        buffer.append(columns)
        buffered_tokens += columns[-1].shape[-1]
        if buffered_tokens >= _KEYS_PER_BATCH:
            merged = list(map(np.hstack, zip(*buffer)))
            buffer = []
            buffered_tokens = 0
            yield merged
    if buffer:
        yield list(map(np.hstack, zip(*buffer)))


def _route_scoring_events(
    events: Events, contexts: RareContexts | None
) -> _RoutedTokens:
    """Return each token's key, symbol, state and mixture terms, sorted by route."""
    own, shares = (
        contexts.mixtures(events)
        if contexts
        else (np.zeros(len(events.states)), np.ones(len(events.states)))
    )
    order = _argsort_routes(events.routes)
    columns = (events.values, events.symbols, events.states, own, shares)
    return events.routes[order], [column[order] for column in columns]


def _serialize_request(
    keys: np.ndarray,
    symbols: np.ndarray,
    states: np.ndarray,
    own: np.ndarray,
    shares: np.ndarray,
) -> bytes:
    """Serialize the scoring request for one route.

    The mixture terms, ``own`` (rare-context probability) and ``shares`` (backoff weight), are stored only for
    tokens that follow a retained rare context.
    """
    mixture_indices = np.flatnonzero((own != 0) | (shares != 1))
    mixtures = (values[mixture_indices].view(np.int64) for values in (own, shares))
    return pack(
        np.diff(keys, prepend=0),
        *split_hashes(symbols),
        states,
        np.diff(mixture_indices, prepend=0),
        *mixtures,
    )


def _score_requests(
    tree: SuffixTree, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Score each batch of requests, yielding an array with one row per ``_TOTALS_SCHEMA`` field."""
    for _, payload, requests in _group_by_route(batches):
        shard = Shard(Entries.from_bytes(payload) if payload else _EMPTY_ENTRIES, tree)
        yield from (
            _score_tokens(tree, shard, columns)
            for columns in _merge_requests(map(_deserialize_request, requests))
        )


def _deserialize_request(request: bytes) -> tuple[np.ndarray, ...]:
    """Decode the columns written by ``_serialize_request``."""
    key_deltas, small_values, hashes, states, index_deltas, *mixtures = unpack(request)
    own = np.zeros(len(states))
    shares = np.ones(len(states))
    mixture_indices = np.cumsum(index_deltas)
    own[mixture_indices], shares[mixture_indices] = (
        bits.view(float) for bits in mixtures
    )
    return np.cumsum(key_deltas), join_hashes(small_values, hashes), states, own, shares


def _score_tokens(
    tree: SuffixTree, shard: Shard, columns: list[np.ndarray]
) -> np.ndarray:
    keys, symbols, states, own, shares = columns
    counts = tree.counts(shard, symbols, states, 0)
    base_probs = tree.base_probabilities(counts)
    log_probs = np.log10(
        [
            base_probs,
            own + shares * tree.in_contexts(shard, symbols, states, base_probs),
        ]
    )
    return np.vstack(
        [
            keys,
            np.ones_like(keys),
            counts > 0,
            np.rint(log_probs / _SCORE_UNIT).astype(np.int64),
        ]
    )


def _sum_by_key(partial_sums: list[np.ndarray]) -> np.ndarray:
    """Aggregate partial sums by key."""
    keys, *columns = np.concatenate(partial_sums, axis=1)
    codes, unique_keys = pd.factorize(keys, size_hint=len(keys) // 8)
    sums = np.zeros((len(columns), len(unique_keys)), np.int64)
    for total, column in zip(sums, columns):
        np.add.at(total, codes, column)
    return np.vstack([unique_keys, sums])


def _bucket_sums(sums: np.ndarray, bucket_count: int) -> pa.RecordBatch:
    bucket_groups = _group_by_shard(
        fast_mod(extend_hashes(sums[0], sums[0]), bucket_count)
    )
    payloads = {
        bucket: pack(*sums.take(indices, axis=1)) for bucket, indices in bucket_groups
    }
    return pa.record_batch({"bucket": list(payloads), "sums": list(payloads.values())})


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = []
    for batch in batches:
        totals = [
            _sum_by_key(
                totals
                + [np.array(unpack(payload)) for payload in batch["sums"].to_pylist()]
            )
        ]
    keys, token_counts, known_counts, base_scores, scores = totals[0]
    scaled_scores = {
        "base_score": base_scores * _SCORE_UNIT,
        "score": scores * _SCORE_UNIT,
    }
    yield pa.record_batch(
        {"key": keys, "n_tokens": token_counts, "n_known": known_counts} | scaled_scores
    )
