import math
import random
from collections import Counter, defaultdict
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from meterline.llm.language_model import fit_language_model, score_texts
from meterline.llm.linking import apply_to_groups
from meterline.llm.rare_contexts import Events
from tests.builders import create_df
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    tokenize,
)

END_TOKEN = " "
SCORE_COLUMNS = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


class ReferenceContextTree:
    """Reference implementation of the language model that stores all contexts in dictionaries."""

    def __init__(self, texts, max_depth, min_count):
        self.max_depth = max_depth
        self.following = defaultdict(Counter)
        for text in texts:
            for history, word in self._events(text):
                for start in range(len(history) + 1):
                    self.following[history[start:]][word] += 1
        self.totals = {
            context: counts.total() for context, counts in self.following.items()
        }
        frequent_contexts = [
            c for c, total in self.totals.items() if c and total >= min_count
        ]
        self.retained = {
            c[start:]
            for c in frequent_contexts
            if self._divergence(c) >= 0.02
            for start in range(len(c))
        }

    def scores(self, text):
        events = list(self._events(text))
        vocabulary = self.following[()]
        base_score = sum(math.log10(self.probability((), word)) for _, word in events)
        score = sum(
            math.log10(self.probability(self._state(history), word))
            for history, word in events
        )
        return (
            len(events),
            sum(word in vocabulary for _, word in events),
            self.totals[()],
            base_score,
            score,
        )

    def probability(self, context, word, held_out=0):
        counts = self.following[context]
        total = self.totals[context]
        count = counts[word] - held_out
        if not context:
            return (count + 0.1) / (total + 0.1 * (len(counts) + 1))
        backoff_mass = 0.9 * (len(counts) - (held_out and not count))
        return (
            max(count - 0.9, 0)
            + backoff_mass * self.probability(context[1:], word, held_out)
        ) / (total - held_out)

    def _divergence(self, context):
        gains = (
            count
            * math.log(
                self.probability(context, word, 1)
                / self.probability(context[1:], word, 1)
            )
            for word, count in self.following[context].items()
        )
        return sum(gains) / self.totals[context]

    def _state(self, history):
        return (
            history
            if not history or history in self.retained
            else self._state(history[1:])
        )

    def _events(self, text):
        tokens = [END_TOKEN, *tokenize(text), END_TOKEN]
        return (
            (tuple(tokens[max(0, i - self.max_depth) : i]), tokens[i])
            for i in range(1, len(tokens))
        )


def _generate_texts(seed, num_texts):
    """Generate synthetic texts in which a word depends on one of the two preceding words."""
    rng = random.Random(seed)
    phrases = [
        "Salt and pepper",
        "black and white",
        "to be or not to be",
        "la la la la",
    ]
    return [
        " ".join(f"{rng.choice(phrases)} {generate_text(rng, 2)}" for _ in range(i % 7))
        for i in range(num_texts)
    ]


@pytest.mark.parametrize(
    "max_depth, min_share, tokens_per_shard",
    [(3, 1e-5, 10**6), (2, 0.01, 300), (3, 0.5, 900)],
)
def test_scores_match_reference_context_tree(
    spark, max_depth, min_share, tokens_per_shard
):
    train_rows = [*enumerate(_generate_texts(0, 200)), *EDGE_CASE_DOCUMENTS]
    eval_rows = [
        *train_rows,
        *enumerate(
            [*_generate_texts(1, 30), " ".join(_generate_texts(2, 2_000))], start=1_000
        ),
    ]
    model_params = {"max_depth": max_depth, "min_count": 5}
    reference = ReferenceContextTree([text for _, text in train_rows], **model_params)
    sharding_params = {"min_share": min_share, "tokens_per_shard": tokens_per_shard}
    model = fit_language_model(
        create_documents_df(spark, train_rows), **sharding_params, **model_params
    )

    expected = [(doc_id, *reference.scores(text)) for doc_id, text in eval_rows]
    assert_same_rows(
        score_texts(create_documents_df(spark, eval_rows), model),
        create_df(spark, expected, SCORE_COLUMNS),
        1e-6,
    )
    assert {("salt", "and"), ("black", "and")} <= reference.retained
    assert sum(row[5] - row[4] for row in expected[len(train_rows) :]) > 0
    for context in reference.retained:
        assert sum(
            reference.probability(context, word)
            for word in [*reference.following[()], "unknown"]
        ) == pytest.approx(1)


def test_model_fit_on_empty_corpus_gives_zero_log_probability(spark):
    model = fit_language_model(create_documents_df(spark, []))
    assert collect_sorted_rows(
        score_texts(create_documents_df(spark, [(1, "two words")]), model)
    ) == [(1, 3, 0, 0, 0, 0)]
    assert score_texts(create_documents_df(spark, []), model).collect() == []


def test_no_single_shuffle_contains_all_token_contexts(spark, monkeypatch):
    shuffle_bytes = []
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.iterdir())

    def apply_to_groups_spy(df, keys, *args):
        if keys == ["route"]:
            shuffle_bytes.append(df.selectExpr("sum(length(content))").first()[0])
        return apply_to_groups(df, keys, *args)

    monkeypatch.setattr(
        "meterline.llm.language_model.apply_to_groups", apply_to_groups_spy
    )
    fit_language_model(
        create_documents_df(spark, [*enumerate(_generate_texts(0, 200))]),
        min_share=0.01,
        tokens_per_shard=200,
    )
    assert max(shuffle_bytes) < sum(shuffle_bytes) / 2
    remaining_files = [
        file
        for folder in set(checkpoint_dir.iterdir()) - existing_dirs
        for file in folder.rglob("*.parquet")
    ]
    assert remaining_files and not any(
        "tokens" in pq.read_schema(file).names for file in remaining_files
    )


def test_task_merges_arrow_batches_into_one_row_per_shard(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 10})
    max_group_sizes = []

    def apply_to_groups_spy(df, keys, *args):
        max_group_sizes.append(
            df.groupBy(*keys).count().selectExpr("max(count)").first()[0]
        )
        return apply_to_groups(df, keys, *args)

    monkeypatch.setattr(
        "meterline.llm.language_model.apply_to_groups", apply_to_groups_spy
    )
    docs_df = create_documents_df(
        spark, [*enumerate(_generate_texts(0, 200))]
    ).coalesce(1)
    fit_language_model(docs_df, min_share=0.01, tokens_per_shard=200)
    assert set(max_group_sizes) == {1}


def test_event_serialization_is_lossless_and_deduplicates_contexts():
    rng, num_events = np.random.default_rng(0), 50_000

    def generate_tokens(*shape):
        hashes = rng.integers(-(2**63), 0, shape)
        word_ids = rng.integers(1, 999, shape)
        return np.where(rng.random(shape) < 1 / 3, hashes, word_ids)

    ones = np.ones(num_events, np.int64)
    contexts = generate_tokens(3, num_events // 25)
    events = Events(
        ones, ones, ones, generate_tokens(num_events), np.tile(contexts, 25)
    ).reaching(repeat(ones), 20)
    assert events.values.sum() == num_events and len(events.to_bytes()) < 6 * num_events
    for subset in (events, events.at(np.arange(0))):
        assert all(map(np.array_equal, Events.from_bytes(subset.to_bytes()), subset))
