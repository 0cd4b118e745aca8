import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterline.llm.packing import (
    TextTokenizer,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from meterline.llm.packing_plan import (
    PackingPattern,
    SubsetSumIndex,
    best_fit,
    plan_patterns,
)
from meterline.llm.queries import PACKING_TOKENIZER_FILE, tokenizer_path
from tests.builders import create_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)


def _count_sequences(patterns):
    return sum(pattern.sequences for pattern in patterns)


@settings(deadline=None, max_examples=50)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 5, 10**12]), min_size=1, max_size=30))
@pytest.mark.parametrize("planner", [plan_patterns, best_fit])
def test_plan_packs_each_piece_once_within_capacity(planner, counts):
    packed_counts = Counter()
    for lengths, num_sequences in planner(np.array([0, *counts])):
        assert 0 < sum(lengths) <= len(counts) and num_sequences > 0
        packed_counts.update(
            {
                length: count * num_sequences
                for length, count in Counter(lengths).items()
            }
        )
    assert [packed_counts[length] for length in range(1, len(counts) + 1)] == counts


def test_exact_fit_uses_fewer_sequences_than_best_fit():
    counts = np.bincount([5, 4, 3, 3, 3, 2], minlength=11)
    assert (
        plan_patterns(counts)
        == [PackingPattern((5, 3, 2), 1), PackingPattern((4, 3, 3), 1)]
        and _count_sequences(best_fit(counts)) == 3
    )


def test_subset_sum_respects_available_piece_counts():
    index = SubsetSumIndex(np.bincount([3, 3, 7], minlength=14))
    assert [index.take_exactly(target) for target in (9, 13, 6)] == [
        None,
        [3, 3, 7],
        None,
    ]


@pytest.mark.parametrize("median", [20, 100, 250])
def test_sequence_count_is_close_to_lower_bound(median):
    lengths = (
        np.random.default_rng(0).lognormal(math.log(median), 0.9, 20_000).astype(int)
        % 1_024
        + 1
    )
    assert (
        _count_sequences(plan_patterns(np.bincount(lengths, minlength=1_025)))
        <= 1.005 * lengths.sum() / 1_024 + 1
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_full_text_encoding_regardless_of_whitespace_sensitivity(name):
    rng = random.Random(0)
    reference = Tokenizer.from_file(tokenizer_path(name))
    fragments = [*"aB1'.  \n\t ́😀Σ\x1c", "'s", "<|endoftext|>", "the"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(500)]
    ids, counts = TextTokenizer(tokenizer_path(name)).encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(0)
    path = tokenizer_path(PACKING_TOKENIZER_FILE)
    capacity = 64
    texts = [
        *[generate_text(rng, rng.randrange(40)) for _ in range(100)],
        *["the same"] * 100,
    ]
    rows = [
        *enumerate([*texts, "a " * 63, "a " * 64, generate_text(rng, 5_000)]),
        *EDGE_CASE_DOCUMENTS,
    ]
    reference = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start // capacity, start, *ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        )

    pieces_df = tokenize_and_split(
        create_documents_df(spark, rows), TextTokenizer(path), 1, capacity
    )
    packed_df = pack_pieces(with_clashing_columns(pieces_df), capacity)
    sequences = {
        r.sequence_id: np.frombuffer(r.ids, "<u4").tolist()
        for r in assemble_sequences(packed_df).collect()
    }
    actual = [
        (r.doc_id, r.piece, r.start, *sequences[r.sequence_id][r.offset :][: r.length])
        for r in packed_df.collect()
    ]
    assert Counter(actual) == expected
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == capacity
    )
    assert len(sequences) <= math.ceil(sum(map(len, sequences.values())) / capacity) + 1


def test_packing_handles_empty_input(spark):
    pieces_df = tokenize_and_split(
        create_documents_df(spark, []),
        TextTokenizer(tokenizer_path(PACKING_TOKENIZER_FILE)),
        1,
    )
    assert pack_pieces(pieces_df).collect() == []


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            create_df(
                spark, [(1, 0, length)], "doc_id bigint, piece int, length bigint"
            ),
            10,
        )
