import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.llm.arrays import (
    find_frequent_candidates,
    pack,
    fast_mod,
    slice_by_size,
    unpack,
)
from meterline.llm.linking import find_local_roots
from meterline.llm.words import WordCache, Words, hash_words
from tests.llm.corpus import find_connected_components, tokenize

no_deadline_settings = settings(deadline=None, max_examples=50)


@no_deadline_settings
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1))))
def test_pack_unpack_round_trip(arrays):
    assert [
        array.tolist()
        for array in unpack(pack(*[np.array(values, np.int64) for values in arrays]))
    ] == arrays


@no_deadline_settings
@given(st.lists(st.integers(0, 50)), st.integers(1, 40))
def test_slices_cover_input_and_stay_near_size_limit(sizes, limit):
    chunks = [
        sizes[chunk_slice] for chunk_slice in slice_by_size(np.array(sizes), limit)
    ]
    assert sum(chunks, []) == sizes
    assert all(chunk and sum(chunk) - max(chunk) <= limit for chunk in chunks)


@no_deadline_settings
@given(st.lists(st.text("ab é\t\n\x0b\x1c ", max_size=8), min_size=1))
def test_words_split_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(["cut off", *texts])[1:])
    assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
    assert words.distinct.take(words.codes).to_pylist() == tokenize(" ".join(texts))


@no_deadline_settings
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_local_roots_match_reference_connected_components(edges):
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    assert find_local_roots(30, src, dst).tolist() == list(
        find_connected_components(range(30), edges).values()
    )


def test_cache_eviction_keeps_frequent_words_and_preserves_results():
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [list(word) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode_words, capacity_bytes=600)
    for i in range(100):
        words = [b"frequent", b"rare %d" % (i % 50)]
        assert cache.look_up(pa.array(words)).to_pylist() == [
            list(word) for word in words
        ]
    assert (cache_misses.count(b"frequent"), cache_misses.count(b"rare 20")) == (1, 2)


@no_deadline_settings
@given(st.lists(st.text("ab é\0\x08\t\n\r\x0e\x1c", max_size=30), min_size=1))
def test_hashes_match_iff_words_are_equal(texts):
    texts = [
        *texts,
        *(
            f"{'a' * size} {'a' * size}b b{'a' * size} {'a' * size}\0"
            for size in range(70)
        ),
        *texts,
    ]
    hashes, counts = hash_words(pa.array(["cut off", *texts])[1:])
    words = tokenize(" ".join(texts))
    assert counts.tolist() == [len(tokenize(text)) for text in texts]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


@no_deadline_settings
@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.integers(1, 10**6))
def test_fast_mod_matches_modulo_across_int64_range(values, divisor):
    values = [-(2**63), *values]
    assert fast_mod(np.array(values), divisor).tolist() == [
        value % divisor for value in values
    ]


def test_candidates_include_all_frequent_hashes_and_few_rare_ones():
    distinct_hashes = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 10_000)
    hashes = np.concatenate([distinct_hashes, np.repeat(distinct_hashes[:10], 19)])
    candidates = hashes[find_frequent_candidates(hashes, 20)]
    assert (
        np.isin(candidates, distinct_hashes[:10]).sum() == 200 and len(candidates) < 300
    )
