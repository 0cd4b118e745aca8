"""Word tokenization, hashing and caching for chunks of text. Expensive operations run once per distinct word."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from meterline.llm.arrays import flatten_to_bytes, extend_hashes, lengths_to_offsets

_BLOCK_BYTES, _LONG_WORD_BYTES = 8, 64
_PREFIX_BYTE_MASKS = np.array(
    [256**count - 1 for count in range(_BLOCK_BYTES + 1)], np.uint64
)


class Words(NamedTuple):
    """Dictionary-encoded words of all texts. ``codes`` indexes ``distinct``; ``counts`` is the word count per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> "Words":
        """Encode pre-tokenized texts, ignoring empty strings."""
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        offsets -= np.searchsorted(np.flatnonzero(~is_word), offsets)
        return cls(encoded.dictionary, codes[is_word], np.diff(offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word occurrence. Hashes are stable across chunks."""
        distinct = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        ).view(np.int64)[self.codes]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return a 64-bit hash per word and the word count per text.

    Words are hashed in place, eight bytes at a time, which is cheaper than ``Words`` when only hashes are needed.
    """
    data, text_lengths = flatten_to_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    starts, ends = np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T
    blocks = np.ndarray(len(data), "<u8", np.pad(data, (0, _BLOCK_BYTES)), strides=(1,))
    word_lengths = ends - starts

    hashes = extend_hashes(
        word_lengths,
        blocks[starts] & _PREFIX_BYTE_MASKS.take(word_lengths, mode="clip"),
    )
    pending = np.flatnonzero(word_lengths > _BLOCK_BYTES)
    for offset in range(_BLOCK_BYTES, _LONG_WORD_BYTES, _BLOCK_BYTES):
        remaining_bytes = word_lengths[pending] - offset
        block = blocks[starts[pending] + offset] & _PREFIX_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        hashes[pending] = extend_hashes(hashes[pending], block)
        pending = pending[remaining_bytes > _BLOCK_BYTES]
    long_words = (data[start:end] for start, end in zip(starts[pending], ends[pending]))
    hashes[pending] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, long_words), np.uint64
    ).view(np.int64)
    return extend_hashes(hashes, word_lengths), np.diff(
        np.searchsorted(starts, lengths_to_offsets(text_lengths))
    )


class WordCache:
    """Cache for the per-word lists returned by an expensive function. Evicts the least frequently used half when full."""

    def __init__(
        self, func: Callable[[pa.Array], pa.ListArray], capacity_bytes: int = 40 * 2**20
    ):
        self._function = func
        self._capacity_bytes = capacity_bytes
        self._words = pa.array([], pa.binary())
        self._lists = func(self._words)
        self._uses = np.zeros(0, np.int32)

    def look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return the list for each word, computing it on a cache miss. The words must be distinct."""
        distinct_words = distinct_words.cast(pa.binary())
        query_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(query_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[query_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._lists = pa.concat_arrays([self._lists, self._function(new_words)])
        self._uses = np.concatenate([self._uses, np.zeros(len(misses), np.int32)])
        self._uses[cache_indices] += 1

        results = self._lists.take(cache_indices)
        while (
            len(self._words)
            and self._words.nbytes + self._lists.nbytes > self._capacity_bytes
        ):
            most_used = np.argsort(-self._uses)[: len(self._uses) // 2]
            self._words, self._lists, self._uses = (
                self._words.take(most_used),
                self._lists.take(most_used),
                self._uses[most_used] // 2,
            )
        return results
