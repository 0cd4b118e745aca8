"""SentencePiece text normalisation that tracks the source offset of every output byte."""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from meterline.llm.arrays import flatten_to_bytes, lengths_to_offsets, concat_ranges

# Sentinel bytes that never occur in UTF-8 delimit each text, so a batch of texts can be processed as one array.
BEGIN, END = 0xFE, 0xFF
SPACE = ord(" ")
SPACE_SYMBOL = "▁"


class Aligned(NamedTuple):
    """Text bytes, each paired with the offset of its source characters in the original text."""

    data: np.ndarray
    origin: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Aligned":
        data, sizes = flatten_to_bytes(texts)
        data = np.insert(
            data,
            np.repeat(lengths_to_offsets(sizes), 2)[1:-1],
            np.tile([BEGIN, END], len(sizes)),
        )
        text_starts = lengths_to_offsets(sizes + 2)[:-1].astype(np.int32)
        origin = np.arange(len(data), dtype=np.int32) - np.repeat(
            text_starts + 1, sizes + 2
        )
        origin[text_starts] = 0
        continuation_positions = np.flatnonzero(data & 0xC0 == 0x80)
        for _ in range(3):
            origin[continuation_positions] = origin[continuation_positions - 1]
        return cls(data, origin)

    def without(self, positions: np.ndarray) -> "Aligned":
        return (
            Aligned(np.delete(self.data, positions), np.delete(self.origin, positions))
            if len(positions)
            else self
        )


class CharacterMap:
    """A model's precompiled normalisation rules: a double-array trie over UTF-8 bytes that maps to replacements.

    ``verbatim_symbols`` take precedence over the rules and are left unchanged.
    """

    def __init__(self, charsmap: bytes, verbatim_symbols: Sequence[bytes] = ()):
        trie_bytes = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_bytes // 4, 4).astype(np.int64)
        # Unpack the bit fields of each unit in the darts-clone format.
        self._label = units & 0x800000FF
        self._has_leaf = units & 0x100 > 0
        self._offset = (units >> 10) << ((units & 0x200) >> 6)
        self._value = units & 0x7FFFFFFF
        self._replacements = np.frombuffer(charsmap, np.uint8, offset=4 + trie_bytes)
        self._terminators = np.flatnonzero(self._replacements == 0)
        self._verbatim = b"|".join(
            map(re.escape, sorted(verbatim_symbols, key=len, reverse=True))
        )

    def apply(self, text: Aligned) -> Aligned:
        """Apply the rules left to right by longest-prefix match, leaving unmatched characters unchanged."""
        data = text.data
        match_lengths, source_offsets = self._longest_matches(data)
        starts = np.flatnonzero(match_lengths)
        output_sizes = np.ones(len(data), np.int64)
        output_sizes[starts] = (
            self._terminators[
                np.searchsorted(self._terminators, source_offsets[starts])
            ]
            - source_offsets[starts]
        )
        source_offsets[starts] += len(data)
        for match in (
            re.finditer(b"(?=(%s))" % self._verbatim, data.tobytes())
            if self._verbatim
            else ()
        ):
            match_lengths[match.start()] = output_sizes[match.start()] = len(match[1])
            source_offsets[match.start()] = match.start()
        starts = _select_non_overlapping_matches(match_lengths)
        output_sizes[concat_ranges(starts + 1, match_lengths[starts] - 1)] = 0
        source_buffer = np.concatenate([data, self._replacements])
        return Aligned(
            source_buffer[concat_ranges(source_offsets, output_sizes)],
            np.repeat(text.origin, output_sizes),
        )

    def _longest_matches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's longest match length and replacement offset, or 0 and the position if unmatched.

        The trie traversal is vectorised over all characters and advances one byte per iteration.
        """
        match_lengths = np.zeros(len(data), np.int64)
        source_offsets = np.arange(len(data))
        starts = np.flatnonzero((data & 0xC0 != 0x80) & (data < BEGIN))
        nodes = np.full(len(starts), self._offset[0])
        length = 0
        while len(starts):
            next_bytes = data[starts + length]
            nodes ^= next_bytes
            has_transition = (
                (self._label[nodes] == next_bytes)
                & (next_bytes > 0)
                & (next_bytes < BEGIN)
            )
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            length = length + 1
            is_match = self._has_leaf[nodes]
            nodes ^= self._offset[nodes]
            match_lengths[starts[is_match]], source_offsets[starts[is_match]] = (
                length,
                self._value[nodes[is_match]],
            )
        return match_lengths, source_offsets


class Normalizer(NamedTuple):
    """Applies the model's character map, if any, followed by its whitespace rules."""

    character_map: CharacterMap | None
    adds_leading_space: bool
    removes_extra_spaces: bool

    def normalize(self, texts: pa.Array) -> Aligned:
        """Normalise texts for tokenisation, using a plain space in place of the model's space symbol."""
        text = Aligned.of(texts)
        has_content = text.data[np.flatnonzero(text.data == BEGIN) + 1] != END
        if self.character_map:
            text = self.character_map.apply(text)
        if self.removes_extra_spaces:
            space_positions = np.flatnonzero(text.data == SPACE)
            text = text.without(
                space_positions[np.isin(text.data[space_positions - 1], (SPACE, BEGIN))]
            )
        if self.adds_leading_space:
            starts = np.flatnonzero(text.data == BEGIN)[has_content] + 1
            text = Aligned(
                np.insert(text.data, starts, SPACE),
                np.insert(text.origin, starts, text.origin[starts]),
            )
        text = _replace_space_symbols(text)
        return _strip_trailing_spaces(text) if self.removes_extra_spaces else text


def _select_non_overlapping_matches(match_lengths: np.ndarray) -> np.ndarray:
    """Return the start positions of matches that do not begin inside a previously selected match."""
    starts = np.flatnonzero(match_lengths)
    ends = starts + match_lengths[starts]
    is_selected = np.ones(len(starts), bool)
    for match_idx in np.flatnonzero(ends[:-1] > starts[1:]):
        if is_selected[match_idx]:
            is_selected[match_idx + 1 : np.searchsorted(starts, ends[match_idx])] = (
                False
            )
    return starts[is_selected]


def _replace_space_symbols(text: Aligned) -> Aligned:
    """Replace literal space symbols with plain spaces, since the model treats them as equivalent."""
    lead_byte, *continuation_bytes = SPACE_SYMBOL.encode()
    positions = np.flatnonzero(text.data == lead_byte)
    for offset, byte in enumerate(continuation_bytes, 1):
        positions = positions[text.data[positions + offset] == byte]
    text.data[positions] = SPACE
    return text.without(
        concat_ranges(positions + 1, np.full(len(positions), len(continuation_bytes)))
    )


def _strip_trailing_spaces(text: Aligned) -> Aligned:
    non_space_positions = np.flatnonzero(text.data != SPACE)
    is_end = text.data[non_space_positions] == END
    new_ends = non_space_positions[np.flatnonzero(is_end) - 1] + 1
    text.data[new_ends] = END
    return text.without(
        concat_ranges(new_ends + 1, non_space_positions[is_end] - new_ends)
    )
