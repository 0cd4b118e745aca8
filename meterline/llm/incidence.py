"""Shingle sets and blockwise multiplication of the sparse document-shingle incidence matrix."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterline.llm.arrays import (
    extend_hashes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack,
    concat_ranges,
    run_length_encode,
    slice_by_size,
    unpack,
)
from meterline.llm.words import Words

# Cost of one multiplication in a sparse matrix product relative to one in a dense product.
_DENSE_SPEEDUP = 400
_CELLS_PER_BATCH = 1_000_000


def shingle_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word n-grams, after ASCII lowercasing.

    A text with fewer than ``ngram_size`` words forms a single shingle, and a text with no words has none.
    """
    words = Words.of(pc.ascii_lower(texts))
    padded_counts = np.maximum(words.counts, ngram_size)
    offsets = lengths_to_offsets(padded_counts)
    padded_hashes = np.zeros(offsets[-1] + ngram_size, np.int64)
    padded_hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    shingles = padded_hashes[:-ngram_size]
    for shift in range(1, ngram_size):
        shingles = extend_hashes(shingles, padded_hashes[shift : shift - ngram_size])
    shingle_counts = np.where(words.counts > 0, padded_counts - ngram_size + 1, 0)
    return [
        run_length_encode(np.sort(shingles[start : start + count]))[0]
        for start, count in zip(offsets.tolist(), shingle_counts.tolist())
    ]


@dataclass(frozen=True)
class Block:
    """A row block of the incidence matrix in compressed sparse column form.

    ``rows`` holds row indices grouped by shingle, with ``counts[i]`` entries for ``shingles[i]``.
    """

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray
    counts: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(
        cls,
        nodes: np.ndarray,
        copies: np.ndarray,
        sizes: np.ndarray,
        all_shingles: np.ndarray,
    ) -> "Block":
        order = np.argsort(all_shingles, kind="stable")
        return cls(
            nodes,
            copies,
            sizes,
            *run_length_encode(all_shingles[order]),
            lengths_to_parent_indices(sizes)[order],
        )

    @classmethod
    def from_bytes(cls, packed: bytes) -> "Block":
        *arrays, row_deltas = unpack(packed)
        return cls(*arrays, np.cumsum(row_deltas))

    def to_bytes(self) -> bytes:
        """Serialize the block with delta-encoded row indices.

        For near-duplicates almost every delta is 1, which compresses to a fraction of a bit.
        """
        return pack(
            self.nodes,
            self.copies,
            self.sizes,
            self.shingles,
            self.counts,
            np.diff(self.rows, prepend=0),
        )

    def overlaps(self, other: "Block") -> np.ndarray:
        """Count the shingles shared by each pair of rows by multiplying this block by the transpose of ``other``."""
        positions = np.searchsorted(other.shingles, self.shingles).clip(
            max=len(other.shingles) - 1
        )
        left_columns = np.flatnonzero(other.shingles[positions] == self.shingles)
        right_columns = positions[left_columns]
        pair_counts = self.counts[left_columns] * other.counts[right_columns]
        overlaps = np.zeros((len(self.nodes), len(other.nodes)), np.int64)
        is_dense = pair_counts * _DENSE_SPEEDUP > overlaps.size
        dense_indices = np.flatnonzero(is_dense)
        sparse_indices = np.flatnonzero(~is_dense)
        for batch in slice_by_size(
            np.full(len(dense_indices), max(overlaps.shape)), _CELLS_PER_BATCH
        ):
            overlaps += (
                self._matrix(left_columns[dense_indices[batch]])
                @ other._matrix(right_columns[dense_indices[batch]]).T
            ).astype(np.int64)
        for batch in slice_by_size(pair_counts[sparse_indices], _CELLS_PER_BATCH):
            column_positions, left_rows = self._entries(
                left_columns[sparse_indices[batch]]
            )
            entry_indices, right_rows = other._entries(
                right_columns[sparse_indices[batch]][column_positions]
            )
            np.add.at(
                overlaps.ravel(),
                left_rows[entry_indices] * len(other.nodes) + right_rows,
                1,
            )
        return overlaps

    @cached_property
    def _starts(self) -> np.ndarray:
        return lengths_to_offsets(self.counts)

    def _entries(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position within ``columns`` and the row index of each nonzero entry in those columns."""
        counts = self.counts[columns]
        return (
            lengths_to_parent_indices(counts),
            self.rows[concat_ranges(self._starts[columns], counts)],
        )

    def _matrix(self, columns: np.ndarray) -> np.ndarray:
        column_positions, rows = self._entries(columns)
        matrix = np.zeros((len(self.nodes), len(columns)), np.float32)
        matrix[rows, column_positions] = 1
        return matrix
