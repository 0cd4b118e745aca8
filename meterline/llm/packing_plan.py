"""Plan the bin packing of pieces into sequences using only a histogram of piece lengths.

The plan is a list of patterns with repeat counts. Its size depends on the capacity, not on the corpus.
"""

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np

_MAX_COMBINATION_SIZE = 3


class PackingPattern(NamedTuple):
    """A combination of piece ``lengths`` and the number of ``sequences`` that use it."""

    lengths: tuple[int, ...]
    sequences: int


class SubsetSumIndex:
    """Tracks the available pieces and how many singles, pairs and triples of them sum to each total length."""

    def __init__(self, counts: np.ndarray):
        self.counts = np.zeros(len(counts), np.int64)
        self._ways = np.zeros((_MAX_COMBINATION_SIZE + 1, len(counts)), np.int64)
        self._ways[0, 0] = 1
        for length in np.flatnonzero(counts).tolist():
            self.add(length, counts[length])

    def add(self, length: int, delta: int) -> None:
        """Adjust the piece count for ``length`` by ``delta``. Counts above three add no new combinations."""
        old_capped_count = min(self.counts[length], _MAX_COMBINATION_SIZE)
        self.counts[length] += delta
        capped_delta = (
            min(self.counts[length], _MAX_COMBINATION_SIZE) - old_capped_count
        )
        sizes = range(1, _MAX_COMBINATION_SIZE + 1)
        for _ in range(capped_delta):
            for size in reversed(sizes):
                self._ways[size, length:] += self._ways[size - 1, :-length]
        for _ in range(-capped_delta):
            for size in sizes:
                self._ways[size, length:] -= self._ways[size - 1, :-length]

    def longest(self, max_length: int) -> int:
        """Return the longest available length up to ``max_length``, or 0 if there is none."""
        lengths = np.flatnonzero(self.counts[: max_length + 1])
        return int(lengths[-1]) if len(lengths) else 0

    def take_exactly(self, target: int) -> list[int] | None:
        """Remove the fewest pieces (at most three) summing to ``target``. Return their lengths, or None if no match."""
        sizes = np.flatnonzero(self._ways[:, target])
        return self._take(target, int(sizes[0])) if len(sizes) else None

    def _take(self, target: int, size: int) -> list[int]:
        """Take ``size`` pieces summing to ``target``, preferring similar lengths to save short ones for small gaps."""
        if size == 0:
            return []
        candidates = np.arange(target // size, 0, -1)
        for length in candidates[
            (self.counts[candidates] > 0)
            & (self._ways[size - 1, target - candidates] > 0)
        ].tolist():
            self.add(length, -1)
            if self._ways[size - 1, target - length]:
                return [length, *self._take(target - length, size - 1)]
            self.add(length, 1)
        raise AssertionError("The index promised a combination")


def plan_patterns(counts: np.ndarray) -> list[PackingPattern]:
    """Pack ``counts[length]`` pieces of each positive length into sequences of capacity ``len(counts) - 1``.

    Each sequence starts with the longest piece. The next longest pieces that fit are added until the index has an
    exact match for the remaining capacity. A full pattern is repeated as often as the piece counts allow. Lengths
    that cannot start a full pattern are packed last, using best-fit decreasing.
    """
    capacity = len(counts) - 1
    index = SubsetSumIndex(counts)
    residual = np.zeros(len(counts), np.int64)
    patterns = []
    while first_length := index.longest(capacity):
        lengths = _fill_sequence(index, first_length, capacity)
        if sum(lengths) == capacity:
            unique_lengths, required_counts = np.unique(lengths, return_counts=True)
            num_sequences = int((index.counts[unique_lengths] // required_counts).min())
            for length, num_pieces in zip(
                unique_lengths.tolist(), required_counts.tolist()
            ):
                index.add(length, -num_pieces * num_sequences)
            patterns.append(
                PackingPattern(tuple(sorted(lengths, reverse=True)), num_sequences)
            )
        else:
            residual[first_length] = index.counts[first_length]
            index.add(first_length, -residual[first_length])
    return patterns + best_fit(residual)


def best_fit(counts: np.ndarray) -> list[PackingPattern]:
    """Run best-fit decreasing on a length histogram, filling sequences with the same pattern in bulk."""
    capacity = len(counts) - 1
    bins: list[tuple[int, PackingPattern]] = [
        (capacity, PackingPattern((), int(counts.sum())))
    ]
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining_pieces = int(counts[length])
        while remaining_pieces:
            free_space, (lengths, num_sequences) = bins.pop(
                bisect_left(bins, (length,))
            )
            per_sequence = min(free_space // length, remaining_pieces)
            num_filled = min(num_sequences, remaining_pieces // per_sequence)
            remaining_pieces -= num_filled * per_sequence
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    PackingPattern(lengths + (length,) * per_sequence, num_filled),
                ),
            )
            if num_filled < num_sequences:
                insort(
                    bins,
                    (free_space, PackingPattern(lengths, num_sequences - num_filled)),
                )
    return [pattern for _, pattern in bins if pattern.lengths]


def _fill_sequence(
    index: SubsetSumIndex, first_length: int, capacity: int
) -> list[int]:
    """Greedily choose piece lengths for one sequence, which may not end up full. The index is restored on return."""
    index.add(first_length, -1)
    selected, free_space = [(first_length, 1)], capacity - first_length
    while (complement := index.take_exactly(free_space)) is None:
        min_length = int(np.argmax(index.counts > 0))
        if not (length := index.longest(max(free_space - min_length, 0))):
            break
        # Three pieces cannot fill more than three times the longest length, so fill the excess in one step.
        num_pieces = min(
            int(index.counts[length]),
            max(1, free_space // length - _MAX_COMBINATION_SIZE),
        )
        index.add(length, -num_pieces)
        selected.append((length, num_pieces))
        free_space -= length * num_pieces
    selected += [(length, 1) for length in complement or []]
    for length, num_pieces in selected:
        index.add(length, num_pieces)
    return [length for length, num_pieces in selected for _ in range(num_pieces)]
