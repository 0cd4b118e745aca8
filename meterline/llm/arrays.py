"""NumPy and Arrow helpers for the code that runs inside tasks."""

import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

_HEADER = struct.Struct("<Bq")
# The width in the header of an array whose 64-bit numbers are not cut into bytes.
_WHOLE = 0
# The bytes of small numbers repeat in short runs by chance, and looking for those takes time and saves nothing.
_ZSTD_PARAMS = zstandard.ZstdCompressionParameters(
    strategy=zstandard.STRATEGY_FAST, min_match=7, hash_log=8
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges with these starts and lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value and the length of each run of equal neighbours."""
    is_start = np.ones(len(values) + 1, bool)
    is_start[1:-1] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return values[starts[:-1]], starts[1:] - starts[:-1]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices of about equal total size. A slice passes the limit by less than one item."""
    if len(sizes):
        ends = np.cumsum(sizes, dtype=np.int64)
        targets = np.linspace(0, ends[-1], ends[-1] // limit + 2)[1:-1]
        cuts = sorted({0, *(np.searchsorted(ends, targets) + 1).tolist(), len(sizes)})
        yield from (slice(start, stop) for start, stop in pairwise(cuts))


def extend_hashes(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The 64-bit hashes of sequences that have grown by one item each. The constants are those of SplitMix64."""
    mixed = hashes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + items.view(
        np.uint64
    )
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    return mixed.view(np.int64)


def fast_mod(numbers: np.ndarray, divisor: int) -> np.ndarray:
    """``numbers % divisor``. NumPy divides many numbers at once, but takes remainders one by one."""
    return numbers - numbers // divisor * divisor


def find_frequent_candidates(
    hashes: np.ndarray, needed: float, weights: np.ndarray | None = None
) -> np.ndarray:
    """The places of the hashes whose last bits have enough weight in all. No other hash can have that much."""
    cells = hashes & (2 ** (len(hashes) // 2).bit_length() - 1)
    return np.flatnonzero((np.bincount(cells, weights) >= needed)[cells])


def list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """The bytes of an array, cut at the offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the length of each text."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def pack(*arrays: np.ndarray) -> bytes:
    """Integer arrays as one compact value for a shuffle: each in the narrowest type that holds it, compressed."""
    parts = []
    for_hashes = zstandard.ZstdCompressor(1)
    for_bytes = zstandard.ZstdCompressor(compression_params=_ZSTD_PARAMS)
    for array in arrays:
        largest = max(int(array.max(initial=0)), -int(array.min(initial=0)))
        width = (
            1
            if largest < 2**7
            else 2 if largest < 2**15 else 4 if largest < 2**31 else 8
        )
        if width == 8 and (array[1:] < array[:-1]).any():
            # Unsorted hashes stay whole, as they compress only by repeating.
            width, content = _WHOLE, for_hashes.compress(
                array.astype("<q", copy=False).tobytes()
            )
        else:
            # Bytes of equal significance go together, which is what makes small numbers compress.
            narrow = array.astype(f"i{width}")
            content = for_bytes.compress(
                b"".join((narrow >> 8 * byte).astype(np.uint8) for byte in range(width))
            )
        parts += [_HEADER.pack(width, len(content)), content]
    return b"".join(parts)


def unpack(packed: bytes) -> list[np.ndarray]:
    """The arrays that went into ``pack``, as 64-bit integers."""
    arrays = []
    at = 0
    decompressor = zstandard.ZstdDecompressor()
    while at < len(packed):
        width, size = _HEADER.unpack_from(packed, at)
        at += _HEADER.size + size
        content = decompressor.decompress(packed[at - size : at])
        if width == _WHOLE:
            array = np.frombuffer(content, "<q")
        else:
            planes = np.frombuffer(content, np.uint8).reshape(width, -1)
            array = planes[-1].view(np.int8).astype(f"i{width}")
            for plane in planes[:-1][::-1]:
                array <<= 8
                array |= plane
        arrays.append(array.astype(np.int64))
    return arrays


def split_hashes(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Set negative hashes apart from the small numbers among them, which would else be packed just as wide."""
    return np.maximum(numbers, -1) + 1, numbers.take(np.flatnonzero(numbers < 0))


def join_hashes(small: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Undo ``split_hashes``."""
    numbers = small - 1
    numbers[np.flatnonzero(small == 0)] = hashes
    return numbers
