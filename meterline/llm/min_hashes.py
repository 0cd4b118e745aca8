"""MinHash signatures over the byte shingles of lines (Broder, 1997), using only DataFrame operations.

Two lines share a MinHash with probability equal to the Jaccard similarity of their shingles. An LSH *band* consists
of two MinHashes. The number of bands is chosen so that lines at a given similarity rarely differ in every band.

One-permutation hashing derives all MinHashes of a line from one hash per shingle (Shrivastava and Li, ICML 2014):
the hashes lie on a ring, and each of a set of evenly spaced sample points (*marks*) selects the next hash. Marks are
independent unless they select the same hash.

Shingles are exploded into rows and marks are computed as aggregates, because Spark generates code for aggregates
but interprets higher-order array functions.
"""

import math
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    expr,
    greatest,
    inline,
    lit,
    sequence,
    shiftright,
    struct,
    substr,
    when,
    xxhash64,
)

# Shingle width for a pair, keyed by the length that its longer line exceeds. An edit changes fewer shingles when
# they are narrow, but long lines share many narrow shingles by chance.
_SHINGLE_WIDTHS = {0: 3, 20: 4, 40: 8, 100: 10}
# Number of hashes per shingle, keyed by width, so that short lines also fill the hash ring.
_REPLICAS = {3: 32, 4: 10, 8: 5, 10: 1}
_PADDING = "##"
# Each 64-bit word packs four 16-bit MinHashes in a signature, or sixteen 4-bit MinHashes in a sketch.
_PER_NUMBER, _BANDS_PER_SKETCH_NUMBER = 4, 8
_SKETCH_MISS_FRACTION = 0.1
# The ring is partitioned into arcs, and each hash is aggregated only into the marks of its own arc.
_MARKS_PER_ARC = 8


class Banding(NamedTuple):
    """LSH parameters: the number of ``bands``, and the matching MinHashes (``agreeing``) a candidate pair needs."""

    bands: int
    agreeing: int

    @classmethod
    def planned(cls, jaccard: float, miss_rate: float) -> "Banding":
        """Choose parameters so bands and sketches together miss at most ``miss_rate`` of pairs at this similarity."""
        if not (0 < jaccard < 1 and 0 < miss_rate < 1):
            raise ValueError(
                "The overlap and the miss rate must be above 0 and below 1"
            )
        min_bands = math.log(miss_rate * (1 - _SKETCH_MISS_FRACTION)) / math.log1p(
            -(jaccard**2)
        )
        num_bands = _BANDS_PER_SKETCH_NUMBER * math.ceil(
            min_bands / _BANDS_PER_SKETCH_NUMBER
        )
        num_hashes = 2 * num_bands
        match_prob = jaccard + (1 - jaccard) / 16
        binomial_pmf = (
            math.exp(
                math.log(math.comb(num_hashes, k))
                + k * math.log(match_prob)
                + (num_hashes - k) * math.log1p(-match_prob)
            )
            for k in range(num_hashes)
        )
        return cls(
            num_bands,
            sum(
                cdf <= miss_rate * _SKETCH_MISS_FRACTION
                for cdf in accumulate(binomial_pmf)
            ),
        )

    def signatures(self, lines: DataFrame, min_similarity: float) -> DataFrame:
        """Replace ``line`` with a shingle ``width`` and its MinHash ``signature``.

        The input must also have ``length`` and columns that identify the line. A line gets one row for each width
        used by lines of equal or greater length that could be similar to it. Partition the input by an identifying
        column to avoid shuffling the shingles.
        """
        length = col("length")
        upper_bounds = [*list(_SHINGLE_WIDTHS)[1:], math.inf]
        shingle_specs = [
            when(
                (length > lower * min_similarity) & (length <= upper),
                struct(lit(width), lit(_REPLICAS[width])),
            )
            for (lower, width), upper in zip(_SHINGLE_WIDTHS.items(), upper_bounds)
        ]
        padded = lines.withColumn(
            "padded", concat(lit(_PADDING), "line", lit(_PADDING)).cast("binary")
        )
        with_widths = padded.select(
            "*", inline(array_compact(array(*shingle_specs))).alias("width", "replicas")
        )
        start_positions = sequence(
            lit(1), greatest(lit(1), F.length("padded") - col("width") + 1)
        )
        replicated = with_widths.withColumn(
            "replica", explode(sequence(lit(1), "replicas"))
        )
        shingle_hash = xxhash64("replica", substr("padded", "at", "width")).bitwiseOR(1)
        id_columns = [*lines.drop("line").columns, "width"]
        hashes = replicated.withColumn("at", explode(start_positions)).select(
            *id_columns, shingle_hash.alias("hash")
        )
        minhashes = _sample_ring_hashes(hashes, id_columns, 2 * self.bands)
        # Each band uses two marks on opposite sides of the ring.
        marks = [
            band + offset for band in range(self.bands) for offset in (0, self.bands)
        ]
        truncated_hashes = [
            f"shiftright(taken_{mark}, 1) & {2**16 - 1}" for mark in marks
        ]
        bit_fields = [
            f"shiftleft({bits}, {16 * (n % _PER_NUMBER)})"
            for n, bits in enumerate(truncated_hashes)
        ]
        return minhashes.select(*id_columns, _pack_bits(bit_fields).alias("signature"))

    def values(self) -> list[Column]:
        """Extract the 32-bit value of each band from ``signature``."""
        return [
            expr(f"shiftright(signature[{n // 2}], {32 * (n % 2)}) & {2**32 - 1}")
            for n in range(self.bands)
        ]

    def sketch(self) -> Column:
        """Compress ``signature`` to four bits per MinHash, which is small enough to attach to every bucket key."""
        low_bits_mask = 0x000F000F000F000F
        return _pack_bits(
            [
                f"shiftleft(signature[{n}] & {low_bits_mask}, {4 * (n % 4)})"
                for n in range(self.bands // 2)
            ]
        )

    def are_close(self, left_column: str, right_column: str) -> Column:
        """Check whether two sketch columns match in at least ``agreeing`` MinHashes."""

        def count_mismatches(index: int) -> str:
            diff_bits = " | ".join(
                f"shiftright({left_column}[{index}] ^ {right_column}[{index}], {bit})"
                for bit in range(4)
            )
            return f"bit_count(({diff_bits}) & {0x1111111111111111})"

        word_indices = range(self.bands // _BANDS_PER_SKETCH_NUMBER)
        return (
            expr(" + ".join(map(count_mismatches, word_indices)))
            <= 2 * self.bands - self.agreeing
        )


def _sample_ring_hashes(
    hashes: DataFrame, id_columns: list[str], num_marks: int
) -> DataFrame:
    """Return one row per ring, with the first ``hash`` after each mark as ``taken_0``, ``taken_1`` and so on."""
    arcs = range(num_marks // _MARKS_PER_ARC)
    positions = range(_MARKS_PER_ARC)
    headroom_bits = num_marks.bit_length() + 1
    preceding_mark = (
        shiftright(shiftright("hash", headroom_bits) * num_marks, 64 - headroom_bits)
        + num_marks // 2
    )
    arc_minima = (
        hashes.withColumn("mark", preceding_mark)
        .selectExpr(
            *id_columns,
            "hash",
            f"mark div {_MARKS_PER_ARC} arc",
            f"mark % {_MARKS_PER_ARC} place",
        )
        .groupBy(*id_columns, "arc")
        .agg(
            *[
                expr(f"min(if(place >= {pos}, hash, NULL)) next_{pos}")
                for pos in positions
            ]
        )
    )
    marks = [(arc, pos) for arc in arcs for pos in positions]
    rings = arc_minima.groupBy(*id_columns).agg(
        *[
            expr(f"min(if(arc = {arc}, next_{pos}, NULL)) next_{arc}_{pos}")
            for arc, pos in marks
        ]
    )
    # A mark with no later hash in its arc uses the first hash of the following arcs, wrapping around if there is none.
    fallbacks = [
        f"coalesce(array_min(slice(firsts, {arc + 2}, {len(arcs)})), array_min(firsts))"
        for arc in arcs
    ]
    return (
        rings.withColumn("firsts", array(*[f"next_{arc}_0" for arc in arcs]))
        .withColumns({f"beyond_{arc}": expr(fallbacks[arc]) for arc in arcs})
        .selectExpr(
            *id_columns,
            *[
                f"nvl(next_{arc}_{pos}, beyond_{arc}) taken_{n}"
                for n, (arc, pos) in enumerate(marks)
            ],
        )
    )


def _pack_bits(bit_fields: list[str]) -> Column:
    return array(
        *[
            expr(" | ".join(bit_fields[i : i + _PER_NUMBER]))
            for i in range(0, len(bit_fields), _PER_NUMBER)
        ]
    )
