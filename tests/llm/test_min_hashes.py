import random

import pytest
import xxhash

from meterline.llm.min_hashes import Banding
from tests.builders import create_df
from tests.llm.corpus import generate_text

REPLICAS = {3: 32, 4: 10, 8: 5, 10: 1}
LINES = [
    "a",
    "é é ab",
    "x" * 300,
    *[
        generate_text(random.Random(num_words), num_words)
        for num_words in (4, 9, 25, 400)
    ],
]


def _reference_signature(line, width, bands):
    padded = f"##{line}##".encode()
    seeds = [
        xxhash.xxh64_intdigest((1 + n).to_bytes(4, "little"), seed=42)
        for n in range(REPLICAS[width])
    ]
    shingles = [
        padded[start : start + width] for start in range(len(padded) - width + 1)
    ]
    hash_ring = {
        xxhash.xxh64_intdigest(shingle, seed=seed) | 1
        for shingle in shingles
        for seed in seeds
    }
    probes = [
        2 * (((band + offset) << 63) // (2 * bands)) - 2**63
        for band in range(bands)
        for offset in (0, bands)
    ]
    return [
        min(hash_ring, key=lambda hash_value: (hash_value - probe) % 2**64) >> 1
        & 0xFFFF
        for probe in probes
    ]


def _compute_signatures(spark, bands):
    lines_df = create_df(
        spark,
        [(n, len(line), line) for n, line in enumerate(LINES)],
        "node int, length int, line string",
    )
    return Banding(bands, 0).signatures(lines_df.repartition(2, "node"), 0.8)


@pytest.mark.parametrize("bands", [8, 40, 64])
def test_signatures_match_hash_ring_reference(spark, bands):
    rows = _compute_signatures(spark, bands).collect()
    assert {row.node for row in rows} == set(range(len(LINES)))
    for row in rows:
        hashes = [
            packed >> shift & 0xFFFF
            for packed in row.signature
            for shift in range(0, 64, 16)
        ]
        assert hashes == _reference_signature(LINES[row.node], row.width, bands)


def test_shingles_are_neither_sorted_nor_shuffled(spark, capsys):
    _compute_signatures(spark, 40).explain()
    plan = capsys.readouterr().out
    assert (
        "sort_array" not in plan
        and "transform(" not in plan
        and plan.count("Exchange") == 1
    )
