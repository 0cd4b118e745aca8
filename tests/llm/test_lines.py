import random
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
import xxhash

from meterline.llm.edit_distance import are_similar
from meterline.llm.lines import (
    LineMatchConfig,
    dedup_lines,
    compute_simhashes,
    with_normalized_line,
)
from tests.builders import create_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    apply_random_edits,
    find_connected_components,
    generate_text,
)


def _simhash(line):
    hashes = {
        word: xxhash.xxh64_intdigest(word.encode(), seed=42) for word in line.split(" ")
    }
    bit_weights = [
        sum(len(w.encode()) * (1 if h >> bit & 1 else -1) for w, h in hashes.items())
        for bit in range(64)
    ]
    return sum(1 << bit for bit, weight in enumerate(bit_weights) if weight > 0)


def _are_similar(left, right):
    if 5 * abs(len(left) - len(right)) > max(len(left), len(right)):
        return False
    return 5 * duckdb.execute("SELECT levenshtein(?, ?)", [left, right]).fetchone()[
        0
    ] <= max(len(left), len(right))


def _normalize_line(line):
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


def _brute_force_deduplicate(rows):
    """Deduplicate the documents' lines by comparing all pairs using only edit similarity."""
    lines = {
        line
        for _, text in rows
        for line in map(_normalize_line, (text or "").split("\n"))
        if line
    }
    components = find_connected_components(
        lines, [p for p in combinations(lines, 2) if _are_similar(*p)]
    )
    seen = set()
    results = {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        retained_lines = []
        for line in (text or "").split("\n"):
            component = components.get(_normalize_line(line))
            if component is None or component not in seen:
                retained_lines.append(line)
            seen.add(component)
        results[doc_id, text] = (
            text and "\n".join(retained_lines),
            (text or "").count("\n") + 1 - len(retained_lines),
        )
    return Counter((doc_id, *results[doc_id, text]) for doc_id, text in rows)


def _build_corpus():
    rng = random.Random(0)
    base_lines = [generate_text(rng, length) for length in (8, 30, 60, 60)]

    def generate_line():
        base = rng.choice(base_lines)
        reordered = " ".join(sorted(base.split()))
        variants = [
            apply_random_edits(rng, text, rng.randint(1, 3))
            for text in (base, base, reordered)
        ]
        return rng.choice(
            [
                generate_text(rng, 10),
                f" {base.upper()}!\r",
                "",
                "***",
                reordered,
                *variants,
            ]
        )

    long_text = generate_text(rng, 3_000)
    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 6))) for _ in range(70)
    ]
    return [
        *enumerate([*texts, long_text, f"first {long_text}"]),
        *EDGE_CASE_DOCUMENTS,
        (None, base_lines[0]),
    ]


def test_dedup_lines_matches_brute_force(spark, as_if_large):
    rows = _build_corpus()
    docs_df = create_documents_df(spark, rows)
    result_df = dedup_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "lines_removed"]
    assert Counter(
        collect_sorted_rows(result_df, "doc_id", "text", "lines_removed")
    ) == _brute_force_deduplicate(rows)
    assert collect_sorted_rows(result_df.select("row", "lines", "kept").distinct()) == [
        ("extra",) * 3
    ]


def test_multi_pass_dedup_matches_brute_force_and_removes_large_checkpoints(
    spark, monkeypatch
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    rows = _build_corpus()
    existing_dirs = set(checkpoint_dir.iterdir())
    monkeypatch.setattr("meterline.llm.lines._passes", lambda *sizes: 2)
    result_df = dedup_lines(create_documents_df(spark, rows))
    assert Counter(
        collect_sorted_rows(result_df, "doc_id", "text", "lines_removed")
    ) == _brute_force_deduplicate(rows)
    remaining_files = [
        file
        for directory in set(checkpoint_dir.iterdir()) - existing_dirs
        for file in directory.rglob("*.parquet")
    ]
    assert remaining_files and not {"line", "key", "sketch", "signature"} & {
        n for f in remaining_files for n in pq.read_schema(f).names
    }


def test_two_line_buckets_match_without_broadcasting_keys(spark, monkeypatch):
    line = generate_text(random.Random(0), 40)
    broadcast_row_counts = []

    def fake_fits_broadcast(df):
        if "key" in df.columns:
            broadcast_row_counts.append(df.count())
        return True

    monkeypatch.setattr("meterline.llm.lines.fits_broadcast", fake_fits_broadcast)
    result_df = dedup_lines(create_documents_df(spark, [(1, line), (2, f"{line} a")]))
    assert collect_sorted_rows(result_df, "doc_id", "text") == [(1, line), (2, "")]
    assert set(broadcast_row_counts) == {0}


def test_similar_lines_match_regardless_of_simhash_distance(spark):
    # The lines, word edits and typos are synthetic.
    rng, pairs = random.Random(1), []
    for num_words in (3, 6, 12, 25, 60, 150) * 10:
        spaced_line, unspaced_line = generate_text(rng, num_words), generate_text(
            rng, num_words
        ).replace(" ", "")
        mistyped_line = "".join(
            "x" if rng.random() < 0.04 else char for char in unspaced_line
        )
        pairs += [
            (spaced_line, apply_random_edits(rng, spaced_line, 1 + num_words // 8)),
            (unspaced_line, mistyped_line),
        ]
    pairs = [pair for pair in pairs if _are_similar(*pair)]
    assert (
        sum(
            (_simhash(left) ^ _simhash(right)).bit_count() > LineMatchConfig().max_bits
            for left, right in pairs
        )
        > 20
    )
    rows = list(enumerate(line for pair in pairs for line in pair))
    result_df = dedup_lines(create_documents_df(spark, rows))
    assert Counter(
        collect_sorted_rows(result_df, "doc_id", "text", "lines_removed")
    ) == _brute_force_deduplicate(rows)


@pytest.mark.parametrize(
    "overlap, miss_rate", [(1 / 3, 0.01), (0.1, 0.01), (0.5, 1e-6)]
)
def test_band_count_meets_target_miss_rate(overlap, miss_rate):
    assert (1 - overlap**2) ** LineMatchConfig(
        min_overlap=overlap, miss_rate=miss_rate
    ).banding().bands < miss_rate


def test_drop_emptied_drops_only_documents_emptied_by_dedup(spark):
    long_line = generate_text(random.Random(0), 400)
    rows = [
        (2, "Accept all cookies\n\nSecond story\naccept all cookies"),
        (1, f"First story\n  ACCEPT all cookies! \n{long_line}"),
        (3, f"{long_line} a\n---"),
        (4, "---"),
        (5, None),
    ]
    result_df = dedup_lines(create_documents_df(spark, rows), drop_emptied=True)
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        rows[1],
        (2, "\nSecond story"),
        (4, "---"),
        (5, None),
    ]


def test_dedup_lines_handles_empty_input(spark):
    assert dedup_lines(create_documents_df(spark, [])).collect() == []


def test_normalization_preserves_unicode_letters_and_digits(spark):
    raw_lines = [
        "  Hello,  World!  ",
        "a - b\t_c_",
        "😀",
        "𠀁𠀂😀𝐀 7",
        "Éa\u00a0漢字。",
        "",
        "x😀y",
    ]
    result_df = with_normalized_line(
        create_df(spark, [(line,) for line in raw_lines], "raw string"), "raw"
    )
    assert dict(result_df.collect()) == {
        line: _normalize_line(line) for line in raw_lines
    }


def test_simhash_matches_reference_implementation(spark):
    lines = [
        "a",
        "é é ab",
        "x" * (2**14 - 1),
        "x" * 2**14,
        generate_text(random.Random(0), 20_000),
    ]
    actual = collect_sorted_rows(
        compute_simhashes(create_df(spark, enumerate(lines), "number int, line string"))
    )
    assert [simhash % 2**64 for _, simhash in actual] == [
        _simhash(line) for line in lines
    ]


@pytest.mark.parametrize("blocks, agreeing", [(5, 2), (6, 3), (8, 5)])
def test_hashes_within_hamming_distance_three_share_a_bucket_key(blocks, agreeing):
    masks = LineMatchConfig(blocks=blocks, agreeing=agreeing).masks()
    differences = (
        sum(1 << bit for bit in bits) for bits in combinations(range(0, 64, 3), 3)
    )
    assert all(
        any(not difference & mask for mask in masks) for difference in differences
    )


def test_similarity_fast_paths_match_exact_levenshtein(spark, monkeypatch):
    monkeypatch.setattr("meterline.llm.edit_distance._MEASURED_AT_ONCE", 0)
    monkeypatch.setattr("meterline.llm.edit_distance._LONG_LINE", 0)
    rng = random.Random(0)
    words = ["a", "ab", "anchor", "anchors", "another"]
    lines = sorted(
        {" ".join(rng.choices(words, k=rng.randint(1, 5))) for _ in range(300)}
    )
    pairs_df = create_df(spark, combinations(lines, 2), "left string, right string")
    expected_df = pairs_df.filter(
        "5 * levenshtein(left, right) <= greatest(length(left), length(right))"
    )
    assert (
        collect_sorted_rows(
            pairs_df.filter(are_similar(pairs_df["left"], pairs_df["right"], 0.8))
        )
        == collect_sorted_rows(expected_df)
        != []
    )


def test_similarity_of_long_repetitive_lines_matches_exact_levenshtein(spark):
    rng = random.Random(0)
    words = ["año", "años", "a ño", "\U00020000é", "x", "zzzzzz"]
    phrases = {f"one phrase {' '.join(rng.choices(words, k=3))}" for _ in range(12)}
    lines = sorted(" ".join([phrase] * 45) for phrase in phrases)
    pairs_df = create_df(spark, combinations(lines, 2), "left string, right string")
    expected = collect_sorted_rows(
        pairs_df.filter(
            "5 * levenshtein(left, right) <= greatest(length(left), length(right))"
        )
    )
    assert (
        collect_sorted_rows(
            pairs_df.filter(are_similar(pairs_df["left"], pairs_df["right"], 0.8))
        )
        == expected
    )
    assert 0 < len(expected) < pairs_df.count()
