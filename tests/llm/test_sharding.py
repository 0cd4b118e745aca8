from collections import Counter

import pytest

from meterline.llm.sharding import (
    assign_shards,
    build_lookup_table,
    shard_names,
    write_shards,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    names = shard_names(37)
    lookup_table = build_lookup_table(names, 10_007)
    assert set(Counter(lookup_table).values()) == {270, 271}
    assert build_lookup_table([*reversed(names), names[0]], 10_007) == lookup_table


def test_removing_a_shard_reassigns_few_other_slots():
    names = shard_names(50)
    reassigned = [
        old
        for old, new in zip(build_lookup_table(names), build_lookup_table(names[1:]))
        if old not in (new, names[0])
    ]
    assert len(reassigned) < 0.01 * 65_537


@pytest.mark.parametrize(
    "shards, size", [(0, 7), (8, 7), (2, 9), (1, 1), (2, 2**31 - 1)]
)
def test_rejects_invalid_shard_count_or_table_size(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shard_names(shards), size)


@pytest.mark.parametrize("key", ["doc_id", "text"])
def test_shard_assignment_matches_lookup_table(spark, key):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "long " * 200_000),
        *[(doc_id, str(doc_id)) for doc_id in range(2, 200)],
    ]
    docs_df = create_documents_df(spark, rows)
    lookup_table = build_lookup_table("abc", 101)
    sharded_df = assign_shards(docs_df, key, "abc", 101)
    actual = sharded_df.collect()
    assert sharded_df.columns == docs_df.columns and Counter(
        (row.doc_id, row.text) for row in actual
    ) == Counter(rows)
    assert all(row.shard == lookup_table[row.slot] for row in actual) and {
        row.shard for row in actual
    } == set("abc")
    assert len({(row[key], row.slot) for row in actual}) == len(
        {row[key] for row in actual}
    )
    assert (
        assign_shards(create_documents_df(spark, []), key, "abc", 101).collect() == []
    )


def test_output_is_partitioned_by_shard(spark, out):
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS).select("doc_id", "text")
    write_shards(docs_df, "doc_id", "ab", out / "shards", 101)
    expected_df = (
        assign_shards(docs_df, "doc_id", "ab", 101).filter("shard = 'a'").drop("shard")
    )
    assert collect_sorted_rows(
        spark.read.parquet(out / "shards/shard=a")
    ) == collect_sorted_rows(expected_df)
    assert spark.read.parquet(out / "shards").count() == len(EDGE_CASE_DOCUMENTS)
