"""Tests that incremental jobs match a full recompute, regardless of batching or interruptions."""

import random

import pytest

from meterline import schemas
from meterline.operators.checks import check_by_rules
from meterline.operators.records import flatten
from meterline.plans import maintenance
from meterline.plans.reconcile import ReconciliationError
from meterline.queries.storage import UPSERT_READINGS_SQL
from meterline.sources import dataset
from meterline.sources.raw import RawTable
from tests.builders import split_rows, create_df, make_record
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture
def loads(spark, odd_tables):
    """Return a factory that randomly batches the edge-case records, so duplicates and earlier offsets arrive late."""
    return lambda num_batches: [
        create_df(spark, rows, schemas.RECORDS_SCHEMA)
        for rows in split_rows(odd_tables["meter_records"], num_batches, 0)
    ]


@pytest.fixture
def raw(spark, out):
    return RawTable(spark, out / "raw")


def _create_records_df(spark, *rows):
    return create_df(spark, rows, schemas.RECORDS_SCHEMA)


def test_compaction_counts_duplicates_across_runs_and_skips_compacted_partitions(
    spark, raw
):
    early_record = make_record(0, "a", arrival=10)
    late_record = make_record(1, "b", arrival=3610)
    raw.append(_create_records_df(spark, early_record, late_record, late_record))
    raw.append(
        _create_records_df(spark, early_record, make_record(2, None, arrival=20))
    )
    maintenance.compact_raw_table(spark, raw.path)
    first_run_files = set(spark.read.parquet(raw.path).inputFiles())
    raw.append(_create_records_df(spark, late_record))
    maintenance.compact_raw_table(spark, raw.path)
    for stored_df in (raw.read(), spark.read.parquet(raw.path)):
        assert collect_sorted_rows(
            stored_df, "msg_offset", "arrival_hour", "copies"
        ) == [(0, 0, 2), (1, 3600, 3), (2, 0, 1)]
        assert (
            len(stored_df.inputFiles()),
            len(first_run_files.intersection(stored_df.inputFiles())),
        ) == (2, 1)
    assert len(raw.unused_folders()) == 4


def test_compaction_is_not_committed_when_reconciliation_fails(spark, raw, monkeypatch):
    raw.append(_create_records_df(spark, make_record(0, "a"), make_record(1, "b")))
    monkeypatch.setattr(
        maintenance, "_compacted", lambda df: df.filter("msg_offset = 0")
    )
    with pytest.raises(ReconciliationError):
        maintenance.compact_raw_table(spark, raw.path)
    assert spark.read.parquet(raw.path).count() == 2


def test_interrupted_compaction_resumes_without_data_loss(spark, raw, monkeypatch):
    raw.append(
        _create_records_df(
            spark, make_record(0, "a"), make_record(0, "a"), make_record(1, "b")
        )
    )
    with monkeypatch.context() as patch:
        patch.setattr(RawTable, "retire_superseded", lambda _: None)
        maintenance.compact_raw_table(spark, raw.path)
    raw.append(_create_records_df(spark, make_record(0, "a")), batch=0)
    assert collect_sorted_rows(raw.read(), "msg_offset", "copies") == [(0, 2), (1, 1)]
    maintenance.compact_raw_table(spark, raw.path)
    assert collect_sorted_rows(
        spark.read.parquet(raw.path), "msg_offset", "copies"
    ) == [(0, 2), (1, 1)]


def test_upserts_are_idempotent_and_order_independent(
    spark, out, loads, odd_dir, despite_crashes
):
    store = maintenance.ReadingStore(spark, out / "store")
    first_batch_df, second_batch_df = loads(2)
    for batch_df in (first_batch_df, second_batch_df, first_batch_df):
        store.load(dataset.readings(spark, odd_dir))
        despite_crashes(lambda: store.merge(batch_df))
    assert_same_rows(store.read(), run_sql(UPSERT_READINGS_SQL, odd_dir))
