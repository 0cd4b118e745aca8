"""Tests for publishing, revalidation, replay, restatement, retention and settlement, with crashes between commits."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from meterline import schemas
from meterline.operators.checks import check_by_limits, check_by_rules
from meterline.operators.energy import quarter_hour_energy
from meterline.plans import maintenance
from meterline.plans.ledger import EnergyLedger
from meterline.plans.publishing import PublicationStore
from meterline.plans.recheck import RuleCheckedStore
from meterline.plans.settlement import settle_energy
from meterline.queries.publishing import replay_readings_as_records
from meterline.sources import dataset
from tests.builders import (
    create_df,
    make_payload,
    make_reading,
    make_record,
    count_written_rows,
)
from tests.compare import assert_same_rows, collect_sorted_rows


def _rules(spark, strategy=None, **bounds_by_device):
    rows = [
        (device, schemas.EXPORT_SIGNAL, *bounds, strategy)
        for device, bounds in bounds_by_device.items()
    ]
    return create_df(spark, rows, schemas.RANGE_RULES_SCHEMA)


def test_hourly_publication_thresholds_are_inclusive(spark, out, despite_crashes):
    rows = [
        make_reading(10 * n, 1 if n else 99, device)
        for device, size in (("a", 20), ("b", 19))
        for n in range(size)
    ]
    rows += [
        make_reading(t, 1, device)
        for device, end in (("c", 70), ("d", 80))
        for t in (0, end)
    ]
    readings_df = create_df(spark, [*rows, make_reading(None, 1, "e")])
    rules_df = _rules(spark, **dict.fromkeys("abcde", (0, 5)))
    store = PublicationStore(spark, out.path)
    for _ in range(2):
        despite_crashes(lambda: store.publish(readings_df, rules_df))
    assert collect_sorted_rows(
        store.report(), "device_id", "status", "published_rows", "held_rows"
    ) == [
        ("a", "published", 19, 1),
        ("b", "failing", 0, 19),
        ("c", "published", 10, 0),
        ("d", "too_sparse", 0, 11),
        ("e", "no_time", 0, 1),
    ]


def test_only_series_with_added_changed_or_removed_rules_are_revalidated(
    spark, out, despite_crashes
):
    readings_df = create_df(
        spark,
        [
            make_reading(0, 3, device)
            for device in ("same", "added", "changed", "removed", None)
        ]
        * 2,
    )
    new_rules_df = _rules(spark, same=(0, 5), added=(0, 5), changed=(0, 4))
    store = RuleCheckedStore(spark, out.path)
    store.check(readings_df, _rules(spark, same=(0, 5), changed=(0, 5), removed=(0, 5)))
    assert despite_crashes(lambda: store.apply_rules(new_rules_df)) == 3
    store.apply_rules(new_rules_df)
    assert (
        collect_sorted_rows(store.changes(), "device_id", "all_tests_passed")
        == [("added", True)] * 2 + [("removed", False)] * 2
    )
    assert_same_rows(store.checked(), check_by_rules(readings_df, new_rules_df))
    assert count_written_rows(out / "checked") == 10 + 6


def test_replay_round_trips_readings_in_order(spark, odd_dir, either_size):
    replayed_df = replay_readings_as_records(spark, odd_dir)
    expected_df = check_by_limits(dataset.readings(spark, odd_dir)).select(
        *schemas.READING_FIELDS
    )
    assert_same_rows(
        replayed_df.select(*schemas.READING_FIELDS), expected_df, tolerance=0
    )

    offsets_by_partition = defaultdict(list)
    times_by_series = defaultdict(list)
    partitions_by_series = defaultdict(set)
    sorted_rows = collect_sorted_rows(
        replayed_df,
        "msg_partition",
        "msg_offset",
        "t_measurement",
        *schemas.SERIES_KEYS,
    )
    for partition, offset, timestamp_str, *series_key in sorted_rows:
        offsets_by_partition[partition].append(offset)
        partitions_by_series[tuple(series_key)].add(partition)
        times_by_series[tuple(series_key)].append(
            {"null": (0, 0), "NaN": (2, 0)}.get(timestamp_str)
            or (1, float(timestamp_str))
        )
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert all(times == sorted(times) for times in times_by_series.values()) and {
        len(p) for p in partitions_by_series.values()
    } == {1}


def test_restatement_merges_only_affected_series(spark, out, monkeypatch):
    original_deduplicate = maintenance._latest_per_reading
    merged_devices = set()

    def deduplicate_spy(df):
        merged_devices.update(row.device_id for row in df.collect())
        return original_deduplicate(df)

    monkeypatch.setattr(maintenance, "_latest_per_reading", deduplicate_spy)
    ledger = EnergyLedger(spark, out.path)
    ledger.open(
        create_df(
            spark, [make_reading(900, 1, device) for device in ("revised", "untouched")]
        )
    )
    ledger.apply(
        create_df(
            spark,
            [make_record(0, make_payload(900, 3, "revised"))],
            schemas.RECORDS_SCHEMA,
        )
    )
    assert merged_devices == {"revised"}
    assert collect_sorted_rows(ledger.balances(), "device_id", "final_energy") == [
        ("revised", 3),
        ("untouched", 1),
    ]


def test_late_reading_adjusts_estimates_of_other_quarter_hours(
    spark, out, despite_crashes
):
    ledger = EnergyLedger(spark, out.path)
    late_df = create_df(
        spark, [make_record(0, make_payload(1_800, 3))], schemas.RECORDS_SCHEMA
    )
    ledger.open(
        create_df(spark, [make_reading(t, 1) for t in (890, 900, 1_800, 1_810, 2_700)])
    )
    assert despite_crashes(lambda: ledger.apply(late_df)) == 2
    adjustments_df = ledger.entries.read().filter("load > 0")
    assert collect_sorted_rows(adjustments_df, "load", "quarter_start", "amount") == [
        (1, 900, 89),
        (1, 1_800, 2),
    ]
    balances = collect_sorted_rows(
        ledger.balances(), "quarter_start", "first_energy", "adjustment", "final_energy"
    )
    assert balances == [
        (0, 1, 0, 1),
        (900, 90, 89, 179),
        (1_800, 90, 2, 92),
        (2_700, 1, 0, 1),
    ]


def test_ledger_balances_match_full_recompute_for_sparse_series(spark, out):
    rng = random.Random(0)
    points = [
        (t, rng.randrange(9), rng.choice([None, *"abcdefghij"]))
        for t in rng.sample(range(40_000), 200)
    ]
    ledger = EnergyLedger(spark, out.path)
    ledger.open(create_df(spark, [make_reading(*point) for point in points[:160]]))
    for batch in (points[160:180], points[180:]):
        ledger.apply(
            create_df(
                spark,
                [make_record(point[0], make_payload(*point)) for point in batch],
                schemas.RECORDS_SCHEMA,
            )
        )
    expected_df = quarter_hour_energy(
        create_df(spark, [make_reading(*point) for point in points])
    )
    actual_df = ledger.balances().select(
        *schemas.SERIES_KEYS, "quarter_start", col("final_energy").alias("total_energy")
    )
    assert_same_rows(actual_df, expected_df.select(actual_df.columns))
