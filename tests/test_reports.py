"""Tests for report thresholds, using hand-calculated expected values."""

from meterline import schemas
from meterline.operators import (
    coverage,
    delivery,
    energy,
    faults,
    filling,
    outages,
    upkeep,
)
from meterline.schemas import EXPORT_SIGNAL, IMPORT_SIGNAL
from tests.builders import create_df, make_payload, make_reading, make_record
from tests.compare import collect_sorted_rows


def _create_readings_df(spark, *points):
    return create_df(spark, [make_reading(*point) for point in points])


def _rules(spark, *rules):
    return create_df(
        spark,
        [(device, EXPORT_SIGNAL, *rest) for device, *rest in rules],
        schemas.RANGE_RULES_SCHEMA,
    )


def test_linear_fill_requires_gap_of_at_least_fifteen_seconds(spark):
    filled = filling.fill_linear(
        _create_readings_df(spark, (0.5, 9), (15, 0), (30, 3))
    ).filter("is_filled")
    assert collect_sorted_rows(filled, "t_micros", "value") == [(25_000_000, 2)]


def test_resampling_forward_fills_up_to_five_minutes(spark):
    grid = filling.resample_to_grid(
        _create_readings_df(spark, (1, 2), (9, 4), (325, 7))
    ).filter("slot >= 300")
    assert collect_sorted_rows(grid, "slot", "age_seconds", "value") == [
        (300, 300, 3),
        (310, 310, None),
        (320, 0, 7),
    ]


def test_repair_ignores_valid_readings_with_same_timestamp(spark):
    readings = _create_readings_df(
        spark, (0, 1), (0, 3), (10, 5), (10, 99), (20, -1), (30, 8)
    )
    repairs = filling.repair_out_of_range(
        readings, _rules(spark, ("device1", 0, 10, None))
    )
    assert collect_sorted_rows(
        repairs, "value", "good_before", "good_after", "repaired_value"
    ) == [(-1, 5, 8, 6.5), (99, 2, 8, 5)]


def test_gap_is_split_across_overlapping_quarter_hours(spark):
    quarter_hours = energy.quarter_hour_energy(
        _create_readings_df(spark, (880, 2), (1810, 4))
    ).drop(*schemas.SERIES_KEYS)
    assert collect_sorted_rows(quarter_hours) == [
        (0, 1, 1, 2, 3, 5),
        (900, 0, 90, 0, 270, 270),
        (1800, 1, 1, 4, 3, 7),
    ]


def test_peak_window_can_end_just_after_long_gap(spark):
    readings = _create_readings_df(
        spark,
        (0, 0),
        (50_000, 2),
        (50_010, 0),
        (0, 5, "flat"),
        (9_000, 5, "flat"),
        (0, 9, "short"),
    )
    peaks = energy.peak_demand(readings).drop("signal_name")
    assert collect_sorted_rows(peaks) == [
        ("device1", 49_110, 91, 1),
        ("flat", 0, 450, 1),
    ]


def test_coincident_peak_uses_fleet_peak_not_device_peak(spark):
    readings = _create_readings_df(
        spark, (890, 5, "a"), (900, 2, "a"), (890, 1, "b"), (900, 6, "b")
    )
    shares = collect_sorted_rows(
        energy.find_coincident_peaks(readings), "device_id", "peak_start", "share"
    )
    assert shares == [("a", 900, 0.25), ("b", 900, 0.75)]


def test_net_export_asof_join_has_thirty_second_tolerance(spark):
    imports = [
        (t, value, "device1", IMPORT_SIGNAL)
        for t, value in [(99, 1), (100, 2), (130, 3), (130.5, 4)]
    ]
    joined = energy.compute_net_export_asof(
        _create_readings_df(spark, (100, 50), (100, 60), *imports)
    )
    assert collect_sorted_rows(joined, "import_value", "net_export") == [
        (1, None),
        (2, 58),
        (3, 57),
        (4, None),
    ]


def test_load_curve_forward_fills_silent_series_for_five_minutes(spark):
    curve = energy.compute_fleet_load_curve(
        _create_readings_df(spark, (0, 2, "a"), (30, 4, "a"), (420, 1, "b"))
    )
    assert collect_sorted_rows(curve, "minute_start", "total_level") == [
        *[(minute, 3) for minute in range(0, 360, 60)],
        (420, 1),
    ]


def test_rolling_baseline_includes_window_start_and_excludes_current_timestamp(spark):
    baseline = faults.compute_rolling_baseline(
        _create_readings_df(spark, (10, 1), (310, 2), (310, 3), (310.5, 4))
    )
    expected = [(1, 0, None), (2, 1, 1), (3, 1, 1), (4, 2, 2.5)]
    assert (
        collect_sorted_rows(baseline, "value", "history_count", "history_mean")
        == expected
    )


def test_stuck_run_requires_ten_readings_and_three_minutes(spark):
    times_by_device = {
        "stuck": range(0, 200, 20),
        "too few": range(0, 270, 30),
        "too short": range(0, 180, 10),
    }
    readings = _create_readings_df(
        spark,
        *[(t, 5, device) for device, times in times_by_device.items() for t in times],
    )
    assert collect_sorted_rows(
        faults.stuck_value_runs(readings), "device_id", "run_end", "readings"
    ) == [("stuck", 180, 10)]


def test_spike_in_constant_series_requires_deviation_above_six(spark):
    readings = _create_readings_df(
        spark, *[(t, {5: 16, 20: 16.5}.get(t, 10)) for t in range(30)]
    )
    assert collect_sorted_rows(
        faults.spike_readings(readings), "t_measurement", "local_median", "local_spread"
    ) == [(20, 10, 0)]


def test_completeness_counts_gaps_at_hour_boundaries(spark):
    completeness = coverage.compute_series_completeness(
        _create_readings_df(spark, (1_000, 1, "a"), (1_700, 1, "a"), (7_190, 1, "b"))
    )
    expected = [
        ("a", 0, 2, 189),
        ("a", 3600, 0, 360),
        ("b", 0, 0, 360),
        ("b", 3600, 1, 359),
    ]
    assert (
        collect_sorted_rows(
            completeness, "device_id", "hour_start", "occupied_slots", "longest_hole"
        )
        == expected
    )


def test_fleet_outage_requires_under_ten_percent_of_series_reporting(spark):
    boundary_points = [(t, 1, str(meter)) for meter in range(20) for t in (0, 50)]
    readings = _create_readings_df(
        spark, *boundary_points, (10, 1, "0"), (30, 1, "0"), (30, 1, "1")
    )
    assert collect_sorted_rows(outages.find_fleet_outages(readings)) == [
        (10, 30, 39),
        (40, 50, 20),
    ]


def test_records_with_same_arrival_time_are_not_out_of_order(spark):
    arrivals = [(50, 100), (40, 100), (45, 101), (50, 102)]
    records = create_df(
        spark,
        [
            make_record(offset, make_payload(t, 1), arrived_at)
            for offset, (t, arrived_at) in enumerate(arrivals)
        ],
        schemas.RECORDS_SCHEMA,
    )
    assert collect_sorted_rows(
        delivery.find_out_of_order_arrivals(records), "msg_offset", "behind_seconds"
    ) == [(2, 5)]


def test_repair_corrects_only_unambiguous_device_ids(spark):
    rules = _rules(
        spark, *[(device, 0, 1, None) for device in ("meter", "twin", "Twin")]
    )
    repaired = upkeep.repair_readings(
        _create_readings_df(spark, (1.7e12, 1, " METER"), (100, 2, "TWIN")), rules
    )
    assert collect_sorted_rows(
        repaired, "device_id", "t_measurement", "renamed", "rescaled"
    ) == [
        ("TWIN", "100.0000000", False, False),
        ("meter", "1700000000.0000000", True, True),
    ]


def test_rule_audit_reports_each_finding_type(spark):
    rules_by_finding = {
        "inverted": [(9, 1, None)],
        "ok": [(0, 1, "linear"), (2, 3, " Linear")],
        "redundant": [(0, 2, None), (1, 3, None)],
        "rejects_most": [(0, 1, None)],
        "strategy_conflict": [(0, 1, "linear"), (2, 3, "previous")],
        "unknown_strategy": [(0, 1, "spline")],
    }
    rules = _rules(
        spark,
        *[
            (name, *rule)
            for name, device_rules in rules_by_finding.items()
            for rule in device_rules
        ],
    )
    audit = upkeep.audit_rules(
        _create_readings_df(spark, (0, 5, "rejects_most")), rules
    )
    assert collect_sorted_rows(audit, "device_id", "finding") == [
        (name, name) for name in rules_by_finding
    ]
