"""Boundary tests for report queries, using small inputs and hand-calculated expected values."""

import math

import pytest
from pyspark.sql.functions import unix_seconds

from meterline.queries.catalog import QUERIES
from meterline.schemas import EXPORT_SIGNAL
from tests.builders import make_payload, make_reading, make_record
from tests.compare import collect_sorted_rows
from tests.odd_fleet import write_tables

SUCCESS_MESSAGE = "Data written successfully to Parquet."


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on the given rows and collects the named columns, with timestamps as epoch seconds."""

    def run(query_name: str, columns: str, readings=(), **tables) -> list[tuple]:
        df = QUERIES[query_name](
            spark, write_tables(tmp_path, {"meter_readings": readings, **tables})
        )
        epoch_columns = {
            name: unix_seconds(name)
            for name, dtype in df.dtypes
            if dtype == "timestamp"
        }
        return [
            pytest.approx(row)
            for row in collect_sorted_rows(
                df.withColumns(epoch_columns), *columns.split()
            )
        ]

    return run


def _make_rule(device="device1", low=0, high=10, strategy=None):
    return device, EXPORT_SIGNAL, low, high, strategy


def _make_series(values, device="device1"):
    return [make_reading(10 * slot, value, device) for slot, value in enumerate(values)]


def _make_log_rows(*entries):
    return [
        (round(seconds * 10**6), level, message) for seconds, level, message in entries
    ]


def test_nulls_are_imputed_only_between_two_values(report):
    columns = "t_measurement value prev_value next_value interpolated_value"
    assert report(
        "impute_null_values", columns, _make_series([None, 2, None, None, 5])
    ) == [
        ("0.0000000", None, None, 2, True),
        ("10.0000000", 2, 2, 2, False),
        ("20.0000000", 3.5, 2, 5, True),
        ("30.0000000", 3.5, 2, 5, True),
        ("40.0000000", 5, 5, 5, False),
    ]


def test_unfilled_rows_count_as_empty_in_cleaning_report_and_trace(report):
    readings = [
        make_reading(0, 1),
        make_reading(10.9, None),
        make_reading(21, 3),
        make_reading(41, None),
    ]
    columns = "input_rows gaps generated_rows imputed_rows empty_rows estimated_share"
    assert report("cleaning_report", columns, readings) == [(4, 2, 5, 1, 4, 6 / 9)]
    origins = ["empty"] * 4 + ["generated"] * 2 + ["imputed"] + ["measured"] * 2
    assert report("trace_cleaned_readings", "origin", readings) == [
        (origin,) for origin in origins
    ]


def test_quality_summary_ignores_null_checks_and_separates_null_device_from_total(
    report,
):
    readings = [
        make_reading(0, 10),
        make_reading(0, None),
        ("5", "5", "device1", EXPORT_SIGNAL, 11),
        make_reading(0, 1, None),
    ]
    columns = "grain device_id readings passed presence_failures range_failures order_failures"
    per_device = [(None, 1, 0, 0, 1, 0), ("device1", 3, 1, 1, 1, 1)]
    assert report("quality_summary", columns, readings, range_rules=[_make_rule()]) == [
        *[("device", *row) for row in per_device],
        ("fleet", None, 4, 1, 1, 2, 1),
        *[("series", *row) for row in per_device],
    ]


def test_only_distinct_finite_values_conflict(report):
    values_by_time = {
        0: [0.0, -0.0, math.nan],
        10: [1, 2],
        20: [None, math.inf],
        30: [1],
    }
    readings = [
        make_reading(t, value) for t in values_by_time for value in values_by_time[t]
    ]
    actual = report(
        "conflicting_readings",
        "t_measurement copies distinct_values max_value is_conflict",
        readings,
    )
    assert actual == [(0, 3, 1, 0, False), (10, 2, 2, 2, True), (20, 2, 0, None, False)]


def test_gap_under_fifteen_seconds_counts_as_jitter(report):
    readings = [make_reading(t, 1) for t in (0, 0, 10.75, 21, 36, 50.5)]
    actual = report(
        "cadence_profile",
        "step_count min_step median_step max_step gaps jitter_gaps",
        readings,
    )
    assert actual == [(4, 10.25, 12.625, 15, 3, 2)]


def test_series_is_silent_after_more_than_ten_minutes_without_readings(report):
    readings = [
        make_reading(400, 1, "a"),
        make_reading(399.5, 1, "b"),
        make_reading(1_000, 1, " A "),
        make_reading(0, 1, "z"),
    ]
    actual = report(
        "series_roll_call",
        "device_id status",
        readings,
        range_rules=[*map(_make_rule, "abc")],
    )
    assert actual == [
        (" A ", "misspelt"),
        ("a", "active"),
        ("b", "silent"),
        ("c", "never_seen"),
        ("z", "unknown"),
    ]


def test_devices_with_matching_outage_minutes_are_grouped_transitively(report):
    times_by_device = {
        "a": (0, 360),
        "b": (59, 419, 800),
        "c": (400, 780),
        "d": (60, 361),
        "e": (0, 300),
    }
    readings = [
        make_reading(t, 1, device)
        for device in times_by_device
        for t in times_by_device[device]
    ]
    actual = report("outage_groups", "device_id outages group_id group_size", readings)
    assert actual == [
        ("a", 1, "a", 3),
        ("b", 2, "a", 3),
        ("c", 1, "a", 3),
        ("d", 1, "d", 1),
    ]


def test_violation_episode_spans_gaps_until_timestamp_with_only_valid_readings(report):
    readings = [
        make_reading(t, value)
        for t, value in ((0, 11), (500, 5), (500, -1), (510, 10), (520, 12))
    ]
    columns = "episode_start episode_end bad_readings min_value max_value recovered_at"
    actual = report(
        "range_violation_episodes",
        columns,
        readings,
        range_rules=[_make_rule(), _make_rule()],
    )
    assert actual == [(0, 500, 2, -1, 11, 510), (520, 520, 1, 12, 12, None)]


def test_level_shift_requires_thirty_slots_on_each_side(report):
    readings = (
        _make_series([1] * 20 + [4] * 45, "early")
        + _make_series([2] * 60, "flat")
        + _make_series(range(59), "short")
    )
    actual = report(
        "level_shifts",
        "device_id shift_slot slots_before mean_before mean_after",
        readings,
    )
    assert actual == [("early", 300, 30, 2, 4), ("flat", 300, 30, 2, 2)]


def test_value_drift_requires_thirty_values_in_each_sample(report):
    new_points = [(value, "device1") for value in [1] * 5 + [2] * 25] + [
        (1, "few")
    ] * 29
    records = [
        make_record(offset, make_payload(0, *point))
        for offset, point in enumerate(new_points)
    ]
    stored_readings = _make_series([1, 2] * 15) + _make_series([1] * 30, "few")
    columns = "stored_count fresh_count fresh_mean ks_distance"
    assert report(
        "value_drift", columns, stored_readings, meter_records=records * 2
    ) == [(30, 30, 55 / 30, 1 / 3)]


def test_ingest_funnel_drops_expected_records_at_each_step(report):
    payloads = [
        make_payload(0, 10),
        make_payload(0, 11),
        make_payload(0, None),
        None,
        None,
    ]
    records = [
        make_record(offset, payload, 59.999) for offset, payload in enumerate(payloads)
    ]
    tables = {
        "meter_records": [*records, records[0], make_record(9, payloads[0], 60)],
        "range_rules": [_make_rule(), _make_rule()],
    }
    actual = report(
        "ingest_funnel",
        "minute_start delivered records fresh complete in_range",
        **tables,
    )
    assert actual == [(0, 6, 5, 5, 2, 1), (60, 1, 1, 0, 0, 0)]


def test_clock_drift_uses_minimum_lag_per_minute_and_requires_five_minutes(report):
    lags = [(minute, 1 + minute / 4, "device1") for minute in range(5)] + [
        (2, 30, "device1")
    ]
    lags += [(minute, 1, "brief") for minute in range(4)]
    records = [
        make_record(offset, make_payload(60 * minute, 1, device), 60 * minute + lag)
        for offset, (minute, lag, device) in enumerate(lags)
    ]
    actual = report(
        "clock_drift",
        "minute_count offset_ms drift_ms_per_minute",
        meter_records=records,
    )
    assert actual == [(5, 1_500, 250)]


def test_batch_history_flags_wait_over_one_minute_as_pause(report):
    batches = [(0, 1), (0, 1), (5, 1), (60, 2), (120.000001, 3), (500, 5)]
    log_rows = _make_log_rows(
        *[
            (logged_at, "INFO", f"Processing batch {batch_id}")
            for logged_at, batch_id in batches
        ],
        (9, "ERROR", "Processing batch 4"),
    )
    assert report(
        "log_batch_history",
        "batch_id attempts last_logged wait_micros paused",
        process_logs=log_rows,
    ) == [
        (1, 2, 5, 60_000_000, False),
        (2, 1, 60, 60_000_001, True),
        (3, 1, 120, None, False),
        (5, 1, 500, None, False),
    ]


def test_failure_streak_ends_only_on_strictly_later_success(report):
    errors = [
        (1, "ERROR", "Error processing data: a"),
        (2, "ERROR", "Failed to write data: b"),
        (3, "ERROR", "other"),
    ]
    log_rows = _make_log_rows(*errors, errors[0], (3, "INFO", SUCCESS_MESSAGE))
    columns = "first_failure recovered_at failures read_failures write_failures"
    actual = report("log_failure_spells", columns, process_logs=log_rows)
    assert actual == [(1, 3, 2, 1, 1), (3, None, 1, 0, 0)]


def test_sigma_clipping_keeps_value_at_exactly_three_standard_deviations(report):
    readings = _make_series([0] * 9 + [10], "at") + _make_series(
        [0] * 10 + [10], "beyond"
    )
    actual = report(
        "derive_range_limits", "device_id rounds kept removed low high", readings
    )
    assert actual == [("at", 0, 10, 0, -8, 10), ("beyond", 1, 10, 1, 0, 0)]


def test_autoregression_requires_thirty_pairs_with_nonzero_variance(report):
    readings = (
        _make_series([1, 5] * 15 + [1])
        + _make_series([1, 5] * 15, "short")
        + _make_series([2] * 40, "flat")
    )
    actual = report(
        "fit_series_autoregression",
        "device_id pairs slope intercept",
        [*readings, make_reading(900, 77)],
    )
    assert actual == [("device1", 30, -1, 6)]


def test_each_series_is_filled_by_its_first_known_strategy(report):
    readings = [
        make_reading(t, value, device)
        for device in "abc"
        for t, value in ((0, 0), (30, 6))
    ]
    rules = [
        _make_rule(device, strategy=name)
        for device, name in zip("aabc", ("previous", " Linear ", "previous", "odd"))
    ]
    actual = report(
        "fill_by_series_strategy", "device_id slot value", readings, range_rules=rules
    )
    expected = {"a": (0, 2, 4, 6), "b": (0, 0, 0, 6), "c": (0, 3, 3, 6)}
    assert actual == [
        (device, 10 * slot, value)
        for device in expected
        for slot, value in enumerate(expected[device])
    ]


def test_best_strategy_has_lowest_error_and_ties_resolve_to_midpoint(report):
    readings = [make_reading(t, t / 10, "ramp") for t in (0, 10, 40)]
    readings += _make_series([1, 2, 3], "even") + _make_series([1, 1, 5], "step")
    columns = "device_id midpoint_error linear_error previous_error best_strategy"
    actual = report("compare_fill_strategies", columns, readings)
    assert actual == [
        ("even", 0, 0, 1, "midpoint"),
        ("ramp", 1, 0, 1, "linear"),
        ("step", 2, 2, 0, "previous"),
    ]


def test_device_with_one_percent_of_rows_is_heavy_hitter(report):
    devices = (
        ["chatty"] * 10 + ["quiet"] * 8 + [None] * 50 + [str(i) for i in range(982)]
    )
    readings = [make_reading(0, 1, device) for device in devices]
    actual = report(
        "approx_chatty_devices", "device_id estimated_readings total_readings", readings
    )
    assert actual == [("chatty", 10, 1_000)]
