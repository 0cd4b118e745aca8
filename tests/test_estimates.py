"""Tests that approximate aggregates stay within their error bounds."""

from collections import Counter

import numpy as np
import pytest

from meterline.operators.estimates import draw_audit_sample
from meterline.plans.summaries import read_active_devices, store_device_summaries
from meterline.queries import estimates
from meterline.queries import shared_sql as sql
from meterline.schemas import RECORD_ID
from meterline.sources import dataset
from tests.builders import create_df, make_reading
from tests.compare import collect_sorted_rows, fetch_sql_rows


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _assert_quantiles(values, approx_quantiles: dict[float, float]):
    """Assert that each estimate is an input value with a relative rank error of at most 0.001."""
    sorted_values = np.sort(values)
    rank_tolerance = 0.001 * len(sorted_values) + 1
    for quantile, estimate in approx_quantiles.items():
        min_rank = sorted_values.searchsorted(estimate, "left") + 1
        max_rank = sorted_values.searchsorted(estimate, "right")
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= quantile * len(sorted_values)
            <= max_rank + rank_tolerance
        )


@pytest.mark.parametrize("data_dir", ["odd_dir", "large_dir"], indirect=True)
def test_value_quantiles(spark, data_dir):
    query = "SELECT device_id, signal_name, list(value) FROM meter_readings WHERE isfinite(value) GROUP BY ALL"
    values_by_series = {
        (device, signal): values
        for device, signal, values in fetch_sql_rows(query, data_dir)
    }
    for row in estimates.approx_value_quantiles(spark, data_dir).collect():
        values = values_by_series.pop((row.device_id, row.signal_name))
        assert row.readings == len(values)
        _assert_quantiles(values, {0.01: row.p01, 0.5: row.p50, 0.99: row.p99})
    assert not values_by_series


def test_delay_quantiles(spark, data_dir):
    query = f"""
        WITH {sql.PARSED_AND_TIMED_CTES}
        SELECT 300 * floor(epoch(msg_timestamp) / 300) AS start, list(epoch_ms(msg_timestamp) - floor(1000 * t))
        FROM timed GROUP BY ROLLUP (start)
    """
    delays_by_window = dict(fetch_sql_rows(query, data_dir))
    for row in estimates.approx_delay_quantiles(spark, data_dir).collect():
        delays = delays_by_window.pop(row.window_start)
        assert (row.records, row.max_ms) == (len(delays), max(delays))
        _assert_quantiles(delays, {0.5: row.p50_ms, 0.95: row.p95_ms, 0.99: row.p99_ms})
    assert not delays_by_window


@pytest.mark.parametrize("data_dir", ["odd_dir", "large_dir"], indirect=True)
def test_active_devices(spark, data_dir):
    query = f"""
        WITH {sql.TIMED_CTES}
        SELECT width, width * floor(t / width), count(*), count(DISTINCT device_id)
        FROM (SELECT *, unnest([300, 3600, 86400]) AS width FROM timed) WHERE device_id IS NOT NULL
        GROUP BY ALL ORDER BY ALL
    """
    approx_rows = collect_sorted_rows(estimates.approx_active_devices(spark, data_dir))
    for approx_row, exact_row in zip(
        approx_rows, fetch_sql_rows(query, data_dir), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3] == pytest.approx(exact_row[3], rel=0.05, abs=1)


def test_summaries_count_each_device_once_across_batches(spark, out):
    for batch_id, devices in [
        (0, range(6_000)),
        (1, range(3_000, 9_000)),
        (1, range(3_000, 9_000)),
    ]:
        store_device_summaries(
            create_df(spark, [make_reading(10, 1, str(device)) for device in devices]),
            out.path,
            batch_id,
        )
    for row in read_active_devices(spark, out.path).collect():
        assert (row.readings, row.devices) == (12_000, pytest.approx(9_000, rel=0.03))


def test_audit_sample_has_expected_sizes_and_weights_regardless_of_partitioning(
    spark, odd_dir
):
    records_df = dataset.records(spark, odd_dir)
    rules_df = dataset.rules(spark, odd_dir)
    query = f"WITH {sql.PARSED_CTES}, {sql.checked('parsed')} SELECT {', '.join(RECORD_ID)}, test_output FROM checked"
    outcomes = {row[:3]: row[3] for row in fetch_sql_rows(query, odd_dir)}
    stratum_sizes = Counter(outcomes.values())

    sample = collect_sorted_rows(draw_audit_sample(records_df, rules_df))
    assert sample == collect_sorted_rows(
        draw_audit_sample(records_df.union(records_df).repartition(5), rules_df)
    )
    assert Counter(row[-3] for row in sample) == {
        outcome: min(size, 100) for outcome, size in stratum_sizes.items()
    }
    for *columns, outcome, size, weight in sample:
        assert outcomes.pop(tuple(columns[:3])) == outcome
        assert (size, weight) == (
            stratum_sizes[outcome],
            stratum_sizes[outcome] / min(size, 100),
        )
