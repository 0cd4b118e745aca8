"""Tests that task count grows with table size while task size stays bounded."""

import pytest

from meterline.operators.windows import SplitWindow
from meterline.queries.catalog import QUERIES
from meterline.session import TASK_BYTES_KEY
from meterline.sources import dataset
from meterline.sources.splits import (
    INITIAL_PARTITIONS_KEY,
    ADVISORY_PARTITION_BYTES_KEY,
    MAX_PARTITION_BYTES_KEY,
    limit_task_size,
)
from tests.compare import assert_same_rows

DEFAULT_SIZE_CONF = {
    MAX_PARTITION_BYTES_KEY: "134217728b",
    ADVISORY_PARTITION_BYTES_KEY: "64MB",
    INITIAL_PARTITIONS_KEY: "8",
}
REPORTS = [
    "range_violation_episodes",
    "repair_out_of_range",
    "stuck_value_runs",
    "fill_linear",
    "spike_readings",
    "peak_demand",
    "fill_smooth_curve",
    "backfill_from_files",
    "conflicting_readings",
    "level_shifts",
    "reconcile_uploads",
    "ingest_funnel",
]


@pytest.fixture(autouse=True)
def usual_sizes(configure):
    configure(DEFAULT_SIZE_CONF)


def _get_size_settings(spark):
    return [spark.conf.get(key) for key in DEFAULT_SIZE_CONF]


def test_small_table_leaves_session_config_unchanged(spark, small_dir):
    dataset.readings(spark, small_dir)
    assert _get_size_settings(spark) == list(DEFAULT_SIZE_CONF.values())


def test_partition_count_scales_with_largest_table_and_stricter_limits_are_preserved(
    spark, configure
):
    configure({ADVISORY_PARTITION_BYTES_KEY: "4m"})
    for table_bytes in (2**32, 2**30):
        limit_task_size(spark, table_bytes)
    assert _get_size_settings(spark) == [str(2**23), "4m", "1024"]


def test_long_series_is_split_even_with_one_shuffle_partition(spark, configure):
    configure({"spark.sql.shuffle.partitions": 1})
    df = spark.range(20_000_000).selectExpr(
        "if(id < 2000000, -1, id % 5000) key", "id t"
    )
    assert SplitWindow.plan(df, ["key"], ["t"]).most_cuts >= 5


@pytest.mark.parametrize("name", REPORTS)
def test_task_size_limit_does_not_change_report_output(
    spark, small_dir, configure, out, name
):
    QUERIES[name](spark, small_dir).write.parquet(out / "usual")
    configure({TASK_BYTES_KEY: 5_000})
    actual = QUERIES[name](spark, small_dir)
    max_partition_bytes, advisory_bytes, num_partitions = _get_size_settings(spark)
    assert max_partition_bytes == advisory_bytes == "5000" and int(num_partitions) > 8
    assert_same_rows(actual, spark.read.parquet(out / "usual"))
