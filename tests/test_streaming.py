"""Tests for streaming jobs across multiple micro-batches, including crashes between commits."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import unix_seconds

from meterline import schemas
from meterline.queries import streams
from meterline.sources import dataset
from meterline.streaming import monitors, readings
from meterline.streaming.cleaning import StreamCleaner
from tests.builders import (
    MIDNIGHT,
    split_rows,
    create_df,
    make_payload,
    make_record,
    count_written_rows,
)
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql

IN_ORDER, SHUFFLED = None, 0


def _assert_matches_sql(df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert_same_rows(df.select(expected.column_names), expected)


@pytest.fixture
def drain(spark, topic, out):
    """Return a function that publishes records, runs a job until it has caught up, and reads its output table."""

    def run(start_job, read_output, *batches, inputs=()):
        topic.deliver(*batches)
        start_job(
            topic.stream(), *inputs, out / "table", out / "checkpoint"
        ).awaitTermination()
        return read_output(spark, out / "table")

    return run


def test_failure_alerts_match_sql_across_batches_and_crashes(
    spark, topic, out, drain, odd_tables, odd_dir, despite_crashes
):
    topic.deliver(*split_rows(odd_tables["meter_records"], 3, SHUFFLED))
    job = monitors.start_failure_alerts, monitors.read_failure_alerts
    assert (
        despite_crashes(lambda: drain(*job, inputs=[dataset.rules(spark, odd_dir)]))
        == 3
    )
    _assert_matches_sql(
        monitors.read_failure_alerts(spark, out / "table"),
        streams.STREAM_FAILURE_ALERTS_SQL,
        odd_dir,
    )


def test_cleaning_matches_sql_across_batches_crashes_and_late_duplicates(
    spark, topic, out, odd_tables, odd_dir, despite_crashes
):
    records = odd_tables["meter_records"]
    topic.deliver(*split_rows(records, 3, IN_ORDER), records[::3])
    cleaner = StreamCleaner(spark, out.path)
    assert (
        despite_crashes(lambda: cleaner.start(topic.stream()).awaitTermination()) == 4
    )
    cleaner.finish()
    _assert_matches_sql(cleaner.read(), streams.STREAM_CLEAN_READINGS_SQL, odd_dir)
    assert cleaner.set_aside.read().count() + cleaner.cleaned.read().filter(
        "measured"
    ).count() == len(set(records))


def test_on_time_reading_in_later_batch_is_accepted(spark, topic, out):
    topic.deliver(
        [make_record(0, make_payload(5000, 1), 5000)],
        [make_record(1, make_payload(1000, 2), 1001)],
    )
    cleaner = StreamCleaner(spark, out.path)
    cleaner.start(topic.stream()).awaitTermination()
    assert (cleaner.read().count(), cleaner.set_aside.read().count()) == (2, 0)


def test_gap_is_finalized_only_after_allowed_lateness(spark, topic, out):
    cleaner = StreamCleaner(spark, out.path)

    def process_batch(*rows):
        topic.deliver(list(rows))
        cleaner.start(topic.stream()).awaitTermination()
        cleaner.finish()
        return [value for (value,) in collect_sorted_rows(cleaner.read(), "value")]

    assert process_batch(
        make_record(0, make_payload(1000, 10), 1000),
        make_record(1, make_payload(1020, 30), 1020),
    ) == [10, 20, 20, 20, 30]
    assert cleaner.cleaned.read().count() == 2
    # The first record arrives in time to fill the gap, the second is late, and the third is deliberately malformed.
    next_batch = (
        make_record(2, make_payload(1010, 11), 1300),
        make_record(3, make_payload(1030, 12), 1400),
        make_record(4, "{", 1400),
    )
    assert process_batch(*next_batch) == [10, 11, 30]
    assert collect_sorted_rows(cleaner.set_aside.read(), "msg_offset", "reason") == [
        (3, "late"),
        (4, "unusable"),
    ]


def test_silence_alert_opens_on_stream_time_and_closes_when_readings_resume(drain):
    def collect_alerts_after(*rows):
        alerts = drain(
            monitors.start_silence_alerts, monitors.read_silence_alerts, list(rows)
        )
        return collect_sorted_rows(
            alerts.select(
                [
                    unix_seconds(name).alias(name)
                    for name in ("silent_since", "heard_again")
                ]
            )
        )

    assert (
        collect_alerts_after(
            make_record(0, make_payload(0, 1), 1000), make_record(1, None, 1120)
        )
        == []
    )
    assert collect_alerts_after(make_record(2, None, 1121)) == [(1000, None)]
    assert collect_alerts_after(make_record(3, make_payload(0, 1), 9000)) == [
        (1000, 9000)
    ]


def test_late_reading_merges_sessions_across_hour_boundary(drain):
    def collect_sessions_after(*times):
        rows = [make_record(t, make_payload(t, 1)) for t in times]
        sessions = drain(
            monitors.start_online_sessions, monitors.read_online_sessions, rows
        )
        return collect_sorted_rows(sessions, "session_start", "session_end", "records")

    assert collect_sessions_after(3550, 3660, 3720) == [
        (3550, 3550, 1),
        (3660, 3660, 1),
        (3720, 3720, 1),
    ]
    assert collect_sessions_after(3605, 3660) == [(3550, 3660, 3), (3720, 3720, 1)]


def test_throughput_counts_all_records_after_far_future_timestamp(drain):
    batches = [
        [make_record(0, "ab", MIDNIGHT + 3 * 86_400)],
        [make_record(1, "c")],
        [make_record(2, None), make_record(3, "d", -5)],
    ]
    throughput = drain(
        monitors.start_topic_throughput, monitors.read_topic_throughput, *batches
    )
    expected = [(-60, 1, 1), (MIDNIGHT, 2, 1), (MIDNIGHT + 3 * 86_400, 1, 2)]
    assert (
        collect_sorted_rows(throughput, "minute_start", "delivered", "payload_bytes")
        == expected
    )


def test_failure_alert_is_retracted_when_valid_records_lower_failure_rate(spark, drain):
    rules = create_df(
        spark,
        [("device1", schemas.EXPORT_SIGNAL, 0, 1, None)],
        schemas.RANGE_RULES_SCHEMA,
    )

    def collect_alerts_after(rows):
        alerts = drain(
            monitors.start_failure_alerts,
            monitors.read_failure_alerts,
            rows,
            inputs=[rules],
        )
        return collect_sorted_rows(alerts, "window_start", "records", "failures")

    batch_with_failures = [
        make_record(offset, make_payload(3_600, 9 if offset < 2 else 1), 3_600)
        for offset in range(10)
    ]
    assert collect_alerts_after(batch_with_failures) == [
        (start, 10, 2) for start in range(3_360, 3_660, 60)
    ]
    assert collect_alerts_after([make_record(10, make_payload(3_590, 1), 3_590)]) == [
        (3_600, 10, 2)
    ]


def test_write_amplification_is_at_most_3x_over_thirty_batches(spark, topic, out):
    topic.deliver(
        *split_rows(
            [make_record(t, make_payload(t, 1), t) for t in range(0, 3_000, 10)], 30
        )
    )
    empty_rules = create_df(spark, [], schemas.RANGE_RULES_SCHEMA)
    jobs = {
        "totals": (readings.start_minute_totals, [], readings.read_minute_totals, 50),
        "flows": (readings.start_net_export, [], readings.read_net_export, 300),
        "alerts": (
            monitors.start_failure_alerts,
            [empty_rules],
            monitors.read_failure_alerts,
            52,
        ),
    }

    def run(name):
        start_job, inputs, read_output, expected_count = jobs[name]
        start_job(
            topic.stream(), *inputs, out / name, out / f"{name}-checkpoint"
        ).awaitTermination()
        assert read_output(spark, out / name).count() == expected_count

    with ThreadPoolExecutor(len(jobs)) as pool:
        list(pool.map(run, jobs))
    for table, final_count in {
        "totals": 50,
        "flows": 300,
        "alerts-checkpoint/minute_counts": 50,
    }.items():
        assert final_count < count_written_rows(out / table) <= 3 * final_count
