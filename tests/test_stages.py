"""Tests for the four pipeline stages: output tables, run logging and failure recovery."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import DataStreamReader

from meterline import schemas
from meterline.plans import stages
from meterline.queries.stages import ingest_records
from meterline.sources.run_log import RunLog
from meterline.sources.topic import BROKER_COLUMNS, read_kafka_stream
from meterline.streaming.ingest import start_archive, start_ingest
from tests.builders import MIDNIGHT, create_df, make_payload, make_record
from tests.compare import assert_same_rows, collect_sorted_rows

FIRST_BATCH = [
    make_record(0, make_payload(100.5, 52)),
    make_record(1, make_payload(121, 56)),
]
SECOND_BATCH = [make_record(2, make_payload(131, 99))]


@pytest.fixture
def store(out):
    return stages.Datastore.under(out.path)


@pytest.fixture
def blocked(tmp_path):
    """Return a path that is unwritable because its parent is a file."""
    (tmp_path / "file").touch()
    return str(tmp_path / "file" / "folder")


def _ingest(topic, store):
    start_ingest(
        topic.stream(), store.raw, store.checkpoint, store.log
    ).awaitTermination()


def _entries(spark, store):
    return [
        (level, message.split(":")[0])
        for _, level, message in collect_sorted_rows(RunLog(spark, store.log).read())
    ]


def test_pipeline_produces_checked_readings_from_raw_records(spark, topic, out, store):
    topic.deliver(FIRST_BATCH, SECOND_BATCH)
    for _ in range(2):
        stages.run_all_stages(topic.stream(), out.path)
        assert collect_sorted_rows(
            spark.read.parquet(store.checked), "t_measurement", "value", "test_output"
        ) == [
            ("100.0000000", 54, "All checks passed"),
            ("100.5000000", 52, "All checks passed"),
            ("110.0000000", 54, "All checks passed"),
            ("120.0000000", 54, "All checks passed"),
            ("121.0000000", 56, "All checks passed"),
            ("131.0000000", 99, "Range check failed"),
        ]
    success_entry = ("INFO", "Data written successfully to Parquet.")
    assert _entries(spark, store) == [
        ("INFO", "Processing batch 0"),
        ("INFO", "Processing batch 1"),
        success_entry,
        success_entry,
    ]


def test_failed_stage_blocks_downstream_stages_until_restart(
    spark, topic, out, store, monkeypatch
):
    topic.deliver(FIRST_BATCH)
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(stages, "clean", lambda *_: 1 / 0)
        stages.run_all_stages(topic.stream(), out.path)
    assert not Path(store.checked).exists()
    stages.run_all_stages(topic.stream(), out.path)
    assert spark.read.parquet(store.checked).count() == 5


def test_ingest_replays_only_uncommitted_batch_and_writes_it_once(
    spark, topic, store, despite_crashes
):
    topic.deliver(FIRST_BATCH, SECOND_BATCH + SECOND_BATCH, [make_record(9, None)])
    assert despite_crashes(lambda: _ingest(topic, store)) == 1
    assert collect_sorted_rows(spark.read.parquet(store.raw), "msg_offset") == [
        (0,),
        (1,),
        (2,),
        (2,),
        (9,),
    ]
    assert _entries(spark, store) == [
        ("INFO", f"Processing batch {batch_id}") for batch_id in range(3)
    ]


def test_month_old_file_is_still_ingested_and_archived(spark, topic, out, store):
    for rows, written_at in (
        (FIRST_BATCH, MIDNIGHT),
        (SECOND_BATCH, MIDNIGHT - 30 * 86_400),
    ):
        topic.deliver(rows, written_at=written_at)
        _ingest(topic, store)
        start_archive(
            topic.stream(), out / "archive", out / "archive-checkpoint"
        ).awaitTermination()
    for table_path in (store.raw, out / "archive"):
        assert collect_sorted_rows(spark.read.parquet(table_path), "msg_offset") == [
            (0,),
            (1,),
            (2,),
        ]


def test_existing_table_rejects_different_checkpoint_or_sink_type(topic, out, store):
    topic.deliver(FIRST_BATCH)
    _ingest(topic, store)
    with pytest.raises(ValueError, match="another checkpoint"):
        start_ingest(topic.stream(), store.raw, out / "new-checkpoint", store.log)
    with pytest.raises(ValueError, match="another kind"):
        start_archive(topic.stream(), store.raw, out / "new-checkpoint")


def test_archive_preserves_raw_bytes(spark, topic, store):
    # The last payload is deliberately not valid UTF-8.
    rows = [
        *FIRST_BATCH,
        make_record(5, None),
        make_record(6, b""),
        make_record(7, b"\xff\x00"),
    ]
    topic.deliver(rows)
    for _ in range(2):
        start_archive(topic.stream(), store.raw, store.checkpoint).awaitTermination()
    assert_same_rows(
        spark.read.parquet(store.raw), create_df(spark, rows, schemas.RECORDS_SCHEMA)
    )


def test_processing_logs_and_raises_read_and_write_failures(
    spark, topic, store, blocked
):
    topic.deliver(FIRST_BATCH)
    with pytest.raises(AnalysisException):
        stages.run_processing(spark, store.raw, store.flat, store.log)
    with pytest.raises(Py4JJavaError):
        stages.run_processing(spark, topic.path, blocked, store.log)
    assert _entries(spark, store) == [
        ("ERROR", "Error processing data"),
        ("ERROR", "Failed to write data"),
    ]


def test_corrupt_input_file_is_logged_as_read_failure(spark, topic, store):
    topic.deliver(FIRST_BATCH)
    Path(topic.path, "1.parquet").write_text("Deliberately not Parquet.")
    with pytest.raises(Py4JJavaError):
        stages.run_processing(spark, topic.path, store.flat, store.log)
    assert _entries(spark, store) == [("ERROR", "Error processing data")]


def test_unwritable_run_log_does_not_fail_stage(spark, topic, store, blocked, caplog):
    topic.deliver(FIRST_BATCH)
    stages.run_processing(spark, topic.path, store.flat, blocked)
    assert spark.read.parquet(store.flat).count() == 2
    assert "run log" in caplog.text


def test_run_log_supports_concurrent_writes(spark, store):
    messages = [f"entry {i:02}" for i in range(24)]
    with ThreadPoolExecutor(6) as pool:
        list(
            pool.map(
                lambda message: RunLog(spark, store.log).append("INFO", message),
                messages,
            )
        )
    assert sorted(message for _, message in _entries(spark, store)) == messages


def test_processing_accepts_raw_table_with_kafka_column_names(spark, store):
    create_df(spark, FIRST_BATCH, schemas.RECORDS_SCHEMA).toDF(
        *BROKER_COLUMNS
    ).write.parquet(store.raw)
    stages.run_processing(spark, store.raw, store.flat, store.log)
    assert collect_sorted_rows(spark.read.parquet(store.flat), "value") == [
        (52,),
        (56,),
    ]


@pytest.mark.parametrize(
    "quoted_numbers, expected", [(False, "null"), (True, "1.5000000")]
)
def test_processing_parses_quoted_timestamps_only_when_enabled(
    spark, topic, store, quoted_numbers, expected
):
    topic.deliver([make_record(0, '{"t_measurement": "1.5"}')])
    stages.run_processing(
        spark, topic.path, store.flat, store.log, quoted_numbers=quoted_numbers
    )
    assert collect_sorted_rows(spark.read.parquet(store.flat), "t_measurement") == [
        (expected,)
    ]


def test_ingest_records_accepts_parquet_directory(spark, out):
    create_df(spark, FIRST_BATCH + SECOND_BATCH, schemas.RECORDS_SCHEMA).write.parquet(
        out / "meter_records.parquet"
    )
    assert ingest_records(spark, out.path).count() == 3


def test_kafka_source_starts_at_earliest_offset_and_tolerates_data_loss(
    spark, monkeypatch
):
    captured_options = {}

    def fake_load(_, **options):
        captured_options.update(options)
        return create_df(spark, FIRST_BATCH, schemas.RECORDS_SCHEMA).toDF(
            *BROKER_COLUMNS
        )

    # The Kafka connector is not installed for the tests, and the broker address is a placeholder.
    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    records = read_kafka_stream(
        spark, "broker.invalid:9092", "meters", maxOffsetsPerTrigger="500"
    )
    assert records.columns == list(BROKER_COLUMNS.values())
    expected = {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "meters",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
    }
    assert expected.items() <= captured_options.items()
