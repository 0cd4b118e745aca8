"""Tests for file ingestion and export. The truncated and malformed files are synthetic."""

import math
from pathlib import Path

from pyspark.sql.functions import col

from meterline import schemas
from meterline.functions.times import parse_epoch
from meterline.plans import loading
from meterline.sources.csv_export import export_csv, read_export
from tests.builders import create_df, make_payload, make_reading, make_record
from tests.compare import assert_same_rows, collect_sorted_rows

HEADER = ",".join(schemas.READING_FIELDS)


def _write_files(folder: Path, file_contents: dict[str, str]) -> str:
    folder.mkdir()
    for name, text in file_contents.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_json_files_are_fully_loaded_or_rejected(spark, tmp_path, out):
    file_contents = {
        "1.json": '[\n {"t_measurement": "1.5", "value": 2, "unit": "Wh"},\n {"device_id": " d ", "value": "n/a"}\n]',
        "2.json": '[{"value": 1}, {"value"',
        "3.json": "",
        "4.json": "[]",
        "5.json": '{"value": 1}',
        "6.csv": "another format",
        "a b+c.json": "[]",
    }
    loading.load_json_folder(
        spark,
        _write_files(tmp_path / "files", file_contents),
        out / "readings",
        out / "rejected",
    )
    assert collect_sorted_rows(spark.read.parquet(out / "readings")) == [
        (1, 1, 1.5, None, None, None, 2),
        (1, 2, None, None, " d ", None, None),
    ]
    assert collect_sorted_rows(spark.read.parquet(out / "rejected")) == [
        (2, "2.json"),
        (3, "3.json"),
        (5, "5.json"),
    ]


def test_small_files_share_a_partition_and_empty_files_are_rejected(
    spark, tmp_path, out, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "16m",
            "spark.sql.files.minPartitionNum": 1,
        }
    )
    file_contents = {f"{i}.json": '[{"value": 1}]' for i in range(200)} | {
        "200.json": "",
        "a b+c%20.json": "",
    }
    loading.load_json_folder(
        spark,
        _write_files(tmp_path / "files", file_contents),
        out / "readings",
        out / "rejected",
    )
    readings_df = spark.read.parquet(out / "readings")
    assert (readings_df.count(), len(readings_df.inputFiles())) == (200, 1)
    assert set(collect_sorted_rows(spark.read.parquet(out / "rejected"))) == {
        (200, "200.json"),
        (None, "a b+c%20.json"),
    }


def test_csv_lines_with_wrong_field_count_are_rejected(spark, tmp_path, out):
    lines = [HEADER, '1,2,"a,b", s ,3', "", HEADER, "x,,,,", "1,2,d,s,3,5", "1,2"]
    folder = _write_files(
        tmp_path / "files", {"7.csv": "\r\n".join(lines), "8.csv": ""}
    )
    loading.load_csv_folder(spark, folder, out / "readings", out / "rejected")
    assert collect_sorted_rows(spark.read.parquet(out / "readings")) == [
        (7, *[None] * 5),
        (7, 1, 2, "a,b", " s ", 3),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(out / "rejected"), "line_no", "line"
    ) == [(6, "1,2,d,s,3,5"), (7, "1,2")]


def test_csv_export_round_trips_edge_case_strings(spark, out):
    texts = [
        None,
        "",
        "null",
        '""',
        '"',
        " a ",
        "a,b",
        "a\nb",
        "a\r\nb",
        "\r",
        "\\",
        '\\"',
        "#",
        HEADER,
        "gerät",
    ]
    rows = [
        (text, text, text, text, value)
        for text in texts
        for value in (None, 1e-45, 3.4e38)
    ]
    export_csv(create_df(spark, rows), out / "csv")
    assert_same_rows(
        read_export(spark, out / "csv"), create_df(spark, rows), tolerance=0
    )
    assert {
        file.read_text().split("\n")[0] for file in Path(out / "csv").glob("*.csv")
    } == {HEADER}


def test_reloading_a_day_overwrites_only_its_partition(spark, out):
    loading.store_by_day(
        create_df(
            spark,
            [make_reading(86_399, 1), make_reading(86_400, 2), make_reading(None, 3)],
        ),
        out / "days",
    )
    loading.store_by_day(create_df(spark, [make_reading(90_000, 4)]), out / "days")
    stored_df = loading.read_by_day(spark, out / "days").withColumn(
        "day", col("measured_day").cast("string")
    )
    assert collect_sorted_rows(stored_df, "day", "value") == [
        (None, 3),
        ("1970-01-01", 1),
        ("1970-01-02", 4),
    ]


def test_null_timestamp_rows_are_stored_once_per_batch(spark, out):
    first_batch, second_batch = (
        [make_reading(t, value), make_reading(None, 2)]
        for t, value in ((10, 1), (90_000, 3))
    )
    undated_batch = [make_reading(None, 4)]
    for batch in (
        first_batch,
        second_batch,
        undated_batch,
        first_batch,
        undated_batch,
        [make_reading(None, 5)],
    ):
        loading.store_by_day(create_df(spark, batch), out / "days")
    assert collect_sorted_rows(loading.read_by_day(spark, out / "days"), "value") == [
        (1,),
        (2,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_suffixed_and_hex_float_literals_parse_as_null(spark, tmp_path, out):
    lines = [HEADER, "12f,1d,d,s,0x1p3", " 1e2 ,-Infinity,d,s,inf"]
    folder = _write_files(tmp_path / "files", {"7.csv": "\n".join(lines)})
    loading.load_csv_folder(spark, folder, out / "readings", out / "rejected")
    parsed_rows = collect_sorted_rows(
        spark.read.parquet(out / "readings"), "t_measurement", "t_report", "value"
    )
    assert parsed_rows == [(None, None, None), (100, -math.inf, math.inf)]
    timestamps_df = create_df(
        spark, [("12F",), ("1.D ",), ("0X1P3",), (" 12 ",)], "text string"
    )
    assert collect_sorted_rows(
        timestamps_df.select(parse_epoch("text").alias("t"))
    ) == [(None,), (None,), (None,), (12,)]


def test_each_record_is_either_accepted_or_quarantined(spark, out):
    rows = [make_record(0, make_payload(100, 1)), make_record(1, "ping")]
    loading.quarantine(
        create_df(spark, rows * 2, schemas.RECORDS_SCHEMA),
        out / "accepted",
        out / "quarantine",
    )
    assert collect_sorted_rows(
        spark.read.parquet(out / "accepted"), "msg_offset", "value"
    ) == [(0, 1)]
    assert collect_sorted_rows(
        spark.read.parquet(out / "quarantine"), "reason", "payload"
    ) == [("unreadable", "ping")]
