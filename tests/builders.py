"""Builders for small test tables. All data created with these helpers is synthetic."""

import json
import os
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from meterline import schemas
from meterline.session import (
    BROADCAST_BYTES_KEY,
    MAX_PIECE_ROWS_KEY,
    MIN_PIECE_ROWS_KEY,
)
from meterline.sources.topic import read_file_stream

MIDNIGHT = 1_742_342_400

# Force small tables through the large-input code paths: many splits per series and no broadcast joins.
LARGE_INPUT_CONF = {
    MIN_PIECE_ROWS_KEY: 7,
    MAX_PIECE_ROWS_KEY: 7,
    BROADCAST_BYTES_KEY: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def to_arrow(rows: Iterable[tuple], schema_ddl: str) -> pa.Table:
    """Build an Arrow table with a schema like ``"name string, at timestamp"``; timestamps are epoch microseconds."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema_ddl.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema_ddl: str = schemas.READINGS_SCHEMA,
) -> DataFrame:
    return spark.createDataFrame(to_arrow(rows, schema_ddl))


def make_reading(
    t: float | None, value: float | None, device="device1", signal=schemas.EXPORT_SIGNAL
) -> tuple:
    """Build a flat reading row covering the ten seconds before ``t``."""
    timestamps = (None, None) if t is None else (f"{t:.7f}", f"{t - 10:.7f}")
    return (*timestamps, device, signal, value)


def make_payload(
    t: float, value: float | None, device="device1", signal=schemas.EXPORT_SIGNAL
) -> str:
    return json.dumps(
        dict(zip(schemas.READING_FIELDS, (t, t - 10, device, signal, value)))
    )


def make_record(
    offset: int, payload: str | bytes | None, arrival: float = MIDNIGHT
) -> tuple:
    """Build a topic record with broker timestamp ``arrival``, given in epoch seconds."""
    value = payload.encode() if isinstance(payload, str) else payload
    return (None, value, "meters", 0, offset, round(arrival * 1e6), 0)


def split_rows(
    rows: list[tuple], num_chunks: int, shuffle_seed: int | None = None
) -> list[list[tuple]]:
    """Split rows into consecutive chunks, shuffling them first if a seed is given."""
    if shuffle_seed is not None:
        rows = random.Random(shuffle_seed).sample(rows, len(rows))
    return [
        rows[len(rows) * i // num_chunks : len(rows) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


def count_written_rows(table_dir: str) -> int:
    """Count the rows in all Parquet files under a directory, including superseded rows."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(table_dir).rglob("*.parquet")
    )


class FakeTopic:
    """A directory-backed fake broker topic. Each delivered batch is one file, read as one micro-batch."""

    def __init__(self, spark: SparkSession, topic_dir: Path):
        topic_dir.mkdir()
        self._spark = spark
        self.path = str(topic_dir)

    def deliver(self, *batches: list[tuple], written_at: int = MIDNIGHT) -> None:
        for rows in batches:
            file_index = len(os.listdir(self.path))
            file_path = f"{self.path}/{file_index}.parquet"
            pq.write_table(to_arrow(rows, schemas.RECORDS_SCHEMA), file_path)
            os.utime(file_path, (written_at + file_index, written_at + file_index))

    def stream(self) -> DataFrame:
        return read_file_stream(self._spark, self.path, files_per_batch=1)
