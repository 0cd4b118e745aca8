"""Test data for a small meter fleet, covering every edge case the tables allow. All rows, including corrupt ones, are synthetic."""

import json
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from meterline.schemas import EXPORT_SIGNAL, IMPORT_SIGNAL, READING_FIELDS
from meterline.sources.dataset import TABLE_SCHEMAS, table_path
from tests.builders import MIDNIGHT, to_arrow

HEADER = ",".join(READING_FIELDS)

_SERIES = [
    *[
        (f"device{number}", signal)
        for number in (1, 2, 3)
        for signal in (IMPORT_SIGNAL, EXPORT_SIGNAL)
    ],
    (None, IMPORT_SIGNAL),
    (IMPORT_SIGNAL, None),
    (None, None),
    ("", ""),
    (" DEVICE2 ", "Energy\N{NO-BREAK SPACE} Import"),
    ("gerät\U0001f50c", 'say "a,b"\r\n'),
    ("Ａ" * 300, EXPORT_SIGNAL),
]

_EDGE_CASE_PAYLOADS = [
    None,
    "",
    " ",
    "{}",
    "null",
    "12",
    "ping",
    '[{"value": 1}]',
    '{"t_measurement": 1.5, "device_id": "dev',
    '{"value": 1, "device_id": {"a": ',
    '{"value": 1, "value": "x", "device_id": 12}',
    '{"value": "x", "value": 2, "device_id": true}',
    '{"value": " +1.5e1 ", "t_report": ".5", "t_measurement": "12,5"}',
    '{"value": [1, {"a": "}"}], "Value": 3, "": null, "a\\"b": "\\\\", "$value": 4}',
    '{"value": "Infinity", "t_report": -Infinity, "t_measurement": "NaN", "signal_name": "s", "device_id": "d"}',
    '{"value": NaN, "t_report": "7", "t_measurement": 1742342400123, "signal_name": "s", "device_id": "d"}',
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all six tables as Parquet, leaving any not in ``tables`` empty. Timestamps are epoch microseconds."""
    for table in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow(tables.get(table, []), TABLE_SCHEMAS[table]),
            table_path(output_dir, table),
        )
    return str(output_dir)


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    historical = _generate_measurements(rng, MIDNIGHT - 2_400, 4_000)
    historical += [
        (t, "sleeper", IMPORT_SIGNAL, t % 7)
        for t in (MIDNIGHT - 95, MIDNIGHT - 80, MIDNIGHT + 90_000)
    ]
    historical += [
        (t, "pioneer", IMPORT_SIGNAL, t)
        for t in (0.0, 1.9999999, 15.99, 26.005, 299.5, 300.0)
    ]
    incoming = _generate_measurements(rng, MIDNIGHT - 700, 1_700) + rng.sample(
        historical, 60
    )
    incoming += [
        (t, device, signal, 15.5) for t, device, signal, _ in rng.sample(historical, 60)
    ]
    return {
        "meter_readings": _generate_readings(rng, historical),
        "meter_records": _generate_records(rng, incoming),
        "range_rules": _rules(),
        "reading_files": _generate_uploads(
            rng, _generate_measurements(rng, MIDNIGHT - 300, 500)
        ),
        "process_logs": _generate_log_rows(rng),
        "meter_inspections": [
            (1, "device1", 5, True),
            (2, "device1", None, False),
            (3, "device2", 5, True),
            (4, "device2", 5, False),
            (5, "device2", 9, None),
            (6, None, 1, True),
            (7, "absent", 1, True),
        ],
    }


def _generate_measurements(rng: random.Random, start: int, seconds: int) -> list[tuple]:
    """Generate time series with boundary-length gaps, tied timestamps, duplicates, stuck values and a fleet-wide outage."""
    rows = []
    for series_index, (device, signal) in enumerate(_SERIES):
        intervals = [0, 0, *[10] * 30, 11, 15, 20, 20, 30, 60, 120, 300, 310]
        if series_index % 2:
            intervals += [0.0000002, 10.015, 10.999, 14.999999] * 3
        t = float(start + 10 * series_index)
        value = 0.0
        stuck_remaining = 0
        while (
            t := t
            + rng.choice(
                [0, 0, 0.25, 0.5, 1, 3, 12] if series_index == 0 else intervals
            )
        ) < start + seconds:
            stuck_remaining = (
                rng.randrange(8, 120)
                if rng.random() < 0.006
                else max(stuck_remaining - 1, 0)
            )
            if not stuck_remaining:
                edge_cases = [
                    None,
                    None,
                    None,
                    math.nan,
                    math.inf,
                    -math.inf,
                    0.0,
                    -0.0,
                    -999.0,
                    9999.0,
                ]
                normal_value = round(
                    rng.gauss(60 if signal == EXPORT_SIGNAL else 15, 4),
                    series_index % 3,
                )
                value = rng.choice(edge_cases) if rng.random() < 0.1 else normal_value
            if not -205 < t - MIDNIGHT < -140 and not (
                series_index > 8 and 400 < t - MIDNIGHT < 800
            ):
                rows += [(t, device, signal, value)] * rng.choice(
                    [1] * 12 + [2, 3, 20 if series_index < 2 else 1]
                )
    return rows


def _generate_readings(rng: random.Random, measurements: list[tuple]) -> list[tuple]:
    def format_timestamp(t):
        edge_cases = [
            None,
            "null",
            "NaN",
            "",
            "soon",
            "-5",
            "10000000000",
            f"{t * 1000:.0f}",
            f" {t} ",
        ]
        return rng.choice(edge_cases) if rng.random() < 0.03 else f"{t:.7f}"

    rows = [
        (
            format_timestamp(t),
            format_timestamp(t - rng.choice([10] * 30 + [0, -5])),
            *rest,
        )
        for t, *rest in measurements
    ]
    rows += [(None,) * 5] * 30 + [("null", "null", "timeless", IMPORT_SIGNAL, 1.0)]
    rng.shuffle(rows)
    return rows


def _generate_records(rng: random.Random, measurements: list[tuple]) -> list[tuple]:
    messages = []
    for t, *rest in measurements:
        fields = dict(zip(READING_FIELDS, (t, t - 10, *rest)))
        if rng.random() < 0.04:
            field_name = rng.choice(["t_measurement", "t_report"])
            fields[field_name] = rng.choice(
                [str(fields[field_name]), None, True, "n/a"]
            )
        if rng.random() < 0.03:
            del fields[rng.choice(READING_FIELDS)]
        payload = json.dumps(
            fields, indent=rng.choice([None, None, 1]), ensure_ascii=rng.random() < 0.5
        )
        if rng.random() < 0.02:
            payload = payload[: rng.randrange(len(payload))]
        delay = rng.choice(
            [0.02] * 40 + [0, 0, 0, -40, 25, 200, 300, 300.001, 360, 2_000]
        )
        messages.append((max(t + delay, MIDNIGHT - 800), payload))
    messages += [
        (MIDNIGHT + rng.randrange(4_000), payload)
        for payload in _EDGE_CASE_PAYLOADS * 2
    ]

    offsets = {("meters", 0): 0, ("meters", 1): 2**16 - 90, ("Meters", 0): 2**33}
    rows = []
    for arrival_time, payload in sorted(messages, key=lambda message: message[0]):
        topic_partition = rng.choice(list(offsets))
        offsets[topic_partition] += rng.choice([1] * 200 + [2, 5, 200_000])
        key = rng.choice([None, b"", "schlüssel".encode()])
        value = payload and payload.encode()
        row = (
            key,
            b"" if value == "" else value,
            *topic_partition,
            offsets[topic_partition],
            round(arrival_time * 1000) * 1000,
            0,
        )
        rows += [row] * rng.choice([1] * 20 + [2, 3])
    return rows


def _rules() -> list[tuple]:
    return [
        ("device1", IMPORT_SIGNAL, 10.0, 20.0, " Linear "),
        ("device1", IMPORT_SIGNAL, 10.0, 20.0, "previous"),
        ("device1", EXPORT_SIGNAL, 50.0, 70.0, "PREVIOUS"),
        ("device1", EXPORT_SIGNAL, 52.0, 55.0, "spline"),
        ("device1", EXPORT_SIGNAL, 57.0, 58.0, None),
        ("device2", IMPORT_SIGNAL, -0.0, 12.0, "midpoint"),
        ("device2", IMPORT_SIGNAL, 12.0, 14.1, "previous"),
        ("device2", IMPORT_SIGNAL, 15.5, 3.0, None),
        ("device2", IMPORT_SIGNAL, 17.0, math.inf, "\tlinear"),
        ("device2", EXPORT_SIGNAL, 90.0, 80.0, None),
        ("", "", -math.inf, 15.0, "linear"),
        ("pioneer", IMPORT_SIGNAL, 0.0, 20.0, "linear"),
        ("sleeper", IMPORT_SIGNAL, 0.0, 20.0, "linear"),
        ("timeless", IMPORT_SIGNAL, 0.0, 1.0, None),
        ("absent", IMPORT_SIGNAL, 0.0, 1.0, None),
    ]


def _generate_uploads(rng: random.Random, measurements: list[tuple]) -> list[tuple]:
    serializable_rows = [
        row
        for row in measurements
        if "\n" not in (row[2] or "") and math.isfinite(row[3] or 0)
    ]
    json_edge_cases = [
        "",
        "[]",
        "{}",
        '{"value": 1}',
        "[1]",
        "[{}, null]",
        '[{}, {"value": "1e1"}]',
    ]
    csv_edge_cases = ["", HEADER, '\n,,,,\n1,2,"a ""b"",c", d ,x\n1,2\n1,2,3,4,5,6']
    files = [
        *[("json", text) for text in json_edge_cases],
        *[("csv", text) for text in csv_edge_cases],
        ("JSON", "[{}]"),
    ]
    for _ in range(12):
        rows = [(t, t - 10, *rest) for t, *rest in rng.sample(serializable_rows, 40)]
        json_records = [
            dict(zip(READING_FIELDS, (rng.choice([t, str(t), "n/a"]), *rest)))
            for t, *rest in rows
        ]
        csv_lines = [
            ",".join("" if cell is None else str(cell) for cell in row) for row in rows
        ]
        text_by_format = {
            "json": json.dumps(json_records, indent=rng.choice([None, 2])),
            "csv": rng.choice(["\n", "\r\n"]).join(
                [HEADER, *csv_lines[:20], "", HEADER, *csv_lines[20:]]
            ),
        }
        for file_format, text in text_by_format.items():
            files.append(
                (
                    file_format,
                    text[: rng.randrange(len(text))] if rng.random() < 0.3 else text,
                )
            )
    return [(i - 3, fmt, rng.randrange(3), text) for i, (fmt, text) in enumerate(files)]


def _generate_log_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for second in range(0, 6_000, 30):
        entry = rng.choice(
            [
                *[("INFO", f"Processing batch {second // 100}")] * 5,
                ("INFO", f"Processing batch 00{second // 100}"),
                (
                    "INFO",
                    rng.choice(
                        [
                            "Processing batch 1\n",
                            "Processing batch " + "9" * 19,
                            "processing batch 2",
                        ]
                    ),
                ),
                (
                    "ERROR",
                    rng.choice(
                        ["Processing batch 3", "Data written successfully to Parquet."]
                    ),
                ),
                ("INFO", "Data written successfully to Parquet."),
                ("ERROR", "Error processing data: first line\nsecond line"),
                ("ERROR", "Failed to write data: no space"),
            ]
        )
        rows += [
            ((MIDNIGHT - 3_000 + second // 60 * 60) * 10**6, *entry)
        ] * rng.choice([1, 1, 2])
    return [*rows, ((MIDNIGHT + 9_000) * 10**6, "ERROR", "never recovered")]
