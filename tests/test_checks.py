import math
import random

from meterline import schemas
from meterline.operators import checks
from meterline.schemas import EXPORT_SIGNAL
from tests.builders import create_df, make_reading
from tests.compare import collect_sorted_rows

PASSED_MESSAGE = "All checks passed"
TYPE_OR_NULL_ERROR = "Data type or Null value error"
RANGE_ERROR = "Range check failed"
CONSISTENCY_ERROR = "Consistency check failed"

# Export-signal readings: (t_measurement, t_report, device, value, expected all_tests_passed, expected test_output).
CASES = [
    ("100", "90", "device1", 50, True, PASSED_MESSAGE),
    ("100", "90", "device1", 70, True, PASSED_MESSAGE),
    ("100", "90", "device2", 85, True, PASSED_MESSAGE),
    ("100", "90", "device1", 49.9, False, RANGE_ERROR),
    ("100", "90", "device1", 70.1, False, RANGE_ERROR),
    ("100", "90", "device9", 60, False, RANGE_ERROR),
    ("100", "90", "Device1", 60, False, RANGE_ERROR),
    ("100", "90", "device1", math.nan, False, RANGE_ERROR),
    ("100", "90", "device1", None, False, TYPE_OR_NULL_ERROR),
    ("100", "90", None, 60, None, ""),
    ("100", "90", None, 100, False, RANGE_ERROR),
    ("100", "100", "device1", 60, False, CONSISTENCY_ERROR),
    ("100", "NaN", "device1", 60, False, CONSISTENCY_ERROR),
    ("NaN", "100", "device1", 60, True, PASSED_MESSAGE),
    ("100", "110", "device1", 99, False, f"{RANGE_ERROR}-{CONSISTENCY_ERROR}"),
    ("null", "90", "device1", 60, False, TYPE_OR_NULL_ERROR),
    ("100", None, "device1", 99, False, f"{TYPE_OR_NULL_ERROR}-{RANGE_ERROR}"),
]


def test_built_in_limits_use_three_valued_logic(spark, either_ansi_mode):
    rows = [
        (t_measurement, t_report, device, EXPORT_SIGNAL, value)
        for t_measurement, t_report, device, value, *_ in CASES
    ]
    actual = checks.check_by_limits(create_df(spark, rows)).collect()
    assert [(row.all_tests_passed, row.test_output) for row in actual] == [
        case[4:] for case in CASES
    ]
    assert (actual[-1].t_measurement, actual[-1].t_report) == ("100.0000000", "null")


def test_rule_checks_treat_null_result_as_failure(spark):
    rules_df = create_df(
        spark, [("device1", EXPORT_SIGNAL, 50, 70, None)], schemas.RANGE_RULES_SCHEMA
    )
    readings_df = create_df(
        spark,
        [
            make_reading(100, 60),
            make_reading(101, 60, device=None),
            make_reading(102, None),
        ],
    )
    assert collect_sorted_rows(
        checks.check_by_rules(readings_df, rules_df),
        "range_ok",
        "all_tests_passed",
        "test_output",
    ) == [
        (None, False, TYPE_OR_NULL_ERROR),
        (False, False, RANGE_ERROR),
        (True, True, PASSED_MESSAGE),
    ]


def test_range_check_returns_one_row_per_reading_for_any_rule_set(spark, either_size):
    rng = random.Random(0)
    ranges_by_device = {
        str(device): [
            (low, low + rng.randrange(-3, 5))
            for low in rng.choices(range(15), k=device % 7)
        ]
        for device in range(70)
    }
    rules = [
        (device, EXPORT_SIGNAL, *bounds, None)
        for device, ranges in ranges_by_device.items()
        for bounds in ranges
    ]
    device_values = [
        (device, i / 2) for device in ranges_by_device for i in range(-2, 42)
    ]
    readings_df = create_df(
        spark, [make_reading(0, value, device) for device, value in device_values]
    )
    result_df = checks.with_in_range(
        readings_df, create_df(spark, rules, schemas.RANGE_RULES_SCHEMA)
    )
    assert collect_sorted_rows(result_df, "device_id", "value", "in_range") == [
        (
            device,
            value,
            (
                any(low <= value <= high for low, high in ranges_by_device[device])
                if ranges_by_device[device]
                else None
            ),
        )
        for device, value in sorted(device_values)
    ]
