"""Tests for the structure of the main physical plans, to catch regressions that small inputs would not expose."""

import re

import pytest

from meterline.operators import checks, delivery, energy, filling, records
from meterline.session import BROADCAST_BYTES_KEY
from meterline.sources import dataset
from meterline.sources.splits import repartition_small_scan


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def _count_operators(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_parsing_reads_only_payload_column_without_shuffle(spark, small_dir, plan_of):
    plan = plan_of(records.flatten(dataset.records(spark, small_dir)))
    assert "ReadSchema: struct<msg_value:binary>" in plan
    assert _count_operators("Exchange", plan) == 0 and "Python" not in plan


def test_filter_does_not_duplicate_json_parsing(spark, small_dir, plan_of):
    parsed_df = records.parse(dataset.records(spark, small_dir))
    assert plan_of(parsed_df.filter("value > 0 AND t_report > 0")).count(
        "from_json"
    ) == plan_of(parsed_df).count("from_json")


def test_repair_does_not_recompute_range_checks(spark, small_dir, plan_of):
    plan = plan_of(
        filling.repair_out_of_range(
            dataset.readings(spark, small_dir), dataset.rules(spark, small_dir)
        )
    )
    assert "range_rules" not in plan and "meter_readings" not in plan


def test_limit_checks_do_not_shuffle(spark, small_dir, plan_of):
    assert (
        _count_operators(
            "Exchange",
            plan_of(checks.check_by_limits(dataset.readings(spark, small_dir))),
        )
        == 0
    )


def test_rules_are_broadcast_only_below_size_threshold(
    spark, small_dir, plan_of, configure
):
    input_dfs = dataset.readings(spark, small_dir), dataset.rules(spark, small_dir)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert (
        _count_operators(
            "BroadcastHashJoin", plan_of(checks.check_by_rules(*input_dfs))
        )
        == 1
    )
    configure({BROADCAST_BYTES_KEY: 10})
    salted_plan = plan_of(checks.check_by_rules(*input_dfs))
    assert (
        _count_operators("SortMergeJoin", salted_plan) == 1 and "_salt" in salted_plan
    )
    assert _count_operators("BroadcastExchange", salted_plan) == _count_operators(
        "TakeOrderedAndProject", salted_plan
    )


@pytest.mark.parametrize("report", [energy.quarter_hour_energy, energy.peak_demand])
def test_slot_reports_aggregate_before_shuffle(spark, small_dir, plan_of, report):
    plan = plan_of(report(dataset.readings(spark, small_dir)))
    assert plan.index(") HashAggregate") < plan.index(") Exchange")
    assert (_count_operators("Scan", plan), _count_operators("Exchange", plan)) == (
        1,
        2,
    )
    assert "t_report" not in plan


def test_find_missing_offsets_prunes_payload_column(spark, small_dir, plan_of):
    assert "msg_value" not in plan_of(
        delivery.find_missing_offsets(dataset.records(spark, small_dir))
    )


def test_input_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_small_scan(df) is df
