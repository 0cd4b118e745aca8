"""Tests that compare the models against brute-force results or held-out values."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, size, when

from meterline import schemas
from meterline.models import (
    anomalies,
    faulty_meters,
    forecast,
    gap_values,
    reconstruction,
    shapes,
    similarity,
    smoothing,
)
from meterline.queries import models
from meterline.queries import shared_sql as sql
from meterline.schemas import SERIES_KEYS
from meterline.sources import dataset
from tests.builders import MIDNIGHT, create_df, make_reading
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql, fetch_sql_rows

SLOTS_BY_SERIES_SQL = f"""
WITH {sql.SLOTS_CTES}
SELECT device_id, signal_name, list(slot ORDER BY slot), list(value ORDER BY slot) FROM slots GROUP BY ALL
"""


def _build_levels_sql(interval_seconds: int) -> str:
    return f"""{sql.TIMED_CTES},
    levels AS (
        SELECT device_id, signal_name, {interval_seconds} * floor(t / {interval_seconds})::BIGINT AS start, median(value::DOUBLE) AS level
        FROM usable GROUP BY ALL
    )"""


def _compute_expected_profiles(data_dir: str) -> dict[tuple, np.ndarray]:
    query = f"WITH {_build_levels_sql(900)} SELECT device_id, signal_name, list(start), list(level) FROM levels GROUP BY ALL"
    series = fetch_sql_rows(query, data_dir)
    time_axis = sorted({start for _, _, starts, _ in series for start in starts})
    profiles = {}
    for device, signal, starts, levels in series:
        if len(levels) >= 4 and min(levels) < max(levels):
            profile = np.zeros(len(time_axis))
            profile[np.searchsorted(time_axis, starts)] = np.array(levels) - np.mean(
                levels
            )
            profiles[device, signal] = profile / np.linalg.norm(profile)
    return profiles


def _mean_absolute_errors(df, *prediction_cols: str) -> tuple:
    return df.agg(
        *[avg(F.abs(col(name) - col("actual"))) for name in prediction_cols]
    ).first()


def _generate_fleet_values() -> dict[tuple[str, int], float]:
    """Generate three hours of values keyed by meter and slot. Each meter scales one of two sine waves, with noise."""
    rng = random.Random(0)
    return {
        (f"meter{meter}", t): (1 + meter)
        * (10 + 4 * math.sin(t / (700, 1_300)[meter % 2]) + rng.gauss(0, 0.3))
        for meter in range(24)
        for t in range(0, 10_800, 10)
    }


def _create_readings_df(spark, values: dict[tuple[str, int], float]):
    return create_df(
        spark, [make_reading(t, value, device) for (device, t), value in values.items()]
    )


@pytest.mark.parametrize("half_life", [60, 2], ids=["one_block", "many_blocks"])
def test_exponential_smoothing_matches_recurrence(spark, odd_dir, half_life):
    expected = []
    for device, signal, slots, values in fetch_sql_rows(SLOTS_BY_SERIES_SQL, odd_dir):
        smoothed, prev_slot = values[0], slots[0]
        for slot, value in zip(slots, values):
            decay = 0.5 ** ((slot - prev_slot) / half_life)
            smoothed = decay * smoothed + (1 - decay) * value
            prev_slot = slot
            expected.append((device, signal, slot, value, smoothed))
    schema = "device_id string, signal_name string, slot bigint, value double, smoothed double"
    actual_df = smoothing.smooth_exponentially(
        dataset.readings(spark, odd_dir), half_life
    )
    assert_same_rows(actual_df, create_df(spark, expected, schema))


@pytest.mark.parametrize(
    "tables, block_size", [("odd_dir", 16_384), ("small_dir", 100)]
)
def test_whittaker_smoothing_minimizes_objective(spark, request, tables, block_size):
    """The objective is convex, so the curve minimizes it if and only if the gradient is zero in every slot."""
    data_dir = request.getfixturevalue(tables)
    curves = smoothing.fill_smooth_curve(
        dataset.readings(spark, data_dir), block_size=block_size
    ).toArrow()
    grid_sql = f"WITH {sql.GRID_CTES} SELECT device_id, signal_name, slot, if(age = 0, value, NULL) AS value FROM grid"
    assert_same_rows(curves.drop_columns("fitted"), run_sql(grid_sql, data_dir))
    for _, curve in (
        curves.sort_by("slot").to_pandas().groupby(list(SERIES_KEYS), dropna=False)
    ):
        first_diffs = np.concatenate([[0], np.diff(curve.fitted), [0]])
        assert (
            np.abs(
                (curve.fitted - curve.value).fillna(0) - 10 * np.diff(first_diffs)
            ).max()
            < 1e-8
        )


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_similar_series_match_brute_force_search(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    profiles = {
        key: profile
        for key, profile in _compute_expected_profiles(data_dir).items()
        if None not in key
    }
    actual_rows = collect_sorted_rows(models.similar_series(spark, data_dir))
    for (device, signal), profile in profiles.items():
        exact_scores = {
            other: profile @ other_profile
            for (other, other_signal), other_profile in profiles.items()
            if other_signal == signal and other != device
        }
        matches = [row[2:] for row in actual_rows if row[:2] == (device, signal)]
        assert [score for *_, score in matches] == pytest.approx(
            sorted(exact_scores.values(), reverse=True)[:5]
        )
        assert matches == [
            (rank, other, pytest.approx(exact_scores[other]))
            for rank, (_, other, _) in enumerate(matches, 1)
        ]
    assert {row[:2] for row in actual_rows} <= set(profiles)


def test_approx_nearest_neighbor_search_is_accurate_with_many_leaves(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(4, 24)).repeat(500, axis=0) + rng.normal(
        0, 0.5, (2_000, 24)
    )
    points[:300] = points[0]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    columns = {
        "device_id": [f"{i:04}" for i in range(2_000)],
        "profile": points.tolist(),
    }
    profiles_df = spark.createDataFrame(pa.table(columns)).selectExpr(
        "*", "'s' signal_name", "sequence(0L, 23) starts"
    )
    matches = collect_sorted_rows(
        similarity.find_nearest_profiles(profiles_df, count=5, leaf_size=32)
    )
    exact_scores = points @ points.T
    np.fill_diagonal(exact_scores, -np.inf)
    assert [row[4] for row in matches] == pytest.approx(
        [exact_scores[int(row[0]), int(row[3])] for row in matches]
    )
    assert (
        np.reshape([row[4] for row in matches], (2_000, 5))
        >= -np.sort(-exact_scores)[:, :5] - 0.02
    ).mean() >= 0.95


def test_outlier_timestamps_do_not_enlarge_other_profiles(spark):
    regular_rows = [
        make_reading(900 * quarter, quarter % 3, "steady") for quarter in range(12)
    ]
    outlier_rows = [
        make_reading(10**6 * step, step % 2, "wild") for step in range(1, 3_001)
    ]
    profiles_df = shapes.build_quarter_hour_profiles(
        create_df(spark, regular_rows + outlier_rows)
    )
    assert collect_sorted_rows(
        profiles_df.select("device_id", size("profile").alias("size"))
    ) == [("steady", 12), ("wild", 3_000)]


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(shapes, "ATTEMPTS", 1)
    noise_exprs = [
        "string(id div 6) device_id",
        "'s' signal_name",
        "id % 6 interval_start",
        "double(hash(id)) level",
    ]
    with pytest.raises(shapes.ClusteringError):
        shapes.assign_clusters(
            shapes.build_load_profiles(spark.range(6_000).selectExpr(noise_exprs)),
            max_iterations=1,
        )


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_load_shapes_are_assigned_to_nearest_centroid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    profiles = _compute_expected_profiles(data_dir)
    assignments = models.cluster_load_shapes(spark, data_dir).collect()
    points = np.array(
        [profiles.pop((row.device_id, row.signal_name)) for row in assignments]
    )
    cluster_ids = np.array([row.cluster_id for row in assignments])
    assert not profiles and set(cluster_ids) == set(range(8))
    distances = np.array(
        [
            ((points - points[cluster_ids == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(8)
        ]
    )
    assert [row.distance for row in assignments] == pytest.approx(
        distances[cluster_ids, range(len(assignments))], abs=1e-9
    )
    assert [row.distance for row in assignments] == pytest.approx(
        distances.min(axis=0), abs=1e-9
    )


def test_forecast_beats_naive_baseline_on_holdout(spark, large_dir):
    model_mae, baseline_mae = _mean_absolute_errors(
        models.forecast_next_interval(spark, large_dir), "forecast", "previous_level"
    )
    assert model_mae < baseline_mae


def test_forecasts_cover_holdout_without_target_leakage(spark, odd_dir):
    holdout_sql = f"""
        WITH {_build_levels_sql(300)},
        ranked AS (SELECT *, dense_rank() OVER (ORDER BY start DESC) AS age FROM levels)
        SELECT a.device_id, a.signal_name, a.start AS interval_start, a.level AS actual, b.level AS previous_level
        FROM ranked a JOIN levels b ON [a.device_id, a.signal_name] = [b.device_id, b.signal_name]
        WHERE a.start = b.start + 300 AND age <= (SELECT ceil(max(age) / 5) FROM ranked)
    """
    readings_df = dataset.readings(spark, odd_dir)
    forecasts = forecast.forecast_next_interval(readings_df).toArrow()
    assert_same_rows(forecasts.drop_columns("forecast"), run_sql(holdout_sql, odd_dir))
    assert np.isfinite(forecasts["forecast"]).all()

    is_future = col("t_measurement").try_cast("double") >= max(
        forecasts["interval_start"].to_pylist()
    )
    perturbed_df = readings_df.withColumn(
        "value", when(is_future, -col("value")).otherwise(col("value"))
    )
    assert_same_rows(
        forecast.forecast_next_interval(perturbed_df).drop("actual"),
        forecasts.drop_columns("actual"),
    )


def test_gap_imputation_beats_midpoint_baseline(spark, medium_dir):
    model_mae, baseline_mae = _mean_absolute_errors(
        models.learn_gap_values(spark, medium_dir), "estimate", "midpoint"
    )
    assert model_mae < baseline_mae


def test_gap_imputation_covers_interior_slots_without_target_leakage(spark, odd_dir):
    interior_slots_sql = f"""
        WITH {sql.GRID_CTES},
        known AS (SELECT device_id, signal_name, slot, if(age = 0, value, NULL) AS actual FROM grid)
        SELECT *, (lag(actual IGNORE NULLS) OVER w + lead(actual IGNORE NULLS) OVER w) / 2 AS midpoint
        FROM known WINDOW w AS (PARTITION BY device_id, signal_name ORDER BY slot) QUALIFY midpoint IS NOT NULL
    """
    readings_df = dataset.readings(spark, odd_dir)
    imputed_df = gap_values.impute_gap_values(readings_df)
    assert_same_rows(imputed_df.drop("estimate"), run_sql(interior_slots_sql, odd_dir))
    assert np.isfinite(imputed_df.toArrow()["estimate"]).all()

    perturbed_df = gap_values.impute_gap_values(
        readings_df.union(create_df(spark, [make_reading(MIDNIGHT + 1, 5_000)]))
    )
    slot_filter = f"device_id = 'device1' AND signal_name = '{schemas.EXPORT_SIGNAL}' AND slot = {MIDNIGHT}"
    before, after = (df.where(slot_filter).first() for df in (imputed_df, perturbed_df))
    assert before.actual != after.actual and before.estimate == pytest.approx(
        after.estimate, abs=1e-9
    )


def test_outage_imputation_from_fleet_beats_midpoint_baseline(spark):
    values = _generate_fleet_values()
    held_out = {
        key: values.pop(key)
        for key in list(values)
        if key[0] == "meter4" and 4_400 <= key[1] < 6_600
    }
    imputed_rows = reconstruction.impute_outages_from_fleet(
        _create_readings_df(spark, values)
    ).collect()
    assert sorted((row.device_id, row.slot) for row in imputed_rows) == sorted(held_out)
    ground_truth = np.array([held_out[row.device_id, row.slot] for row in imputed_rows])
    model_mae, baseline_mae = (
        np.abs([row[name] for row in imputed_rows] - ground_truth).mean()
        for name in ("estimate", "midpoint")
    )
    assert model_mae < baseline_mae / 2


def test_fault_classifier_meets_minimum_auc(spark, large_dir):
    scored_rows = models.classify_faulty_meters(spark, large_dir).collect()
    faulty_scores, healthy_scores = (
        np.array([row.fault_score for row in scored_rows if row.label is label])
        for label in (True, False)
    )
    assert (np.sign(faulty_scores[:, None] - healthy_scores).mean() + 1) / 2 >= 0.75
    assert all(0 <= row.fault_score <= 1 for row in scored_rows)


def test_fault_classifier_uses_latest_inspection_as_label_without_leakage(
    spark, odd_dir, odd_tables
):
    def score_devices(*extra_inspections):
        other_inspections = [
            (20, "device3", 1, True),
            (21, "pioneer", 1, False),
            (22, "sleeper", 1, False),
            (23, "", 1, True),
        ]
        inspections_df = create_df(
            spark,
            [*odd_tables["meter_inspections"], *other_inspections, *extra_inspections],
            schemas.INSPECTIONS_SCHEMA,
        )
        input_dfs = (
            dataset.readings(spark, odd_dir),
            dataset.rules(spark, odd_dir),
            inspections_df,
        )
        return {
            row.device_id: row
            for row in faulty_meters.classify_faulty_meters(*input_dfs).collect()
        }

    before = score_devices()
    after = score_devices((30, "device1", 99, False))
    counts = fetch_sql_rows(
        "SELECT device_id, count(*) FROM meter_readings WHERE device_id NOT NULL GROUP BY ALL",
        odd_dir,
    )
    assert {device: row.readings for device, row in before.items()} == dict(counts)
    assert [before[device].label for device in ("device1", "device2", "timeless")] == [
        True,
        False,
        None,
    ]
    assert after["device1"].label is False
    assert (
        after["device1"].fault_score
        == pytest.approx(before["device1"].fault_score)
        != 0.5
    )


def test_injected_faults_rank_as_top_anomalies(spark):
    values = _generate_fleet_values()
    values |= {("meter3", t): 41.0 for t in range(1_800, 2_700, 10)}
    values["meter8", 7_500] = 9_999.0
    scored_df = anomalies.score_anomalies(_create_readings_df(spark, values))
    ranking = collect_sorted_rows(
        scored_df, "anomaly_rank", "device_id", "quarter_start"
    )
    assert {row[1:] for row in ranking[:2]} == {("meter3", 1_800), ("meter8", 7_200)}


def test_anomaly_ranks_match_score_order_on_edge_cases(spark, odd_dir, as_if_large):
    ranks, scores = zip(
        *collect_sorted_rows(
            models.score_anomalies(spark, odd_dir), "anomaly_rank", "anomaly_score"
        )
    )
    assert list(ranks) == list(
        range(
            1,
            len(fetch_sql_rows(f"WITH {_build_levels_sql(900)} FROM levels", odd_dir))
            + 1,
        )
    )
    assert np.isfinite(scores).all() and list(scores) == sorted(scores, reverse=True)
