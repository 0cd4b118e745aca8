"""Tests that skew-handling operators return correct results and distribute work across tasks."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    first,
    last,
    lit,
    spark_partition_id,
)

from meterline.operators import folds
from meterline.operators.checks import with_in_range
from meterline.operators.components import connected_components
from meterline.operators.joins import fits_broadcast
from meterline.operators.medians import compute_exact_medians
from meterline.operators.rows import repeat
from meterline.operators.windows import SplitWindow
from meterline.session import (
    BROADCAST_BYTES_KEY,
    MAX_PIECE_ROWS_KEY,
    MIN_PIECE_ROWS_KEY,
)
from tests.builders import create_df
from tests.compare import assert_same_rows, collect_sorted_rows

START = Window.unboundedPreceding
END = Window.unboundedFollowing


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with skewed keys, where ``sparse`` is null across many consecutive window partitions."""
    rng = random.Random(0)
    keys = rng.choices(["hot", None, "", "small"], weights=[60, 30, 9, 1], k=600)
    rows = [
        (key, n // 3, n, n if rng.random() < 0.04 else None, rng.randrange(40))
        for n, key in enumerate(keys)
    ]
    return create_df(
        spark,
        rng.sample(rows, len(rows)),
        "key string, t bigint, n bigint, sparse bigint, value bigint",
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["by_key", "global"])
def test_folds_match_native_window_functions(rows, either_size, keys):
    window = Window.partitionBy(*keys).orderBy("t", "n")
    preceding, following, unbounded = (
        window.rowsBetween(*bounds) for bounds in ((START, -1), (1, END), (START, END))
    )
    pairs = {
        "previous": (
            folds.previous("sparse"),
            last("sparse", ignorenulls=True).over(preceding),
        ),
        "following": (
            folds.following("sparse"),
            first("sparse", ignorenulls=True).over(following),
        ),
    }
    for aggregate in (F.sum, F.min, F.max):
        for fold, frame in (
            (folds.before, preceding),
            (folds.after, following),
            (folds.overall, unbounded),
        ):
            pairs[f"{aggregate.__name__}_{fold.__name__}"] = (
                fold(aggregate, "sparse"),
                aggregate("sparse").over(frame),
            )
    actual = SplitWindow.plan(rows, keys, ["t", "n"]).add(
        rows, **{name: pair[0] for name, pair in pairs.items()}
    )
    assert_same_rows(
        actual, rows.withColumns({name: pair[1] for name, pair in pairs.items()})
    )


def test_tied_rows_stay_in_same_window_partition(rows, as_if_large):
    actual = SplitWindow.plan(rows, ["key"], ["t"]).add(
        rows, total=folds.strictly_before(F.sum, "value")
    )
    expected_total = F.sum("value").over(
        Window.partitionBy("key").orderBy("t").rangeBetween(START, -1)
    )
    assert_same_rows(actual, rows.withColumn("total", expected_total))


@pytest.mark.parametrize("reach", [1, 9])
def test_neighbours_are_found_across_multiple_split_boundaries(
    rows, as_if_large, reach
):
    split_window = SplitWindow.plan(rows, ["key"], ["n"])
    assert split_window.most_cuts > 20
    unsplit_window = SplitWindow(["key"], ["n"])
    assert collect_sorted_rows(
        split_window.with_neighbours(rows, "n", reach)
    ) == collect_sorted_rows(unsplit_window.with_neighbours(rows, "n", reach))


def test_medians_are_exact(rows, either_size):
    values_by_key = defaultdict(list)
    for row in rows.collect():
        values_by_key[row.key].append(row.value)
    medians = compute_exact_medians(
        rows, SplitWindow.plan(rows, ["key"], ["value"]), {"total": col("value")}
    )
    assert {key: tuple(stats) for key, *stats in medians.collect()} == {
        key: (
            len(values),
            min(values),
            statistics.median(values),
            max(values),
            sum(values),
        )
        for key, values in values_by_key.items()
    }


@pytest.mark.parametrize(
    "hot_time", ["id", "1e-9 * id", "7"], ids=["long", "dense", "copies"]
)
def test_window_partition_size_is_bounded_with_hot_key(spark, configure, hot_time):
    configure({MIN_PIECE_ROWS_KEY: 1_000, MAX_PIECE_ROWS_KEY: 1_000})
    df = spark.range(90_000).selectExpr(
        "if(id < 30000, -1, id % 500) key", f"if(id < 30000, {hot_time}, id) t"
    )
    window = SplitWindow.plan(df, ["key"], ["t"])
    sizes = (
        window.with_piece(window.count_copies(df)).groupBy(*window.piece_keys).count()
    )
    assert sizes.agg(F.max("count")).first()[0] < 2_000
    assert window.restore_copies(window.count_copies(df)).count() == 90_000


def test_range_check_distributes_hot_series_when_rules_cannot_be_broadcast(
    spark, configure
):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    configure(
        settings
        | {
            BROADCAST_BYTES_KEY: 0,
            MIN_PIECE_ROWS_KEY: 100,
            "spark.sql.shuffle.partitions": 50,
        }
    )
    key_exprs = [
        "if(id < 30000, 'hot', string(id % 3000)) device_id",
        "'s' signal_name",
    ]
    readings = spark.range(90_000).selectExpr("id", *key_exprs)
    rules = readings.drop("id").distinct().selectExpr("*", "0d low", "1d high")
    checked = with_in_range(readings.withColumn("value", lit(1.0)), rules).withColumn(
        "task", spark_partition_id()
    )
    sizes = [
        passed
        for _, passed in checked.groupBy("task").agg(count_if("in_range")).collect()
    ]
    assert sum(sizes) == 90_000 and max(sizes) < 2 * 90_000 / 50


def test_repeat_distributes_large_count_across_tasks(spark):
    counts = create_df(
        spark,
        [("huge", 1_000_000), ("one", 1), ("none", 0)],
        "name string, times bigint",
    )
    repeated = repeat(counts, "times", "index").withColumn("task", spark_partition_id())
    stats = repeated.groupBy("name").agg(
        count("*").alias("rows"),
        F.sum("index").alias("total"),
        (count_distinct("task") > 4).alias("shared"),
    )
    assert collect_sorted_rows(stats) == [
        ("huge", 1_000_000, sum(range(1_000_000)), True),
        ("one", 1, 0, False),
    ]


def test_repeat_partitioning_is_unaffected_by_float_rounding(spark):
    def collect_partition_ids(total: float):
        repeated = repeat(
            spark.range(50).withColumn("total", lit(total)), lit(1), "index"
        )
        return collect_sorted_rows(
            repeated.select("id", spark_partition_id().alias("task"))
        )

    assert collect_partition_ids((0.1 + 0.2) + 0.3) == collect_partition_ids(
        0.1 + (0.2 + 0.3)
    )


def test_broadcast_threshold_uses_bytes_not_row_count(spark, configure):
    configure({BROADCAST_BYTES_KEY: 1_000})
    assert fits_broadcast(create_df(spark, [("short",)] * 10, "name string"))
    assert not fits_broadcast(create_df(spark, [("long" * 1_000,)], "name string"))


def test_connected_components_handles_long_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(300, leaf) for leaf in range(100, 300)],
        (500, 500),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in range(101, 301)
    ]
    assert (
        collect_sorted_rows(
            connected_components(create_df(spark, edges, "one int, other int"))
        )
        == expected
    )
