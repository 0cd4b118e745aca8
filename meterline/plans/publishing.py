"""Data quality gate: publish the passing hours of each series and record why the others are held back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from meterline.functions.columns import coalesce_zero
from meterline.functions.times import HOUR, floor_to, parse_valid_epoch
from meterline.operators.checks import CHECKED_FIELDS, check_by_rules
from meterline.operators.cleaning import clean_with_origin
from meterline.operators.joins import fits_broadcast, look_up
from meterline.schemas import SERIES_KEYS
from meterline.sources.hourly import HOUR_START, arranged_by_hour
from meterline.sources.scratch import materialize
from meterline.sources.table import Table

MIN_PASSED_PERCENT = 95
MIN_MEASURED_PERCENT = 20

_SERIES_HOUR_KEYS = (*SERIES_KEYS, HOUR_START)


class PublicationStore:
    """The ``published`` and ``held`` tables in one directory, with the status per series and hour in ``hours``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.published = Table(spark, f"{base_dir}/published", partition_by=HOUR_START)
        self.held = Table(spark, f"{base_dir}/held")
        self.hours = Table(spark, f"{base_dir}/hours")

    def publish(self, readings: DataFrame, rules: DataFrame) -> None:
        """Clean and validate the readings, then overwrite all three tables. ``published`` commits last, atomically.

        A row is published if both it and its hour pass. All other rows are held, with the ``status`` of their hour.
        """
        checked = check_by_rules(clean_with_origin(readings), rules).select(
            *CHECKED_FIELDS, "origin"
        )
        checked = materialize(
            checked.withColumn(
                HOUR_START, floor_to(parse_valid_epoch("t_measurement"), HOUR)
            )
        )
        hours = materialize(classify_hours(checked))
        # Wrapping the key columns in a struct makes the join null-safe.
        join_key = struct(*_SERIES_HOUR_KEYS).alias("key")
        hour_statuses = hours.select(join_key, "status")
        classified = look_up(
            checked.select("*", join_key),
            hour_statuses,
            ["key"],
            broadcast=fits_broadcast(hours),
        )
        is_publishable = (col("status") == "published") & col("all_tests_passed")
        self.hours.replace(hours)
        self.held.replace(
            classified.filter(~is_publishable).select(
                *CHECKED_FIELDS, HOUR_START, "status"
            )
        )
        self.published.replace(
            arranged_by_hour(
                classified.filter(is_publishable).select(*CHECKED_FIELDS, HOUR_START)
            )
        )

    def report(self) -> DataFrame:
        """Return the status per series and hour, with the actual row counts in ``published`` and ``held``."""
        metrics = self.hours.read()
        aggregates = [
            F.max(name).alias(name)
            for name in metrics.columns
            if name not in _SERIES_HOUR_KEYS
        ]
        for name, table in (
            ("published_rows", self.published),
            ("held_rows", self.held),
        ):
            row_counts = (
                table.read().groupBy(*_SERIES_HOUR_KEYS).agg(count("*").alias(name))
            )
            metrics = metrics.unionByName(row_counts, allowMissingColumns=True)
            aggregates.append(coalesce_zero(F.max(name)).alias(name))
        return metrics.groupBy(*_SERIES_HOUR_KEYS).agg(*aggregates)


def classify_hours(checked: DataFrame) -> DataFrame:
    """Count rows per series and hour, and assign the first matching ``status``."""
    row_counts = checked.groupBy(*_SERIES_HOUR_KEYS).agg(
        count("*").alias("cleaned_rows"),
        count_if("all_tests_passed").alias("passed_rows"),
        count_if(col("origin") == "measured").alias("measured_rows"),
    )
    status = (
        when(col(HOUR_START).isNull(), "no_time")
        .when(
            100 * col("passed_rows") < MIN_PASSED_PERCENT * col("cleaned_rows"),
            "failing",
        )
        .when(
            100 * col("measured_rows") < MIN_MEASURED_PERCENT * col("cleaned_rows"),
            "too_sparse",
        )
        .otherwise("published")
    )
    return row_counts.withColumn("status", status)
