"""Energy settlement: validate and merge readings from all sources, fill gaps and compute totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, when

from meterline.functions.columns import is_true, coalesce_zero
from meterline.functions.numbers import is_finite
from meterline.functions.times import (
    CADENCE_SECONDS,
    QUARTER_HOUR,
    floor_to,
    is_valid_epoch,
    parse_epoch,
)
from meterline.operators.checks import with_in_range
from meterline.operators.filling import fill_slots
from meterline.operators.readings import with_steps
from meterline.operators.records import parse_leniently
from meterline.plans.reconcile import ReconciliationError
from meterline.schemas import SERIES_KEYS
from meterline.sources.scratch import materialize
from meterline.sources.table import Table
from meterline.sources.uploads import parse_uploaded_readings

# Reading sources in priority order, most trusted first.
SOURCES = ("topic", "store", "file")


def settle_energy(
    records: DataFrame,
    readings: DataFrame,
    uploads: DataFrame,
    rules: DataFrame,
    base_dir: str,
) -> DataFrame:
    """Overwrite the ``quarantine``, ``slots`` and ``quarters`` tables in ``base_dir`` and return ``quarters``.

    Each slot averages the valid readings from its highest-priority source. Gaps use the series' fill strategy.
    ``quarters`` is only overwritten if the stored slots and quarantine account for every input reading.
    """
    quarantine, slots, quarters = (
        Table(readings.sparkSession, f"{base_dir}/{name}")
        for name in ("quarantine", "slots", "quarters")
    )
    validated = materialize(
        _with_invalid_reason(
            _union_sources(
                parse_leniently(records), readings, parse_uploaded_readings(uploads)
            ),
            rules,
        )
    )
    quarantine.replace(validated.dropna(subset="reason"))
    slots.replace(_settle_slots(validated.filter(col("reason").isNull()), rules))

    valid_count = slots.read().agg(coalesce_zero(F.sum("valid_readings"))).first()[0]
    if (stored_count := valid_count + quarantine.read().count()) != (
        input_count := validated.count()
    ):
        raise ReconciliationError(
            f"{input_count} readings were read, but {stored_count} are valid or quarantined"
        )
    quarters.replace(_compute_quarter_totals(slots.read()))
    return quarters.read()


def _union_sources(*tables: DataFrame) -> DataFrame:
    topic, store, files = (
        table.select(
            lit(source).alias("source"),
            *SERIES_KEYS,
            parse_epoch("t_measurement").alias("t"),
            "value",
        )
        for source, table in zip(SOURCES, tables)
    )
    return topic.union(store).union(files)


def _with_invalid_reason(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a ``reason`` column naming the first failed check, or null if the reading is valid."""
    reason = (
        when(~is_true(is_valid_epoch("t")), "bad_time")
        .when(~is_true(is_finite("value")), "bad_value")
        .when(col("in_range").isNull(), "no_rule")
        .when(~col("in_range"), "out_of_range")
    )
    return with_in_range(readings, rules).withColumn("reason", reason).drop("in_range")


def _settle_slots(valid_readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return every slot in each series' time range with its value, ``origin`` and ``valid_readings`` count."""
    source_means = {
        source: avg(when(col("source") == source, col("value"))) for source in SOURCES
    }
    occupied_slots = valid_readings.groupBy(
        *SERIES_KEYS, floor_to("t", CADENCE_SECONDS).alias("slot")
    ).agg(
        coalesce(*source_means.values()).alias("value"),
        coalesce(
            *[when(mean.isNotNull(), source) for source, mean in source_means.items()]
        ).alias("source"),
        count("*").alias("readings"),
    )
    is_filled = col("is_filled")
    return fill_slots(with_steps(occupied_slots), rules, "source", "readings").select(
        *SERIES_KEYS,
        "slot",
        "value",
        when(is_filled, "estimated").otherwise(col("source")).alias("origin"),
        when(is_filled, 0).otherwise(col("readings")).alias("valid_readings"),
    )


def _compute_quarter_totals(slots: DataFrame) -> DataFrame:
    origin = col("origin")
    return slots.groupBy(
        *SERIES_KEYS, floor_to("slot", QUARTER_HOUR).alias("quarter_start")
    ).agg(
        *[
            count_if(origin == name).alias(f"{name}_slots")
            for name in (*SOURCES, "estimated")
        ],
        coalesce_zero(F.sum(when(origin == "estimated", col("value")))).alias(
            "estimated_energy"
        ),
        F.sum("value").alias("total_energy"),
    )
