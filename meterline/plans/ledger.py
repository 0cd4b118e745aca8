"""Append-only ledger of quarter-hour energy. Billed totals are never overwritten; corrections are appended.

A new or revised reading changes the total of its own quarter hour and the estimates in the adjacent gaps, which
end at the nearest quarter hours with readings. These can be looked up in the ledger itself, so an incremental
load reads only the readings near the incoming ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lead, lit, max_by, when

from meterline.functions.columns import is_true, coalesce_zero
from meterline.functions.numbers import integer_divide
from meterline.functions.times import MINUTE, QUARTER_HOUR, floor_to
from meterline.operators.energy import quarter_hour_energy
from meterline.operators.joins import fits_broadcast, join_null_safe
from meterline.operators.readings import slot_window
from meterline.operators.rows import repeat
from meterline.plans.maintenance import ReadingStore
from meterline.schemas import SERIES_KEYS
from meterline.sources.scratch import materialize
from meterline.sources.table import Table

QUARTER_KEYS = (*SERIES_KEYS, "quarter_start")

# Tolerances for floating-point differences caused only by summation order.
_ABSOLUTE_NOISE, _RELATIVE_NOISE = 1e-9, 1e-13


class EnergyLedger:
    """A ``ReadingStore`` and the ledger of its totals under one directory. Each load writes one batch to both.

    An entry records its ``load``, the ``amount`` added, the resulting ``total_energy``, and whether the quarter hour
    has any ``measured`` data. The store commits first; after an interruption, the next call backfills the ledger.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._store = ReadingStore(spark, f"{base_dir}/readings")
        self.entries = Table(spark, f"{base_dir}/ledger")

    def open(self, readings: DataFrame) -> None:
        """Record the totals of the initial readings as load 0. Subsequent calls are no-ops."""
        self._store.load(readings)
        self._catch_up()

    def apply(self, records: DataFrame) -> None:
        """Merge a batch of records and append an entry for each new or changed total."""
        self._catch_up()
        self._store.merge(records)
        self._catch_up()

    def balances(self) -> DataFrame:
        """Return ``first_energy``, the subsequent ``adjustment`` and ``final_energy`` per series and quarter hour."""
        amount = col("amount")
        is_initial_load = col("load") == 0
        return (
            self.entries.read()
            .groupBy(*QUARTER_KEYS)
            .agg(
                F.sum(when(is_initial_load, amount)).alias("first_energy"),
                coalesce_zero(F.sum(when(~is_initial_load, amount))).alias(
                    "adjustment"
                ),
                F.sum(amount).alias("final_energy"),
            )
        )

    def _catch_up(self) -> None:
        readings = self._store.table
        batch_id = readings.last_batch
        if self.entries.last_batch < batch_id:
            entries = (
                self._adjustments()
                if batch_id
                else _totals(readings.read()).selectExpr("*", "total_energy amount")
            )
            self.entries.append(entries.withColumn("load", lit(batch_id)), batch_id)

    def _adjustments(self) -> DataFrame:
        readings = self._store.table
        quarter_start = floor_to("t_measurement", QUARTER_HOUR).alias("quarter_start")
        updated_quarters = (
            readings.newest_batch().select(*SERIES_KEYS, quarter_start).distinct()
        )
        previous_totals = materialize(
            join_null_safe(
                self.entries.read(),
                updated_quarters.select(*SERIES_KEYS).distinct(),
                SERIES_KEYS,
                "left_semi",
            )
            .groupBy(*QUARTER_KEYS)
            .agg(
                max_by("total_energy", "load").alias("earlier"),
                bool_or("measured").alias("was_measured"),
            )
        )
        quarters = materialize(
            _find_affected_quarters(
                updated_quarters,
                previous_totals.filter("was_measured").select(*QUARTER_KEYS),
            )
        )
        required_keys = quarters.select(*QUARTER_KEYS)
        required_keys = required_keys.hint(
            "broadcast" if fits_broadcast(required_keys) else "shuffle_hash"
        )

        def filter_to_required_quarters(df: DataFrame) -> DataFrame:
            return join_null_safe(
                df.select("*", quarter_start), required_keys, QUARTER_KEYS, "left_semi"
            ).drop("quarter_start")

        # In a large fleet every minute has some late-arriving reading, so pruning by minute alone skips very little.
        radius_minutes = QUARTER_HOUR // MINUTE // 2
        totals = _totals(
            readings.near(
                quarters,
                col("quarter_start") + radius_minutes * MINUTE,
                radius_minutes,
                filter_to_required_quarters,
            )
        )
        stale = repeat(quarters, "stale_quarters", "step")
        stale = stale.withColumn(
            "quarter_start", col("quarter_start") + col("step") * QUARTER_HOUR
        )
        joined = join_null_safe(
            join_null_safe(totals, stale, QUARTER_KEYS, "left_semi"),
            previous_totals,
            QUARTER_KEYS,
            "left",
        )

        delta = col("total_energy") - coalesce_zero("earlier")
        is_within_tolerance = F.abs(delta) <= _ABSOLUTE_NOISE + _RELATIVE_NOISE * F.abs(
            "earlier"
        )
        changed = joined.filter(
            ~is_true(is_within_tolerance & (col("measured") == col("was_measured")))
        )
        return changed.select(*totals.columns, delta.alias("amount"))


def _totals(readings: DataFrame) -> DataFrame:
    is_measured = (col("measured_slots") > 0).alias("measured")
    return quarter_hour_energy(readings).select(
        *QUARTER_KEYS, "total_energy", is_measured
    )


def _find_affected_quarters(
    updated_quarters: DataFrame, measured_quarters: DataFrame
) -> DataFrame:
    """Return the quarter hours to read, each with the number of potentially stale totals starting from it.

    Totals may be stale for the updated quarter hours, their measured neighbours and the gaps between them.
    Recomputing them also requires the readings of the next measured neighbour on each side.
    """
    flagged = updated_quarters.withColumn("touched", lit(True)).union(
        measured_quarters.withColumn("touched", lit(False))
    )
    series_window = slot_window("quarter_start")
    quarters_to_next = integer_divide(
        lead("quarter_start").over(series_window) - col("quarter_start"), QUARTER_HOUR
    )
    is_at_or_before_update, is_at_or_after_update, is_near_update = (
        bool_or("touched").over(series_window.rowsBetween(*frame))
        for frame in ((0, 1), (-1, 0), (-2, 2))
    )
    stale_count = (
        when(is_at_or_before_update, coalesce(quarters_to_next, lit(1)))
        .when(is_at_or_after_update, 1)
        .otherwise(0)
    )
    quarters = flagged.groupBy(*QUARTER_KEYS).agg(bool_or("touched").alias("touched"))
    return quarters.withColumns(
        {"stale_quarters": stale_count, "needed": is_near_update}
    ).filter("needed")
