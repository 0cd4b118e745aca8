"""Retention for the flat store: limit its growth by rolling up old readings into quarter-hour summaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from meterline.functions.columns import is_true, alias_columns
from meterline.functions.numbers import is_finite
from meterline.functions.times import QUARTER_HOUR, floor_to
from meterline.operators.readings import with_time
from meterline.plans.reconcile import ReconciliationError
from meterline.schemas import READING_FIELDS, SERIES_KEYS
from meterline.sources.hourly import HourlyTable

_QUARTER_KEYS = (*SERIES_KEYS, "quarter_start")
_SUMMARY_AGGREGATES = {
    "readings": F.sum,
    "finite_values": F.sum,
    "value_sum": F.sum,
    "value_min": F.min,
    "value_max": F.max,
}


class TieredStore:
    """Store with a detail tier for recent or undated readings and a summary tier for older ones.

    Summaries commit before their readings are deleted, and record the ``cutoff`` and last ``load`` they cover. This
    prevents double counting after an interruption: reports skip summarized readings, and the next run deletes them.
    """

    def __init__(self, spark: SparkSession, store_dir: str, summaries_dir: str):
        self.details = HourlyTable(spark, store_dir, coalesce("t", lit(-1)))
        self.summaries = HourlyTable(
            spark, summaries_dir, "quarter_start", _merge_summaries
        )

    def add(self, readings: DataFrame, load: int | None = None) -> None:
        """Append flat readings under the given load ID, or the next one by default. Idempotent per load ID."""
        load = self.details.last_batch + 1 if load is None else load
        self.details.append(
            with_time(readings.select(*READING_FIELDS)).withColumn("load", lit(load)),
            load,
        )

    def retire(self, cutoff: int) -> None:
        """Roll up and delete readings before ``cutoff`` (epoch seconds). Late data merges into existing summaries."""
        self._drop_summarized()
        run_metadata = {
            "cutoff": lit(cutoff).cast("long"),
            "load": lit(self.details.last_batch),
        }
        self.summaries.accumulate(
            _to_summaries(self.details.between(0, cutoff)).withColumns(run_metadata)
        )
        self._drop_summarized()

    def report(self) -> DataFrame:
        """Return aggregates per series, quarter hour and ``tier`` (summary or detail)."""
        details = _merge_summaries(
            _to_summaries(
                self.details.read().filter(~_is_summarized(*self._last_run()[:2]))
            )
        )
        report = details.select(
            *_QUARTER_KEYS, lit("detail").alias("tier"), *_SUMMARY_AGGREGATES
        )
        if not self.summaries.exists():
            return report
        return report.union(
            self.summaries.read().select(
                *_QUARTER_KEYS, lit("summary"), *_SUMMARY_AGGREGATES
            )
        )

    def _last_run(self) -> tuple[int, int, int]:
        """Return the cutoff, last load ID and reading count of the latest summary batch."""
        if not self.summaries.exists():
            return 0, 0, 0
        batch_stats = self.summaries.newest_batch().agg(
            F.max("cutoff"), F.max("load"), F.sum("readings")
        )
        return tuple(value or 0 for value in batch_stats.first())

    def _drop_summarized(self) -> None:
        cutoff, load, summarized_count = self._last_run()
        delete_count = (
            summarized_count
            and self.details.between(0, cutoff)
            .filter(_is_summarized(cutoff, load))
            .count()
        )
        if delete_count not in (0, summarized_count):
            raise ReconciliationError(
                f"The summaries account for {summarized_count} readings, but {delete_count} are to go"
            )
        if delete_count:
            self.details.delete(0, cutoff, _is_summarized(cutoff, load))


def _is_summarized(cutoff: int, load: int) -> Column:
    return is_true(col("t") < cutoff) & (col("load") <= load)


def _to_summaries(readings: DataFrame) -> DataFrame:
    finite_value = when(is_finite("value"), col("value"))
    row_metrics = [
        lit(1).cast("long"),
        finite_value.isNotNull().cast("long"),
        finite_value.cast("double"),
        finite_value,
        finite_value,
    ]
    quarter_start = floor_to("t", QUARTER_HOUR).alias("quarter_start")
    return readings.select(
        *SERIES_KEYS,
        quarter_start,
        *alias_columns(dict(zip(_SUMMARY_AGGREGATES, row_metrics))),
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    aggregates = [
        _SUMMARY_AGGREGATES.get(name, F.max)(name).alias(name)
        for name in summaries.columns
        if name not in _QUARTER_KEYS
    ]
    return summaries.groupBy(*_QUARTER_KEYS).agg(*aggregates)
