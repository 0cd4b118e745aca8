"""The four pipeline stages, which turn topic records into the raw, flat, cleaned and checked tables."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from meterline.functions.times import CADENCE_SECONDS
from meterline.operators.checks import CHECKED_FIELDS, check_by_limits, check_by_rules
from meterline.operators.cleaning import clean
from meterline.operators.records import flatten
from meterline.sources.run_log import READ_FAILED, WRITE_FAILED, WRITE_SUCCEEDED, RunLog
from meterline.sources.splits import repartition_small_scan
from meterline.sources.table import read_stored
from meterline.sources.topic import BROKER_COLUMNS
from meterline.streaming.ingest import start_ingest


@dataclass(frozen=True)
class Datastore:
    """Paths of the four stage tables, the streaming checkpoint and the run log."""

    raw: str
    flat: str
    cleaned: str
    checked: str
    checkpoint: str
    log: str

    @classmethod
    def under(cls, base_dir: str) -> "Datastore":
        """Return the default layout, with a subdirectory of ``base_dir`` named after each field."""
        return cls(*[f"{base_dir}/{field.name}" for field in fields(cls)])


def run_processing(
    spark: SparkSession,
    raw_dir: str,
    flat_dir: str,
    log_dir: str,
    *,
    quoted_numbers: bool = False,
) -> None:
    """Stage 2: overwrite the flat table with the parsed payloads of all raw records.

    Accepts binary or string payloads, and either the stored or the broker column names. The outcome is written to
    the run log before any failure is re-raised. Quoted numbers parse as null unless ``quoted_numbers`` is set.
    """
    log = RunLog(spark, log_dir)
    with log.failures_as(READ_FAILED):
        raw = repartition_small_scan(read_stored(spark, raw_dir)).withColumnsRenamed(
            BROKER_COLUMNS
        )
        flat = flatten(raw, quoted_numbers=quoted_numbers)
    with log.failures_as(WRITE_FAILED):
        flat.write.parquet(flat_dir, mode="overwrite")
    log.append("INFO", WRITE_SUCCEEDED)


def run_cleaning(
    spark: SparkSession, flat_dir: str, cleaned_dir: str, cadence: int = CADENCE_SECONDS
) -> None:
    """Stage 3: fill gaps and impute nulls in the flat readings, then overwrite the cleaned table."""
    clean(read_stored(spark, flat_dir), cadence).write.parquet(
        cleaned_dir, mode="overwrite"
    )


def run_checking(
    spark: SparkSession,
    readings_dir: str,
    checked_dir: str,
    rules: DataFrame | None = None,
) -> None:
    """Stage 4: validate readings against ``rules`` (default: the built-in limits) and overwrite the checked table."""
    readings = repartition_small_scan(read_stored(spark, readings_dir))
    checked = (
        check_by_limits(readings)
        if rules is None
        else check_by_rules(readings, rules).select(*CHECKED_FIELDS)
    )
    checked.write.parquet(checked_dir, mode="overwrite")


def run_all_stages(
    records: DataFrame, base_dir: str, rules: DataFrame | None = None
) -> Datastore:
    """Ingest all available records from a stream and rebuild the three downstream tables.

    A failing stage raises and skips the downstream stages; rerun to complete them.
    """
    spark = records.sparkSession
    store = Datastore.under(base_dir)
    start_ingest(records, store.raw, store.checkpoint, store.log).awaitTermination()
    run_processing(spark, store.raw, store.flat, store.log)
    run_cleaning(spark, store.flat, store.cleaned)
    run_checking(spark, store.cleaned, store.checked, rules)
    return store
