"""Incremental revalidation: when the range rules change, recheck only the affected series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterline.operators.checks import FAILURE_MESSAGES, check_by_rules
from meterline.operators.joins import fits_broadcast, look_up, filter_latest_loads
from meterline.schemas import READING_FIELDS, SERIES_KEYS
from meterline.sources.scratch import materialize
from meterline.sources.table import Table

_BAND_COLUMNS = (*SERIES_KEYS, "low", "high")


class RuleCheckedStore:
    """Store of checked readings, all rule versions, and a log of the results that each version changed.

    Each version is one batch in each table. The rules commit first, so the next call can resume an interrupted
    run. Rows for the affected series are appended and supersede their earlier rows at read time.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._rules = Table(spark, f"{base_dir}/rules")
        self._changes = Table(spark, f"{base_dir}/changes")
        self._checked = Table(spark, f"{base_dir}/checked")

    def check(self, readings: DataFrame, rules: DataFrame) -> None:
        """Initialize the store by checking flat readings against the first rule version. Later calls are no-ops."""
        self._rules.append(
            rules.select(*_BAND_COLUMNS).withColumn("load", lit(0)), batch=0
        )
        if not self._checked.exists():
            unchecked = readings.select(
                *READING_FIELDS, lit(None).cast("string").alias("old_output")
            )
            self._store(check_by_rules(unchecked, self._version(0)), 0)

    def apply_rules(self, rules: DataFrame) -> None:
        """Save a new rule version and recheck the affected series. Unchanged rules do not create a version."""
        self._catch_up()
        new_rules = rules.select(*_BAND_COLUMNS)
        version = self._rules.last_batch
        if not _find_changed_series(self._version(version), new_rules).isEmpty():
            self._rules.append(new_rules.withColumn("load", lit(version + 1)))
            self._catch_up()

    def checked(self) -> DataFrame:
        """Return all readings with their check results under the latest rules."""
        return filter_latest_loads(self._checked.read(), SERIES_KEYS).drop("load")

    def changes(self) -> DataFrame:
        """Return the readings whose result changed under the latest rules, with ``old_output`` and ``new_output``."""
        return self._changes.read(after_batch=self._changes.last_batch - 1).drop("load")

    def _version(self, version: int) -> DataFrame:
        return (
            self._rules.read(after_batch=version - 1)
            .filter(col("load") == version)
            .drop("load")
        )

    def _catch_up(self) -> None:
        version = self._rules.last_batch
        if self._checked.last_batch == version:
            return
        new_rules = self._version(version)
        changed_series = materialize(
            _find_changed_series(self._version(version - 1), new_rules)
        )
        affected_rows = look_up(
            self._checked.read(),
            changed_series,
            SERIES_KEYS,
            broadcast=fits_broadcast(changed_series),
            how="left_semi",
        )
        previous_results = filter_latest_loads(affected_rows, SERIES_KEYS).select(
            *READING_FIELDS, col("test_output").alias("old_output")
        )
        self._store(materialize(check_by_rules(previous_results, new_rules)), version)

    def _store(self, checked: DataFrame, version: int) -> None:
        checked = checked.withColumn("load", lit(version))
        changed = checked.filter(col("test_output") != col("old_output"))
        change_columns = [
            "old_output",
            col("test_output").alias("new_output"),
            "all_tests_passed",
        ]
        self._changes.append(
            changed.select(*READING_FIELDS, *change_columns, "load"), version
        )
        result_columns = [*FAILURE_MESSAGES, "all_tests_passed", "test_output"]
        self._checked.append(
            checked.select(*READING_FIELDS, *result_columns, "load"), version
        )


def _find_changed_series(old_rules: DataFrame, new_rules: DataFrame) -> DataFrame:
    return (
        old_rules.subtract(new_rules)
        .union(new_rules.subtract(old_rules))
        .select(*SERIES_KEYS)
        .distinct()
    )
