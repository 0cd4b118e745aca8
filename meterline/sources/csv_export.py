"""Lossless CSV export and import of flat readings.

The files follow RFC 4180. Nulls are written as empty fields and empty strings as ``""``. Whitespace is preserved.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from meterline import schemas

# Fields may contain line breaks, so files are not splittable. This limit keeps each small enough for one task.
ROWS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(readings: DataFrame, export_dir: str) -> None:
    """Write the readings as CSV files with headers, overwriting ``export_dir``."""
    writer = readings.select(*schemas.READING_FIELDS).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(export_dir, mode="overwrite")


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load the readings from a directory written by ``export_csv``."""
    # Spark reads "" as null unless nullValue is set to something else, so use a sentinel that no field contains.
    reader = spark.read.schema(schemas.READINGS_SCHEMA).options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.csv(export_dir)
