"""Readers and parsers for meter memory read-outs uploaded as JSON or CSV files.

The parsers take one row per file, with its content in ``file_text``, from a directory or the uploads table. All
other columns are passed through. Uploads are many small files, so parsing is parallelized by file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    from_csv,
    get,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    replace,
    split,
    substring_index,
    url_decode,
    when,
)

from meterline.functions import json_values as J
from meterline.functions.columns import is_true
from meterline.functions.numbers import parse_number
from meterline.operators.rows import with_expensive_column
from meterline.schemas import PAYLOAD_TYPES, READING_FIELDS

FILE_FORMATS = ("json", "csv")

# Spark's default open cost of 4 MB per file would create a task and an output file for every few uploads.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "32k"}

_CSV_SCHEMA = ", ".join(f"{name} string" for name in (*READING_FIELDS, "_malformed"))
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "columnNameOfCorruptRecord": "_malformed",
}


def list_files(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """List a directory's ``<file_id>.<file_format>`` files once, for reuse by ``read_files`` and ``find_empty_files``."""
    return spark.read.load(path, format="binaryFile", pathGlobFilter=f"*.{file_format}")


def read_files(files: DataFrame) -> DataFrame:
    """Return one row per non-empty file, with ``file_id``, ``file_name`` and ``file_text``."""
    return _with_file_id(
        files.select(
            "_metadata.file_name", col("content").cast("string").alias("file_text")
        )
    )


def find_empty_files(files: DataFrame) -> DataFrame:
    """Return the ``file_id`` and ``file_name`` of zero-byte files, which DataFrame scans always skip.

    They do appear in the scan's file listing. It is parallelized inside the JVM, as Python would fetch it path by path.
    """
    spark = files.sparkSession
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )
    paths_rdd = spark._jsc.parallelize(
        spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(input_files)
    ).rdd()
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    listed_paths = DataFrame(
        spark._jsparkSession.createDataset(paths_rdd, string_encoder).toDF(), spark
    )
    listed_names = listed_paths.select(
        substring_index("value", "/", -1).alias("file_name")
    )
    decoded_name = url_decode(replace("file_name", lit("+"), lit("%2B"))).alias(
        "file_name"
    )
    scanned_names = files.select("_metadata.file_name").select(decoded_name)
    return _with_file_id(
        listed_names.select(decoded_name).join(scanned_names, "file_name", "left_anti")
    )


def _with_file_id(files: DataFrame) -> DataFrame:
    return files.select(
        substring_index("file_name", ".", 1).try_cast("bigint").alias("file_id"), "*"
    )


def parse_json_files(files: DataFrame) -> DataFrame:
    """Parse each file's JSON array of objects into one row per element, with a 1-based ``element_no``.

    Numbers may be quoted. A file that is not an array of objects produces a single row with ``rejected`` set to true.
    """
    schema = f"array<{J.tagged_schema(READING_FIELDS)}>"
    parsed = with_expensive_column(
        files, "_elements", J.parse_tagged(col("file_text"), schema)
    )
    elements = col("_elements")
    is_valid = forall(elements, lambda element: element.isNotNull())

    fields = []
    for name, dtype in PAYLOAD_TYPES.items():
        tagged = col("_element")[J.STRING_TAG + name]
        number = coalesce(
            J.as_number(tagged, dtype), J.as_quoted_decimal(tagged, dtype)
        )
        fields.append((J.as_text(tagged) if dtype == "string" else number).alias(name))
    passthrough_cols = files.drop("file_text").columns
    valid_elements = when(~col("rejected"), elements)
    return (
        with_expensive_column(parsed, "rejected", ~is_true(is_valid))
        .select(
            *passthrough_cols,
            "rejected",
            posexplode_outer(valid_elements).alias("_index", "_element"),
        )
        .filter(col("rejected") | col("_index").isNotNull())
        .select(
            *passthrough_cols,
            (col("_index") + 1).alias("element_no"),
            *fields,
            "rejected",
        )
    )


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Parse each CSV file into one row per data ``line``, marked ``rejected`` unless it has exactly five fields.

    The header, repeated headers and empty lines are skipped. Empty fields and unparseable numbers become null.
    """
    passthrough_cols = files.drop("file_text").columns
    lines = (
        with_expensive_column(files, "_lines", split("file_text", r"\r?\n"))
        .select(*passthrough_cols, get("_lines", 0).alias("_header"), "_lines")
        .select(
            *passthrough_cols, "_header", posexplode("_lines").alias("_index", "line")
        )
        .filter((col("line") != "") & (col("line") != col("_header")))
    )
    cells = col("_cells")
    fields = [
        (
            nullif(cells[name], lit(""))
            if dtype == "string"
            else parse_number(cells[name], dtype)
        ).alias(name)
        for name, dtype in PAYLOAD_TYPES.items()
    ]
    return with_expensive_column(
        lines, "_cells", from_csv("line", _CSV_SCHEMA, _CSV_OPTIONS)
    ).select(
        *passthrough_cols,
        (col("_index") + 1).alias("line_no"),
        "line",
        *fields,
        cells["_malformed"].isNotNull().alias("rejected"),
    )


def parse_uploaded_rows(uploads: DataFrame) -> DataFrame:
    """Parse JSON and CSV uploads into readings, plus a ``rejected`` row for each malformed JSON file or CSV line."""
    columns = ["file_id", "received_at", *READING_FIELDS, "rejected"]
    json_rows, csv_rows = (
        parser(uploads.filter(col("file_format") == file_format)).select(columns)
        for file_format, parser in zip(
            FILE_FORMATS, (parse_json_files, parse_csv_files)
        )
    )
    return json_rows.unionByName(csv_rows)


def parse_uploaded_readings(uploads: DataFrame) -> DataFrame:
    """Return the successfully parsed readings of an uploads table, with ``file_id`` and ``received_at``."""
    return parse_uploaded_rows(uploads).filter(~col("rejected")).drop("rejected")
