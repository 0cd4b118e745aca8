"""Parsing of topic records into readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    when,
)

from meterline.functions import json_values as J
from meterline.functions.columns import is_true, coalesce_zero, bind_once
from meterline.functions.numbers import is_finite
from meterline.functions.times import format_epoch, is_valid_epoch
from meterline.schemas import (
    PAYLOAD_TYPES,
    READING_FIELDS,
    RECORD_ID,
    SERIES_KEYS,
    TIME_FIELDS,
)

NUMBER_FIELDS = (*TIME_FIELDS, "value")

_PAYLOAD_SCHEMA = ", ".join(
    f"{name} {dtype}"
    for name, dtype in (PAYLOAD_TYPES | {J.CORRUPT_RECORD_FIELD: "string"}).items()
)


def utf8_text(col_name: str) -> Column:
    """Convert a binary or string column to UTF-8 text, substituting the replacement character for invalid bytes."""
    return make_valid_utf8(col(col_name).cast("string"))


def decode(records: DataFrame) -> DataFrame:
    """Decode each record's key and payload from bytes to strings."""
    return records.withColumns(
        {name: utf8_text(name) for name in ("msg_key", "msg_value")}
    )


def parse(records: DataFrame, *, quoted_numbers: bool = False) -> DataFrame:
    """Add the five typed payload fields to each record of a batch or streaming DataFrame.

    All five are null if the payload is not a single valid JSON object; a missing or wrongly typed field is null
    without affecting the others. With ``quoted_numbers``, decimal strings are parsed as numbers, and ``recovered``
    flags the records where this changed the result.

    Nearly all payloads need only one typed parse. Those flagged as corrupt fall back to a second, exact parse,
    because the partial result may contain fields from truncated JSON or the earlier value of a duplicate key.
    """
    json_text = utf8_text("msg_value")
    fallback = _parse_with_json_types(json_text, quoted_numbers)

    def fall_back_if_corrupt(typed_payload: Column) -> Column:
        fields = _payload_struct(
            {name: typed_payload[name] for name in READING_FIELDS}, recovered=lit(False)
        )
        return when(typed_payload[J.CORRUPT_RECORD_FIELD].isNull(), fields).otherwise(
            fallback
        )

    payload = bind_once(
        from_json(json_text, _PAYLOAD_SCHEMA, J.STRICT_JSON_OPTIONS),
        fall_back_if_corrupt,
    )
    parsed = records.select("*", inline(array(payload)))
    return parsed if quoted_numbers else parsed.drop("recovered")


def _parse_with_json_types(json_text: Column, quoted_numbers: bool) -> Column:
    """Parse each field with its JSON type, so that a type mismatch in one field does not affect the others."""

    def convert_fields(tagged: Column) -> Column:
        fields = {name: J.as_text(tagged[J.STRING_TAG + name]) for name in SERIES_KEYS}
        quoted_values = {}
        for name in NUMBER_FIELDS:
            value = tagged[J.STRING_TAG + name]
            dtype = PAYLOAD_TYPES[name]
            quoted_values[name] = (
                J.as_quoted_decimal(value, dtype) if quoted_numbers else lit(None)
            )
            fields[name] = coalesce(
                J.as_number(value, dtype),
                J.as_quoted_non_finite(value, dtype),
                quoted_values[name],
            )
        return _payload_struct(
            fields, recovered=coalesce(*quoted_values.values()).isNotNull()
        )

    return bind_once(
        J.parse_tagged(json_text, J.tagged_schema(READING_FIELDS)), convert_fields
    )


def _payload_struct(fields: dict[str, Column], recovered: Column) -> Column:
    return struct(
        *[fields[name].alias(name) for name in READING_FIELDS],
        recovered.alias("recovered"),
    )


def parse_distinct(records: DataFrame, *fields: str) -> DataFrame:
    """Parse records and deduplicate redeliveries, returning the record ID, ``msg_timestamp`` and payload fields.

    Parsing runs first, so the shuffle moves the selected ``fields`` (all five by default) and not the raw payloads.
    """
    return (
        parse(records)
        .select(*RECORD_ID, "msg_timestamp", *(fields or READING_FIELDS))
        .distinct()
    )


def parse_leniently(records: DataFrame) -> DataFrame:
    """Parse and deduplicate records, accepting quoted numbers. ``recovered`` flags where strict parsing loses one."""
    return (
        parse(records, quoted_numbers=True)
        .select(*RECORD_ID, *READING_FIELDS, "recovered")
        .distinct()
    )


def with_text_times(readings: DataFrame) -> DataFrame:
    """Convert both time columns to their string storage format."""
    return readings.withColumns({name: format_epoch(name) for name in TIME_FIELDS})


def flatten(
    records: DataFrame, *passthrough_cols: str, quoted_numbers: bool = False
) -> DataFrame:
    """Flatten each record into one reading in storage format, preceded by ``passthrough_cols``."""
    return with_text_times(parse(records, quoted_numbers=quoted_numbers)).select(
        *passthrough_cols, *READING_FIELDS
    )


def with_rejection_reason(records: DataFrame) -> DataFrame:
    """Parse and deduplicate records, adding a rejection ``reason`` that is null for complete readings.

    The raw ``payload`` is retained only for rejected records.
    """
    reason = (
        when(coalesce_zero(octet_length("msg_value")) == 0, "empty")
        .when(
            coalesce(*SERIES_KEYS).isNull() & coalesce(*NUMBER_FIELDS).isNull(),
            "unreadable",
        )
        .when(col("device_id").isNull() | col("signal_name").isNull(), "no_series")
        .when(
            ~is_true(is_valid_epoch("t_measurement") & is_valid_epoch("t_report")),
            "bad_time",
        )
        .when(~is_true(is_finite("value")), "bad_value")
    )
    payload = when(col("reason").isNotNull(), utf8_text("msg_value"))
    validated = parse(records).withColumn("reason", reason)
    return validated.select(
        *RECORD_ID, *READING_FIELDS, "reason", payload.alias("payload")
    ).distinct()
