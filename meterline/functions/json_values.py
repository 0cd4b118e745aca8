"""Parse JSON values while preserving their JSON type.

For a string field, ``from_json`` returns ``12`` for both the number 12 and the string "12". Prefixing every
JSON string with a tag before parsing distinguishes the two. Field names are also strings, so they are
tagged as well.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    substr,
    when,
)

from meterline.functions.columns import bind_once

STRING_TAG = "$"
CORRUPT_RECORD_FIELD = "_damage"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD,
}

_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+")'
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_NON_FINITE_LITERALS = ("NaN", "Infinity", "+Infinity", "-Infinity", "+INF", "-INF")


def parse_tagged(json_text: Column, json_schema: str) -> Column:
    """Parse JSON with its strings tagged; return null unless it is exactly one valid value matching the schema.

    By default, ``from_json`` returns partial results for malformed input and ignores trailing content.
    Wrapping the input in an envelope lets both cases be detected as corrupt records.
    """
    tagged = regexp_replace(json_text, f'"{_STRING_TAIL_PATTERN}', f'"\\{STRING_TAG}$1')
    envelope = concat(lit('{"content":['), tagged, lit('],"closed":true}'))
    envelope_schema = (
        f"content array<{json_schema}>, closed boolean, {CORRUPT_RECORD_FIELD} string"
    )

    def extract_content(parsed):
        is_valid = (
            parsed[CORRUPT_RECORD_FIELD].isNull()
            & parsed["closed"]
            & (size(parsed["content"]) == 1)
        )
        return when(is_valid, get(parsed["content"], 0))

    return bind_once(
        from_json(envelope, envelope_schema, STRICT_JSON_OPTIONS), extract_content
    )


def tagged_schema(field_names: Iterable[str]) -> str:
    """Build a DDL struct type that reads the given fields of a tagged object as strings."""
    return (
        f"struct<{', '.join(f'`{STRING_TAG}{name}`: string' for name in field_names)}>"
    )


def untag(tagged: Column) -> Column:
    return substr(tagged, lit(len(STRING_TAG) + 1))


def as_text(tagged: Column) -> Column:
    """Return the content of a JSON string, or the untagged JSON text of any other value."""
    untagged_json = regexp_replace(
        tagged, f'"\\{STRING_TAG}{_STRING_TAIL_PATTERN}', '"$1'
    )
    return when(tagged.startswith(STRING_TAG), untag(tagged)).otherwise(untagged_json)


def as_number(tagged: Column, number_type: str) -> Column:
    """Parse an unquoted number, including NaN and infinities; return null for any other JSON type."""
    return when(
        ~tagged.startswith(STRING_TAG), btrim(tagged, lit('"')).try_cast(number_type)
    )


def as_quoted_decimal(tagged: Column, number_type: str) -> Column:
    """Parse a quoted decimal number; return null for anything else."""
    content = untag(tagged)
    return when(
        tagged.startswith(STRING_TAG) & content.rlike(_DECIMAL_PATTERN),
        content.try_cast(number_type),
    )


def as_quoted_non_finite(tagged: Column, number_type: str) -> Column:
    """Parse a quoted NaN or infinity literal; return null for anything else."""
    tagged_literals = [STRING_TAG + literal for literal in _NON_FINITE_LITERALS]
    return when(tagged.isin(tagged_literals), untag(tagged).try_cast(number_type))


def json_type(tagged: Column) -> Column:
    """Return the JSON type name: null, string, object, array, boolean or number."""
    return (
        when(tagged.isNull(), "null")
        .when(tagged.startswith(STRING_TAG), "string")
        .when(tagged.startswith("{"), "object")
        .when(tagged.startswith("["), "array")
        .when(tagged.isin("true", "false"), "boolean")
        .otherwise("number")
    )
