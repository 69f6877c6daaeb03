"""Expressions for parsing and serializing JSON payloads."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.schemas import Fields, to_ddl

# The extra field in which Spark's JSON parser returns the raw text of a malformed payload.
CORRUPT_RECORD_COLUMN = "_flagged_text"

JSON_WHITESPACE = r"[ \t\r\n]*+"


def decode_payload(payload: Column) -> Column:
    """Cast payload bytes to a string. Unlike `decode`, the cast does not fail on invalid UTF-8."""
    return payload.cast("string")


def encode_json_payload(columns: Iterable[str]) -> Column:
    """Serialize the columns as a UTF-8 encoded JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).cast("binary")


def parse_json_fields(text: Column, fields: Fields) -> Column:
    """Parse JSON into a struct of `fields` plus CORRUPT_RECORD_COLUMN. Missing or mistyped fields are null."""
    schema = to_ddl({**fields, CORRUPT_RECORD_COLUMN: "string"})
    return F.from_json(
        text, schema, {"columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN}
    )


def is_json_object(text: Column) -> Column:
    """Check whether text starts with a complete JSON object. No fields are parsed, so only syntax is validated."""
    valid_result = F.struct(F.lit(None).cast("string").alias(CORRUPT_RECORD_COLUMN))
    return parse_json_fields(text, {}).eqNullSafe(valid_result)


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty, or only spaces, tabs and line breaks."""
    return text.isNull() | text.rlike(rf"\A{JSON_WHITESPACE}\z")


def get_top_level_value(text: Column, key: str, data_type: str = "string") -> Column:
    """Return the value of a top-level key (exact match), or null if the key is missing or holds JSON null."""
    return parse_json_fields(text, {key: data_type})[key]
