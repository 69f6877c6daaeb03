"""Classify the records dropped by the silver layer and recover orders from them where possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.payloads import (
    JSON_WHITESPACE,
    is_blank,
    is_json_object,
    decode_payload,
    parse_json_fields,
    get_top_level_value,
)
from tillflow.operators.expectations import VALID_JSON_PARSE
from tillflow.operators.parsing import parse_records
from tillflow.schemas import EVENT_SCHEMA, RECORD_POSITION, event_fields

_QUARANTINE_COLUMNS = (*RECORD_POSITION, "record_time", "record_value")


def get_dropped_records(records: DataFrame) -> DataFrame:
    """Return each invalid record's position, time, raw payload and first matching drop `reason`."""
    text = decode_payload(F.col("record_value"))
    reason = (
        F.when(is_blank(text), "no_payload")
        .when(~is_json_object(text), "not_object")
        .when(get_top_level_value(text, "order_id").isNull(), "id_missing")
        .otherwise("id_mistyped")
    )
    dropped_records = parse_records(
        records, event_fields(), keep=_QUARANTINE_COLUMNS
    ).filter(~VALID_JSON_PARSE.holds)
    return dropped_records.select(*_QUARANTINE_COLUMNS, reason.alias("reason"))


def recover_orders(dropped_records: DataFrame) -> DataFrame:
    """Recover orders, with their record positions, dropped only for a wrapped payload or a misformatted id."""
    recoverable = _with_repaired_id(dropped_records).filter(
        F.col("order_id").isNotNull()
    )
    other_fields = (f"order.{name}" for name in EVENT_SCHEMA if name != "order_id")
    parsed = recoverable.withColumn(
        "order", parse_json_fields(F.col("object_text"), EVENT_SCHEMA)
    )
    return parsed.select(*RECORD_POSITION, "order_id", *other_fields)


def get_unrecoverable_records(dropped_records: DataFrame) -> DataFrame:
    """Return the dropped records that `recover_orders` cannot recover."""
    return (
        _with_repaired_id(dropped_records)
        .filter(F.col("order_id").isNull())
        .select(*dropped_records.columns)
    )


def _with_repaired_id(dropped_records: DataFrame) -> DataFrame:
    text = F.col("object_text")
    has_lower_case_id = get_top_level_value(text, "order_id").isNotNull()
    order_id = F.when(has_lower_case_id, _parse_id(text, "order_id")).otherwise(
        _parse_id(text, "ORDER_ID")
    )
    unwrapped = dropped_records.withColumn(
        "object_text", _unwrap_payload(decode_payload(F.col("record_value")))
    )
    return unwrapped.withColumn("order_id", F.when(is_json_object(text), order_id))


def _unwrap_payload(text: Column) -> Column:
    """Unwrap a JSON string or single-element array; return any other text unchanged.

    The element is extracted as a substring because reserializing it would reformat its numbers. The closing
    bracket remains as trailing text, which the JSON parser tolerates.
    """
    is_string = text.rlike(rf"\A{JSON_WHITESPACE}[\"']")
    is_array = text.rlike(rf"\A{JSON_WHITESPACE}\[")
    has_one_element = F.size(F.from_json(text, "array<string>")) == 1
    return (
        F.when(is_string, F.get_json_object(text, "$"))
        .when(is_array & has_one_element, F.substr(text, F.instr(text, "[") + 1))
        .otherwise(text)
    )


def _parse_id(text: Column, key: str) -> Column:
    """Parse the 32-bit id at `key` from an integer, a decimal with a zero fraction, or a string of digits.

    The variant type distinguishes these formats: a decimal point gives DECIMAL and an exponent gives DOUBLE.
    All-zero fractions are shortened first because DECIMAL precision is limited to 38 digits.
    """
    value = get_top_level_value(
        F.regexp_replace(text, r"\.0++(?![0-9])", ".0"), key, "variant"
    )
    value_type = F.schema_of_variant(value)
    value_str = value.cast("string")
    is_exact_numeric = (value_type == "BIGINT") | value_type.startswith("DECIMAL")
    id_from_number = F.regexp_extract(value_str, r"\A(-?[0-9]+)(\.0+)?\z", 1)
    id_from_string = F.regexp_extract(value_str, r"\A[0-9]+\z", 0)
    return (
        F.when(is_exact_numeric, id_from_number)
        .when(value_type == "STRING", id_from_string)
        .try_cast("int")
    )
