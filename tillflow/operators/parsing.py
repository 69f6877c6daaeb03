"""Convert between raw records and typed orders. All transforms are row-wise and support batch and streaming."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.payloads import (
    CORRUPT_RECORD_COLUMN,
    is_json_object,
    encode_json_payload,
    decode_payload,
    parse_json_fields,
)
from tillflow.functions.times import to_utc_date
from tillflow.operators.expectations import VALID_JSON_PARSE
from tillflow.schemas import EVENT_SCHEMA, Fields


def with_arrival_day(records: DataFrame) -> DataFrame:
    """Add `day`, the UTC date on which each record was sent to the broker."""
    return records.withColumn("day", to_utc_date(F.col("record_time")))


def parse_records(
    records: DataFrame, fields: Fields = EVENT_SCHEMA, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each record into one row with the `keep` columns followed by the payload fields.

    A missing or mistyped field becomes null without affecting other fields. `order_id` is also null unless
    the payload is a complete JSON object. Spark's parser returns partial results for some payloads that
    are truncated inside `items`, so the few it flags as corrupt get a second, syntax-only check. This
    makes a record's validity independent of which fields are requested.
    """
    # Use a generator to parse only once; a projection would be re-evaluated in downstream filters.
    payload = F.inline_outer(
        F.array(parse_json_fields(decode_payload(F.col("record_value")), fields))
    )
    corrupt_record = F.col(CORRUPT_RECORD_COLUMN)
    order_id = F.when(
        corrupt_record.isNull() | is_json_object(corrupt_record), F.col("order_id")
    )
    return (
        records.select(*keep, payload)
        .withColumn("order_id", order_id)
        .drop(CORRUPT_RECORD_COLUMN)
    )


def parse_orders(
    records: DataFrame, fields: Fields = EVENT_SCHEMA, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse records and keep those valid for silver: JSON objects with a 32-bit integer `order_id`."""
    return parse_records(records, fields, keep).filter(VALID_JSON_PARSE.holds)


def encode_orders(orders: DataFrame) -> DataFrame:
    """Serialize each order's seven event fields to a UTF-8 JSON object in the `value` column."""
    return orders.select(encode_json_payload(EVENT_SCHEMA).alias("value"))
