"""Detect schema drift by profiling the fields and types in topic payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.payloads import decode_payload
from tillflow.schemas import EVENT_SCHEMA

_STRING_MAP_TYPE = "map<string,string>"


def profile_payload_fields(records: DataFrame) -> DataFrame:
    """Count payload objects by top-level key and JSON type, with the first and last arrival time of each."""
    by_field = explode_top_level_fields(records).groupBy("field_name", "json_type")
    counts = by_field.agg(
        F.count("*").alias("records"),
        F.min("record_time").alias("first_seen"),
        F.max("record_time").alias("last_seen"),
    )
    return counts.withColumn("in_schema", F.col("field_name").isin(*EVENT_SCHEMA))


def explode_top_level_fields(records: DataFrame) -> DataFrame:
    """Return `record_time`, `field_name` and `json_type` per payload key, using the last value of duplicate keys.

    Parsed as strings, "10" and 10 are indistinguishable, so a space is first inserted after every quote.
    Whitespace between tokens is ignored, but every string, including keys, now starts with a space and no
    other value does. The rare keys that contain a quote are re-parsed from the original payload.
    """
    payload = decode_payload(F.col("record_value"))
    marked_payload = F.replace(
        F.replace(payload, F.lit('"'), F.lit('" ')), F.lit("'"), F.lit("' ")
    )
    keys = F.map_keys("members")
    key = F.col("key")
    index = F.col("index")
    has_duplicate_keys = F.size(F.array_distinct(keys)) < F.size(keys)
    has_quote_in_key = F.array_join(keys, "").contains('"') | F.array_join(
        keys, ""
    ).contains("'")
    objects = records.withColumn(
        "members", F.from_json(marked_payload, _STRING_MAP_TYPE)
    ).select(
        "record_time",
        "members",
        F.when(has_duplicate_keys, F.reverse(keys)).alias("keys_from_end"),
        F.when(
            has_quote_in_key, F.map_keys(F.from_json(payload, _STRING_MAP_TYPE))
        ).alias("exact_keys"),
    )
    last_index = F.array_size("keys_from_end") - F.array_position("keys_from_end", key)
    return (
        objects.select(
            "*", F.posexplode_outer("members").alias("index", "key", "value")
        )
        .filter(index == F.coalesce(last_index, index))
        .select(
            "record_time",
            F.coalesce(F.get("exact_keys", index), F.substr(key, F.lit(2))).alias(
                "field_name"
            ),
            _infer_json_type(F.col("value")).alias("json_type"),
        )
    )


def _infer_json_type(marked_value: Column) -> Column:
    return (
        F.when(marked_value.isNull(), "null")
        .when(marked_value.startswith(" "), "string")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.isin("true", "false"), "boolean")
        .when(marked_value.rlike(r"\A-?[0-9]++\z"), "integer")
        .otherwise("fraction")
    )
