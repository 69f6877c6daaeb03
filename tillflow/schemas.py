"""Declared schemas, as mappings from column name to Spark SQL type. No input schema is inferred."""

from collections.abc import Mapping

Fields = Mapping[str, str]

# Schema of order topic records and of the bronze table.
RECORD_SCHEMA: Fields = {
    "topic": "string",
    "record_partition": "int",
    "record_offset": "bigint",
    "record_key": "binary",
    "record_value": "binary",
    "record_time": "timestamp",
    "record_time_type": "int",
}

# Composite key of a record. Orders have no unique key: `order_id` is a random six-digit number.
RECORD_POSITION = ("topic", "record_partition", "record_offset")

# Schema of order event payloads and of the silver table. `timestamp` is in epoch seconds.
EVENT_SCHEMA: Fields = {
    "order_id": "int",
    "table_id": "string",
    "customer_per_order": "int",
    "payment_mode": "string",
    "items": "array<struct<name:string,quantity:int,price:int>>",
    "amount": "int",
    "timestamp": "bigint",
}

# Schema of events published by the form, which accepts totals that overflow silver's 32-bit fields.
PUBLISHED_EVENT_SCHEMA: Fields = {
    **EVENT_SCHEMA,
    "items": "array<struct<name:string,quantity:bigint,price:int>>",
    "amount": "bigint",
}

# Event schema extended with the fields that newer tills add.
EXTENDED_EVENT_SCHEMA: Fields = {
    **EVENT_SCHEMA,
    "tip": "int",
    "channel": "string",
    "note": "string",
}

DRAFT_ORDER: Fields = {
    "draft_id": "bigint",
    "till_id": "bigint",
    "table_id": "string",
    "customer_per_order": "int",
    "payment_mode": "string",
    "submitted_at": "timestamp",
}

DRAFT_LINE: Fields = {
    "draft_id": "bigint",
    "name": "string",
    "quantity": "string",
    "entered_at": "timestamp",
}

MENU: Fields = {"name": "string", "pos": "bigint", "price": "int"}

PRICE_CHANGE: Fields = {
    "change_id": "bigint",
    "name": "string",
    "price": "int",
    "effective_at": "timestamp",
}


def event_fields(*names: str) -> Fields:
    """Prune the event schema to `order_id` and the named fields, so jobs can skip parsing the rest."""
    return {name: EXTENDED_EVENT_SCHEMA[name] for name in ("order_id", *names)}


def to_ddl(fields: Fields) -> str:
    """Format the fields as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
