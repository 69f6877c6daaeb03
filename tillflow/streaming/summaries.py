"""Incremental time-based aggregates that include late-arriving orders.

Spark needs a watermark to evict aggregation state, and a watermark drops late orders. Instead, each batch
appends partial aggregates, which the table's query merges by key on read. Late orders are never dropped,
no state accumulates in executor memory, and appending a batch does not read existing data.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.aggregates import orders_and_revenue, total
from tillflow.functions.items import explode_menu_items
from tillflow.functions.times import HOUR, MINUTE, floor_div
from tillflow.menu import Menu
from tillflow.operators.baskets import build_daily_basket_sketches
from tillflow.operators.expectations import (
    VALID_JSON_PARSE,
    VALID_ORDER_ID,
    daily_rule_counts,
)
from tillflow.operators.gold import order_day, with_units
from tillflow.operators.parsing import parse_orders, parse_records
from tillflow.operators.trends import filter_dated_orders
from tillflow.schemas import event_fields
from tillflow.sources.warehouse import Table
from tillflow.streaming.sinks import TableStream, for_each_batch


def track_summary(
    rows: DataFrame,
    table: Table,
    summarise: Callable[[DataFrame], DataFrame],
    interval: str | None = None,
    fold_every: int = 30,
) -> TableStream:
    """Append `summarise(batch)` to a summary table that merges partial aggregates by key on read.

    Every `fold_every` batches, the table is compacted to one row per key so that readers open fewer files.
    """

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(summarise(batch), batch_id)
        if (batch_id + 1) % fold_every == 0:
            table.replace(table.read(), batch_id)

    table.declare(summarise(rows).schema)
    return for_each_batch(rows, table, append_batch, interval)


def track_revenue_per_minute(
    records: DataFrame, table: Table, interval: str | None = None
) -> TableStream:
    """Maintain the order count and revenue per minute of event time."""
    orders = filter_dated_orders(
        parse_orders(records, event_fields("amount", "timestamp"))
    )
    minute_start = (floor_div(F.col("timestamp"), MINUTE) * MINUTE).alias(
        "minute_start"
    )

    def summarise(batch: DataFrame) -> DataFrame:
        return batch.groupBy(minute_start).agg(*orders_and_revenue())

    return track_summary(orders, table, summarise, interval)


def track_trending_items(
    records: DataFrame,
    table: Table,
    menu: Menu,
    interval: str | None = None,
    window_seconds: int = HOUR,
    slide_seconds: int = 15 * MINUTE,
) -> TableStream:
    """Maintain the order count and units sold per sliding window and menu item, counting only positive quantities.

    Orders are pre-aggregated per slide interval, and only those totals are exploded into the overlapping windows.
    """
    if window_seconds % slide_seconds:
        raise ValueError("a window must last a whole number of slides")
    orders = with_units(
        filter_dated_orders(parse_orders(records, event_fields("items", "timestamp"))),
        menu,
    ).drop("items")
    slide_start = F.col("slide")
    window_starts = F.sequence(
        slide_start - window_seconds + slide_seconds, slide_start, F.lit(slide_seconds)
    )
    sales_aggs = [
        F.struct(
            F.count_if(item.units > 0).alias("orders"),
            total(F.greatest(item.units, F.lit(0))).alias("units"),
        ).alias(item.quantity_column)
        for item in menu
    ]

    def summarise(batch: DataFrame) -> DataFrame:
        return (
            batch.groupBy(
                (floor_div(F.col("timestamp"), slide_seconds) * slide_seconds).alias(
                    "slide"
                )
            )
            .agg(*sales_aggs)
            .select(
                slide_start, explode_menu_items(menu, sales=lambda item: item.units)
            )
            .filter(F.col("sales.orders") > 0)
            .select(F.explode(window_starts).alias("window_start"), "name", "sales.*")
        )

    return track_summary(orders, table, summarise, interval)


def track_daily_summary(
    records: DataFrame, table: Table, interval: str | None = None
) -> TableStream:
    """Maintain the order count, revenue, maximum amount and latest arrival time per day, table and payment mode."""
    fields = event_fields("table_id", "payment_mode", "amount", "timestamp")
    orders = parse_orders(records, fields, keep=["record_time"])

    def summarise(batch: DataFrame) -> DataFrame:
        return batch.groupBy(order_day(), "table_id", "payment_mode").agg(
            *orders_and_revenue(),
            F.max("amount").alias("largest_amount"),
            F.max("record_time").alias("last_arrival"),
        )

    return track_summary(orders, table, summarise, interval)


def track_quality(
    records: DataFrame, table: Table, interval: str | None = None
) -> TableStream:
    """Maintain checked and passed record counts per arrival day for the JSON and order ID validation rules."""
    parsed = parse_records(records, event_fields(), keep=["record_time"])

    def summarise(batch: DataFrame) -> DataFrame:
        return daily_rule_counts(batch, VALID_JSON_PARSE, VALID_ORDER_ID)

    return track_summary(parsed, table, summarise, interval)


def track_basket_sketches(
    orders: DataFrame, table: Table, menu: Menu, interval: str | None = None
) -> TableStream:
    """Maintain the order count and an HLL sketch of distinct baskets per day."""
    order_units = with_units(
        filter_dated_orders(orders).select("items", order_day()), menu
    ).drop("items")
    return track_summary(
        order_units,
        table,
        lambda batch: build_daily_basket_sketches(batch, menu),
        interval,
    )
