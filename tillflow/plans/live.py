"""Streaming plans. Each plan waits for its stream to terminate and returns the final contents of its table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillflow import tables
from tillflow.operators.parsing import parse_orders
from tillflow.sources.datasets import (
    DataSource,
    read_menu,
    read_price_changes,
    stream_dataset,
    stream_records,
)
from tillflow.sources.warehouse import Table, Warehouse, resolve_warehouse
from tillflow.streaming import monitors, prices, summaries
from tillflow.streaming.duplicates import write_deduplicated_orders
from tillflow.streaming.kitchen import track_kitchen_tickets
from tillflow.streaming.sinks import await_streams
from tillflow.streaming.tills import track_till_sessions


def live_dashboard(
    spark: SparkSession,
    data: DataSource,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain the dashboard's revenue, popular items and payment split from the order stream."""
    table = resolve_warehouse(spark, warehouse).table(tables.DASHBOARD)
    menu = read_menu(spark, data)
    records = stream_records(spark, data)
    await_streams(
        monitors.track_dashboard(records, table, menu, interval, state_partitions)
    )
    return _read_without_partition_column(table)


def live_table_status(
    spark: SparkSession,
    data: DataSource,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Track the latest order per restaurant table for a floor display, handling out-of-order records."""
    table = resolve_warehouse(spark, warehouse).table(tables.TABLE_STATUS)
    records = stream_records(spark, data)
    await_streams(
        monitors.track_table_status(records, table, interval, state_partitions)
    )
    return _read_without_partition_column(table)


def approx_live_delay_quantiles(
    spark: SparkSession,
    data: DataSource,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Estimate the daily median and tail latency from till to topic without storing every value."""
    table = resolve_warehouse(spark, warehouse).table(tables.DELAY_QUANTILES)
    records = stream_records(spark, data)
    await_streams(
        monitors.track_delay_quantiles(records, table, interval, state_partitions)
    )
    return _read_without_partition_column(table)


def live_revenue_per_minute(
    spark: SparkSession,
    data: DataSource,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate orders and revenue per minute of event time, for the real-time revenue chart."""
    table = resolve_warehouse(spark, warehouse).table(tables.REVENUE_PER_MINUTE)
    await_streams(
        summaries.track_revenue_per_minute(stream_records(spark, data), table, interval)
    )
    return _read_without_partition_column(table)


def live_trending_items(
    spark: SparkSession,
    data: DataSource,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sum units sold per menu item over a one-hour window sliding every 15 minutes, for the kitchen."""
    table = resolve_warehouse(spark, warehouse).table(tables.TRENDING_ITEMS)
    menu = read_menu(spark, data)
    await_streams(
        summaries.track_trending_items(
            stream_records(spark, data), table, menu, interval
        )
    )
    return _read_without_partition_column(table)


def live_daily_summary_upsert(
    spark: SparkSession,
    data: DataSource,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert a daily summary by restaurant table and payment mode. Late-arriving orders update past days."""
    table = resolve_warehouse(spark, warehouse).table(tables.DAILY_SUMMARY)
    await_streams(
        summaries.track_daily_summary(stream_records(spark, data), table, interval)
    )
    return _read_without_partition_column(table)


def live_duplicate_removal(
    spark: SparkSession,
    data: DataSource,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate redelivered silver orders, keeping distinct orders that share an ID."""
    table = resolve_warehouse(spark, warehouse).table(tables.SILVER_DISTINCT)
    await_streams(
        write_deduplicated_orders(
            parse_orders(stream_records(spark, data)), table, interval
        )
    )
    return _read_without_partition_column(table)


def live_till_sessions(
    spark: SparkSession,
    data: DataSource,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize the stream of order forms by till."""
    table = resolve_warehouse(spark, warehouse).table(tables.TILL_SESSIONS)
    await_streams(
        track_till_sessions(
            stream_dataset(spark, data, "draft_orders"), table, interval
        )
    )
    return _read_without_partition_column(table)


def live_kitchen_tickets(
    spark: SparkSession,
    data: DataSource,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join the header and line streams to add the table ID to each recently entered form line."""
    warehouse = resolve_warehouse(spark, warehouse)
    headers = stream_dataset(spark, data, "draft_orders")
    lines = stream_dataset(spark, data, "draft_lines")
    pending = warehouse.table(tables.KITCHEN_WAITING)
    tickets = warehouse.table(tables.KITCHEN_TICKETS)
    await_streams(track_kitchen_tickets(headers, lines, pending, tickets, interval))
    return _read_without_partition_column(tickets)


def live_price_alerts(
    spark: SparkSession,
    data: DataSource,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Emit an alert for each streamed line item whose charged price differs from the effective price."""
    table = resolve_warehouse(spark, warehouse).table(tables.PRICE_ALERTS)
    load_changes = partial(read_price_changes, spark, data)
    await_streams(
        prices.track_price_alerts(
            stream_records(spark, data), table, load_changes, interval
        )
    )
    return _read_without_partition_column(table)


def price_history_merge(
    spark: SparkSession,
    data: DataSource,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Merge the price change log into an SCD Type 2 history, handling corrections and late-arriving changes."""
    warehouse = resolve_warehouse(spark, warehouse)
    changes = stream_dataset(spark, data, "price_changes")
    price_log = warehouse.table(tables.PRICE_LOG)
    history = warehouse.table(tables.PRICE_HISTORY)
    await_streams(prices.track_price_history(changes, price_log, history, interval))
    return _read_without_partition_column(history)


def _read_without_partition_column(table: Table) -> DataFrame:
    """Read the table and drop its partition columns, which are only used for file layout."""
    return table.read().drop(*table.spec.partition_columns)
