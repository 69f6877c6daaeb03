"""Plans that build the gold table and its related fact and dimension tables from stored silver."""

from pyspark.sql import DataFrame, SparkSession

from tillflow import tables
from tillflow.jobs import refresh
from tillflow.jobs.polling import poll_dashboard
from tillflow.menu import DEFAULT_MENU, Menu
from tillflow.operators.entries import order_lines
from tillflow.operators.gold import describe_menu
from tillflow.rules import LOCAL_TIME_ZONE
from tillflow.sources.datasets import DataSource, read_menu, read_orders, stream_dataset
from tillflow.sources.warehouse import Table, Warehouse, resolve_warehouse
from tillflow.streaming.flow import write_gold, rebuild_streamed_gold
from tillflow.streaming.sinks import await_streams

# Raises the coffee price and adds a new item.
REVISED_MENU = DEFAULT_MENU.with_prices({"Coffee": 18, "Millet Upma": 45})


def gold_refresh(
    spark: SparkSession,
    data: DataSource,
    warehouse: Warehouse | None = None,
    menu: Menu = DEFAULT_MENU,
    time_zone: str = "UTC",
) -> DataFrame:
    """Run a full refresh of gold: one wide row per order, with quantity and price columns per menu item."""
    return _rebuild_gold(
        resolve_warehouse(spark, warehouse), data, menu, time_zone
    ).read()


def order_feed(
    spark: SparkSession, data: DataSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create gold if missing, then verify it in SQL by listing all orders with two item quantities, newest first."""
    return refresh.read_order_feed(
        _get_or_create_gold(resolve_warehouse(spark, warehouse), data)
    )


def gold_dashboard(
    spark: SparkSession,
    data: DataSource,
    warehouse: Warehouse | None = None,
    menu: Menu = DEFAULT_MENU,
) -> DataFrame:
    """Compute the revenue, item and payment panels from the gold table, creating it if missing."""
    return poll_dashboard(
        _get_or_create_gold(resolve_warehouse(spark, warehouse), data, menu), menu
    )


def gold_incremental_refresh(
    spark: SparkSession,
    data: DataSource,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
    menu: Menu = DEFAULT_MENU,
    time_zone: str = "UTC",
) -> DataFrame:
    """Incrementally append unprocessed silver rows to the day-partitioned gold table."""
    gold = resolve_warehouse(spark, warehouse).table(tables.GOLD_BY_DAY)
    await_streams(
        write_gold(
            stream_dataset(spark, data, "order_events"), gold, interval, menu, time_zone
        )
    )
    return gold.read()


def gold_menu_change_rebuild(
    spark: SparkSession,
    data: DataSource,
    warehouse: Warehouse | None = None,
    menu: Menu = REVISED_MENU,
    time_zone: str = LOCAL_TIME_ZONE,
) -> DataFrame:
    """Create gold if missing, then rebuild it under the same name with a revised menu and local timestamps."""
    warehouse = resolve_warehouse(spark, warehouse)
    _get_or_create_gold(warehouse, data)
    return _rebuild_gold(warehouse, data, menu, time_zone).read()


def menu_dimension(
    spark: SparkSession, data: DataSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the menu dimension table, which maps each item to its list price and its two gold columns."""
    dimension_table = resolve_warehouse(spark, warehouse).table(tables.MENU_DIMENSION)
    dimension_table.replace(describe_menu(spark, read_menu(spark, data)))
    return dimension_table.read()


def order_line_facts(
    spark: SparkSession, data: DataSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a fact table with one row per order entry and its charged price, including off-menu items."""
    fact_table = resolve_warehouse(spark, warehouse).table(tables.ORDER_LINES)
    fact_table.replace(order_lines(read_orders(spark, data), read_menu(spark, data)))
    return fact_table.read()


def _get_or_create_gold(
    warehouse: Warehouse, data: DataSource, menu: Menu = DEFAULT_MENU
) -> Table:
    gold = warehouse.table(tables.GOLD)
    return gold if gold.exists() else _rebuild_gold(warehouse, data, menu, "UTC")


def _rebuild_gold(
    warehouse: Warehouse, data: DataSource, menu: Menu, time_zone: str
) -> Table:
    """Rebuild gold. If the warehouse has a silver table, rebuild from it in a way that lets the stream resume."""
    silver = warehouse.table(tables.SILVER)
    gold = warehouse.table(tables.GOLD)
    if silver.exists():
        rebuild_streamed_gold(silver, gold, menu, time_zone)
    else:
        refresh.refresh_gold(read_orders(warehouse.spark, data), gold, menu, time_zone)
    return gold
