"""Flatten nested orders into gold rows. The transform is narrow (no shuffle) and supports batch and streaming."""

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.items import menu_lookup, price_columns, quantity_columns
from tillflow.functions.times import event_day, format_event_time
from tillflow.menu import DEFAULT_MENU, Menu

_HEADER_COLUMNS = ("order_id", "table_id", "customer_per_order", "payment_mode")


def widen_orders(
    orders: DataFrame,
    menu: Menu = DEFAULT_MENU,
    time_zone: str = "UTC",
    with_day: bool = False,
) -> DataFrame:
    """Return one gold row per order: header, `_Q` and `_P` columns per menu item, amount and formatted time.

    `with_day` adds the order's UTC `day`, null if it is undated, for partitioning and grouping.

    Prices and the time zone are also recorded as column comments. A stored table rejects writes whose
    comments differ, so a pipeline restarted with different settings cannot append inconsistent rows.
    """
    item_columns = chain.from_iterable(
        zip(quantity_columns(F.col("items"), menu), price_columns(menu))
    )
    metadata = {"comment": f"Event time in {time_zone}"}
    event_time = format_event_time(F.col("timestamp"), time_zone).alias(
        "timestamp_standard", metadata=metadata
    )
    day = [order_day()] if with_day else []
    return orders.select(*_HEADER_COLUMNS, *item_columns, "amount", event_time, *day)


def with_units(orders: DataFrame, menu: Menu) -> DataFrame:
    """Add the gold `_Q` quantity columns, derived from `items`."""
    return orders.select("*", *quantity_columns(F.col("items"), menu))


def order_day() -> Column:
    """Return the order's UTC date as `day`, or null if it is undated."""
    return event_day(F.col("timestamp")).alias("day")


def describe_menu(spark: SparkSession, menu: Menu) -> DataFrame:
    """Return each menu item with its two gold column names and the 1-based position of its quantity column."""
    item_index = F.row_number().over(Window.orderBy("pos", "name")) - 1
    return menu.to_frame(spark).withColumns(
        {
            "quantity_column": menu_lookup(
                F.col("name"), menu, lambda item: item.quantity_column
            ),
            "price_column": menu_lookup(
                F.col("name"), menu, lambda item: item.price_column
            ),
            "quantity_position": len(_HEADER_COLUMNS) + 2 * item_index + 1,
        }
    )
