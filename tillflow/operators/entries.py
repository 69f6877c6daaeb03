"""Detail that the fixed gold schema omits: individual line items, charged prices and off-menu items."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.aggregates import total
from tillflow.functions.items import sum_columns, line_amount, menu_lookup
from tillflow.menu import Menu
from tillflow.operators.gold import order_day, with_units


def order_lines(orders: DataFrame, menu: Menu) -> DataFrame:
    """Explode orders into line items with charged and list prices. An order with no items yields one null line."""
    header_cols = ("order_id", "timestamp", "table_id")
    return orders.select(
        *header_cols, F.posexplode_outer("items").alias("index", "entry")
    ).select(
        *header_cols,
        (F.col("index") + 1).alias("entry_no"),
        "entry.*",
        line_amount(F.col("entry.quantity"), F.col("entry.price")).alias("line_amount"),
        menu_lookup(F.col("entry.name"), menu, lambda item: item.price).alias(
            "list_price"
        ),
    )


def build_revenue_bridge(orders: DataFrame, menu: Menu) -> DataFrame:
    """Break down daily reported revenue into the list value of gold units and variance components.

    `price_effect` comes from menu items not charged at list price and `off_menu_value` from items
    without a gold column. The residual, mostly incorrect totals, is `unexplained`.
    """
    name = F.col("entry.name")
    quantity = F.col("entry.quantity")
    price = F.col("entry.price")
    list_price = menu_lookup(
        name, menu, lambda item: F.when(item.units != 0, item.price)
    )
    list_value = sum_columns(
        line_amount(item.units, F.lit(item.price)) for item in menu
    )
    is_off_menu = name.isNull() | ~name.isin(menu.names)
    is_first_line = F.zeroifnull("index") == 0
    daily_totals = (
        with_units(orders, menu)
        .select("*", order_day(), F.posexplode_outer("items").alias("index", "entry"))
        .groupBy("day")
        .agg(
            total(F.when(is_first_line, F.col("amount"))).alias("revenue"),
            total(F.when(is_first_line, list_value)).alias("list_value"),
            total(line_amount(quantity, price.cast("bigint") - list_price)).alias(
                "price_effect"
            ),
            total(F.when(is_off_menu, line_amount(quantity, price))).alias(
                "off_menu_value"
            ),
        )
    )
    explained = F.col("list_value") + F.col("price_effect") + F.col("off_menu_value")
    return daily_totals.withColumn("unexplained", F.col("revenue") - explained)


def find_off_menu_items(
    orders: DataFrame, menu: Menu, max_distance: int = 2
) -> DataFrame:
    """Return item names with no exact menu match, along with their sales and closest fuzzy match.

    Names are matched by edit distance, ignoring surrounding spaces and ASCII case. Matching runs
    once per distinct name, after the aggregation.
    """
    name = F.col("name")
    entries = orders.select(
        F.col("items.name").alias("names"),
        F.col("items.quantity").alias("quantities"),
        F.posexplode("items.name").alias("index", "name"),
    )
    is_first_in_order = F.array_position("names", name) == F.col("index") + 1
    sales = (
        entries.filter(~name.isin(menu.names))
        .groupBy("name")
        .agg(
            F.count("*").alias("entries"),
            F.count_if(is_first_in_order).alias("orders"),
            total(F.get("quantities", "index")).alias("units"),
        )
    )

    def normalize_name(text: Column) -> Column:
        return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)

    candidates = (
        F.struct(
            F.levenshtein(normalize_name(name), normalize_name(F.lit(item.name))).alias(
                "distance"
            ),
            F.lit(item.pos).alias("pos"),
            F.lit(item.name).alias("likely_item"),
        )
        for item in menu
    )
    best_match = F.when(F.col("nearest.distance") <= max_distance, F.col("nearest"))
    return sales.withColumn("nearest", F.array_min(F.array(*candidates))).select(
        *sales.columns,
        best_match["likely_item"].alias("likely_item"),
        best_match["distance"].alias("distance"),
    )
