"""Dashboard metrics computed from the gold table. Date-based metrics require its `day` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.aggregates import orders_and_revenue, total
from tillflow.functions.items import sum_columns, explode_menu_items, line_amount
from tillflow.menu import Menu


def revenue(orders: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Compute order counts, revenue and average amount, overall or per group. Also accepts silver orders."""
    return orders.groupBy(*by).agg(
        F.count("*").alias("orders"),
        F.count("amount").alias("priced_orders"),
        total("amount").alias("revenue"),
        F.try_divide(F.sum("amount"), F.count("amount")).alias("average_amount"),
    )


def unit_totals(menu: Menu) -> list[Column]:
    """Return a sum expression for each `_Q` column, aliased to the same name."""
    return [total(item.units).alias(item.quantity_column) for item in menu]


def item_units(gold: DataFrame, menu: Menu, by: Sequence[str] = ()) -> DataFrame:
    """Return `name`, `pos`, list `price` and `units` per group and menu item, including unsold items."""
    totals = gold.groupBy(*by).agg(*unit_totals(menu))
    return totals.select(
        *by,
        explode_menu_items(
            menu, price=lambda item: item.price, units=lambda item: item.units
        )
    )


def item_totals(gold: DataFrame, menu: Menu) -> DataFrame:
    """Return each item's `units` and `list_value` at gold's stored prices, with the total row count and revenue."""
    sales = (
        F.struct(
            total(item.units).alias("units"),
            total(line_amount(item.units, item.list_price)).alias("list_value"),
        )
        for item in menu
    )
    totals = gold.agg(
        *(expr.alias(item.quantity_column) for item, expr in zip(menu, sales)),
        *orders_and_revenue()
    )
    items = totals.select(
        explode_menu_items(menu, sales=lambda item: item.units), "orders", "revenue"
    )
    return items.select(
        "name", "sales.*", F.col("orders").alias("gold_rows"), "revenue"
    )


def item_popularity(gold: DataFrame, menu: Menu) -> DataFrame:
    """Return units sold, order count and rank by units for every menu item."""
    sales = gold.agg(
        *(
            F.struct(
                total(item.units).alias("units"),
                F.count_if(item.units > 0).alias("orders"),
            ).alias(item.quantity_column)
            for item in menu
        )
    )
    items = sales.select(
        explode_menu_items(menu, sales=lambda item: item.units)
    ).select("name", "sales.*")
    return items.withColumn("place", _rank_by_units())


def get_best_sellers(
    gold: DataFrame, menu: Menu, top_n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `top_n` items by units, overall or per group. Only items with a positive total are ranked."""
    sold = item_units(gold, menu, by).filter(F.col("units") > 0)
    ranked = sold.select(*by, _rank_by_units(*by).alias("place"), "name", "units")
    return ranked.filter(F.col("place") <= top_n)


def payment_split(orders: DataFrame) -> DataFrame:
    """Compute order count, revenue and order share per raw payment mode. Also accepts silver orders."""
    total_orders = F.sum("orders").over(Window.partitionBy())
    totals = orders.groupBy("payment_mode").agg(*orders_and_revenue())
    return totals.withColumn("order_share", F.col("orders") / total_orders)


def totals_by_payment_mode(gold: DataFrame, menu: Menu) -> DataFrame:
    """Aggregate orders, revenue and units per payment mode. All three panels derive from this result."""
    return gold.groupBy("payment_mode").agg(*orders_and_revenue(), *unit_totals(menu))


def build_panels(totals: DataFrame, menu: Menu) -> DataFrame:
    """Build the revenue, item and payment panels as one table from the output of `totals_by_payment_mode`."""
    overall = totals.agg(
        total("orders").alias("orders"), total("revenue").alias("revenue")
    )
    items = item_units(totals, menu).select(
        F.lit("item").alias("panel"), F.col("name").alias("label"), "units"
    )
    payments = totals.select(
        F.lit("payment").alias("panel"),
        F.col("payment_mode").alias("label"),
        "orders",
        "revenue",
        (F.col("orders") / overall.select("orders").scalar()).alias("order_share"),
    )
    return (
        overall.withColumn("panel", F.lit("revenue"))
        .unionByName(items, allowMissingColumns=True)
        .unionByName(payments, allowMissingColumns=True)
        .select("panel", "label", "orders", "revenue", "units", "order_share")
    )


def daily_sales(gold: DataFrame, menu: Menu) -> DataFrame:
    """Aggregate orders, revenue and total menu item units per day and payment mode."""
    units = sum_columns(total(item.units) for item in menu)
    return gold.groupBy("day", "payment_mode").agg(
        *orders_and_revenue(), units.alias("units")
    )


def monthly_item_shares(gold: DataFrame, menu: Menu) -> DataFrame:
    """Compute each item's monthly sales at list price, with its share and cumulative share, largest first."""
    monthly = item_units(
        gold.withColumn("month", F.trunc("day", "month")), menu, ["month"]
    )
    month_window = Window.partitionBy("month")
    cumulative_window = month_window.orderBy(F.desc("list_value"), "pos")
    month_value = F.sum("list_value").over(month_window)
    return monthly.withColumn("list_value", F.col("units") * F.col("price")).select(
        "month",
        "name",
        "units",
        "list_value",
        F.try_divide("list_value", month_value).alias("value_share"),
        F.try_divide(F.sum("list_value").over(cumulative_window), month_value).alias(
            "cumulative_share"
        ),
    )


def _rank_by_units(*by: str) -> Column:
    return F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("units"), "name"))
