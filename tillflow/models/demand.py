"""Demand models per menu item: a forecast for purchasing, and price elasticity.

Both aggregate the orders to one row per day and item before fitting.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.aggregates import total
from tillflow.functions.items import explode_menu_items
from tillflow.functions.times import DAY
from tillflow.menu import Menu
from tillflow.models.features import dampen_outliers
from tillflow.operators.dashboard import unit_totals
from tillflow.operators.prices import with_effective_price
from tillflow.rules import DEFAULT_RULES, FormRules
from tillflow.sources.scratch import materialize


def forecast_demand(
    gold: DataFrame,
    menu: Menu,
    start_date: date,
    horizon_days: int,
    half_life_days: float = 10.0,
    rules: FormRules = DEFAULT_RULES,
) -> DataFrame:
    """Return forecast and actual units per item for `horizon_days` days from `start_date`.

    The forecast is the item's level times the weekday's baseline order count, both fitted on earlier days only.
    The baseline is a median, so it is robust to holidays and outages. The level is weighted towards recent days,
    so it tracks price changes. Quantities above the form's range may be data entry errors and are dampened.
    """
    sales_aggs = (
        F.struct(
            total(item.units).alias("actual_units"),
            total(
                dampen_outliers(
                    F.greatest(item.units, F.lit(0)), rules.quantity_range[1]
                )
            ).alias("sound_units"),
        ).alias(item.quantity_column)
        for item in menu
    )
    daily_sales = materialize(
        gold.groupBy("day").agg(F.count("*").alias("orders"), *sales_aggs)
    )
    daily_sales = daily_sales.withColumn("weekday", F.weekday("day"))
    is_past = F.col("day") < start_date
    item_sales = daily_sales.select(
        "day", "weekday", explode_menu_items(menu, sales=lambda item: item.units)
    )

    # Weight the median by order count so that spurious days caused by clock errors do not affect it.
    median_orders = F.percentile("orders", 0.5, F.col("orders"))
    weekday_baselines = (
        daily_sales.filter(is_past)
        .groupBy("weekday")
        .agg(median_orders.alias("typical"))
    )
    decay = F.pow(0.5, F.datediff(F.lit(start_date), "day") / half_life_days)
    level = F.try_divide(
        F.sum(decay * F.col("sales.sound_units")), F.sum(decay * F.col("typical"))
    )
    levels = (
        item_sales.filter(is_past)
        .join(weekday_baselines, "weekday")
        .groupBy("name")
        .agg(level.alias("level"), F.avg("typical").alias("any_weekday"))
    )

    horizon = F.sequence(
        F.lit(start_date), F.lit(start_date + timedelta(horizon_days - 1))
    )
    grid = menu.to_frame(gold.sparkSession).select(
        "name", F.explode(horizon).alias("day")
    )
    forecast = F.col("level") * F.coalesce("typical", "any_weekday")
    return (
        grid.withColumn("weekday", F.weekday("day"))
        .join(levels, "name", "left")
        .join(weekday_baselines, "weekday", "left")
        .join(item_sales.filter(~is_past), ["name", "day", "weekday"], "left")
        .select("name", "day", "sales.actual_units", forecast.alias("forecast_units"))
        .fillna(0)
    )


def price_elasticities(
    gold: DataFrame, menu: Menu, price_changes: DataFrame
) -> DataFrame:
    """Fit a least-squares regression of log(units per order) on log(price) per menu item, one point per day.

    The slope is the elasticity: the percentage change in demand for a 1% change in price. Each day uses
    the price in effect at noon UTC. Coefficients are null for items with fewer than two distinct prices.
    """
    noon = F.unix_date("day").cast("bigint") * DAY + DAY // 2
    daily = gold.groupBy("day").agg(F.count("*").alias("orders"), *unit_totals(menu))
    sales = daily.select(
        noon.alias("timestamp"),
        "orders",
        explode_menu_items(menu, units=lambda item: item.units),
    )
    points = with_effective_price(sales, price_changes).filter(
        (F.col("units") > 0) & (F.col("due_price") > 0)
    )
    x = F.ln("due_price")
    y = F.ln(F.col("units") / F.col("orders"))
    num_prices = F.count_distinct("due_price")
    regressions = points.groupBy("name").agg(
        F.count("*").alias("days"),
        num_prices.alias("prices"),
        F.when(num_prices > 1, F.regr_slope(y, x)).alias("elasticity"),
        F.when(num_prices > 1, F.regr_intercept(y, x)).alias("intercept"),
    )
    all_items = menu.to_frame(gold.sparkSession).select("name")
    return all_items.join(regressions, "name", "left").fillna(0, ["days", "prices"])
