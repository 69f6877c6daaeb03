"""Sales reports over the stored orders. Days are UTC, and orders without a valid timestamp have a null day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import MINUTE
from tillflow.operators import dashboard, floor, order_values, trends
from tillflow.operators.gold import order_day, widen_orders
from tillflow.operators.parsing import parse_orders
from tillflow.rules import LOCAL_TIME_ZONE
from tillflow.schemas import event_fields
from tillflow.sources.datasets import DataSource, read_menu, read_orders, read_records


def total_revenue(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return all-time order count, revenue and average order value for the dashboard's revenue panel."""
    return dashboard.revenue(read_orders(spark, data))


def revenue_by_day(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return order count, revenue and average order value per day."""
    return dashboard.revenue(read_orders(spark, data), by=[order_day()])


def item_popularity(spark: SparkSession, data: DataSource) -> DataFrame:
    """Rank all menu items by units sold for the dashboard's popular items panel."""
    menu = read_menu(spark, data)
    return dashboard.item_popularity(widen_orders(read_orders(spark, data), menu), menu)


def best_sellers_by_day(
    spark: SparkSession, data: DataSource, places: int = 3
) -> DataFrame:
    """Return each day's best-selling menu items."""
    menu = read_menu(spark, data)
    gold = widen_orders(
        trends.filter_dated_orders(read_orders(spark, data)), menu, with_day=True
    )
    return dashboard.get_best_sellers(gold, menu, places, by=["day"])


def payment_split(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return order count, revenue and order share per payment mode for the dashboard's payment panel."""
    return dashboard.payment_split(read_orders(spark, data))


def item_revenue_share(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return monthly sales per menu item at list price, with each item's share and cumulative share."""
    menu = read_menu(spark, data)
    gold = widen_orders(read_orders(spark, data), menu, with_day=True)
    return dashboard.monthly_item_shares(gold, menu)


def latest_orders(
    spark: SparkSession, data: DataSource, places: int = 100
) -> DataFrame:
    """Return the latest orders for the dashboard's order list."""
    return trends.latest_orders(read_orders(spark, data), places)


def revenue_cube(spark: SparkSession, data: DataSource) -> DataFrame:
    """Build a cube of orders and revenue over the dashboard's filters: month, table and payment mode."""
    return trends.revenue_cube(read_orders(spark, data))


def revenue_running_total(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute daily and all-time running revenue totals as of each order."""
    return trends.running_revenue(read_orders(spark, data))


def revenue_trend(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return daily revenue with a seven-day moving average and a week-over-week comparison."""
    return trends.revenue_trend(read_orders(spark, data))


def payment_trend(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compare each payment mode's share of orders week over week."""
    return trends.payment_trend(read_orders(spark, data))


def tips_by_channel(spark: SparkSession, data: DataSource) -> DataFrame:
    """Aggregate revenue and tips by month and channel, reading bronze because silver lacks `tip` and `channel`."""
    fields = event_fields("amount", "timestamp", "tip", "channel")
    return trends.channel_tips(parse_orders(read_records(spark, data), fields))


def peak_hours(spark: SparkSession, data: DataSource) -> DataFrame:
    """Aggregate orders, guests and revenue by local weekday and hour, for staffing."""
    return trends.peak_hours(read_orders(spark, data), LOCAL_TIME_ZONE)


def hourly_order_anomalies(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count orders per hour and flag counts far above or below the median for that weekday and hour."""
    return trends.detect_hourly_anomalies(read_orders(spark, data))


def table_performance(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return order count, revenue and spend per guest by restaurant table and party size."""
    return floor.table_performance(read_orders(spark, data))


def table_sittings(
    spark: SparkSession, data: DataSource, gap_seconds: int = 45 * MINUTE
) -> DataFrame:
    """Sessionize orders by restaurant table and return each session's time range and revenue."""
    return floor.sessionize_table_orders(read_orders(spark, data), gap_seconds)


def order_value_percentiles(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute exact p50, p90 and p99 order values per month and payment mode."""
    orders = read_orders(spark, data).withColumn("month", F.trunc(order_day(), "month"))
    return order_values.exact_percentiles(
        orders, ["month", "payment_mode"], (50, 90, 99)
    )


def approx_order_value_quantiles(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate p50, p90 and p99 order values per week and restaurant table in a single pass."""
    orders = read_orders(spark, data).withColumn("week", F.trunc(order_day(), "week"))
    return order_values.approximate_percentiles(
        orders, ["week", "table_id"], (50, 90, 99)
    )


def revenue_concentration(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute revenue and its cumulative share by order value decile, starting from the largest orders."""
    return order_values.revenue_deciles(read_orders(spark, data))
