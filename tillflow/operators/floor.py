"""Restaurant table usage metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.aggregates import orders_and_revenue, total
from tillflow.functions.forms import party_size
from tillflow.operators.ordering import merge_sessions, aggregate_time_slots
from tillflow.operators.trends import filter_dated_orders
from tillflow.rules import DEFAULT_RULES, FormRules


def table_performance(orders: DataFrame, rules: FormRules = DEFAULT_RULES) -> DataFrame:
    """Compute order count, revenue and spend per guest by table and party size. Invalid sizes become null."""
    guest_count = party_size(F.col("customer_per_order"), rules)
    paying_guests = F.sum(F.when(F.col("amount").isNotNull(), guest_count))
    metrics = orders.groupBy("table_id", guest_count.alias("party_size")).agg(
        *orders_and_revenue(),
        F.try_divide(F.sum("amount"), paying_guests).alias("spend_per_guest")
    )
    table_orders = F.sum("orders").over(Window.partitionBy("table_id"))
    return metrics.withColumn("table_share", F.col("orders") / table_orders)


def sessionize_table_orders(
    orders: DataFrame, gap_seconds: int, rules: FormRules = DEFAULT_RULES
) -> DataFrame:
    """Group each table's dated orders into sessions, split by inactivity of `gap_seconds` or more."""
    table_orders = filter_dated_orders(orders).filter(F.col("table_id").isNotNull())
    order_metrics = table_orders.select(
        "table_id",
        "timestamp",
        F.lit(1).alias("orders"),
        F.col("amount").alias("revenue"),
        party_size(F.col("customer_per_order"), rules).alias("largest_party"),
    )
    measures = {
        "orders": total("orders"),
        "revenue": total("revenue"),
        "largest_party": F.max("largest_party"),
    }
    slots = aggregate_time_slots(
        order_metrics, ["table_id"], F.col("timestamp"), gap_seconds, measures
    )
    sessions = merge_sessions(slots, ["table_id"], gap_seconds, measures)
    return sessions.withColumnsRenamed(
        {"first": "first_timestamp", "last": "last_timestamp"}
    )
