"""Audits of stored orders: rule violations, incorrect totals and prices, and duplicates."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import audits, copies, entries
from tillflow.operators.gold import order_day
from tillflow.operators.order_values import stratified_sample
from tillflow.operators.prices import audit_prices, measure_price_rollout_lag
from tillflow.sources.datasets import (
    DataSource,
    read_menu,
    read_orders,
    read_price_changes,
)


def event_domain_violations(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return one row per stored order and form rule it violates."""
    return audits.find_domain_violations(
        read_orders(spark, data), read_menu(spark, data)
    )


def event_amount_reconciliation(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find stored orders that are empty or whose amount differs from the sum of their line items."""
    return audits.find_amount_mismatches(read_orders(spark, data))


def silver_column_profile(spark: SparkSession, data: DataSource) -> DataFrame:
    """Profile nulls, distinct values and ranges for every field of the stored orders, including nested fields."""
    return audits.profile_orders(read_orders(spark, data))


def revenue_bridge(spark: SparkSession, data: DataSource) -> DataFrame:
    """Break down the daily difference between reported revenue and gold quantities valued at list prices."""
    return entries.build_revenue_bridge(
        read_orders(spark, data), read_menu(spark, data)
    )


def off_menu_items(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return item names that have no gold column, with their sales and most likely menu match."""
    return entries.find_off_menu_items(read_orders(spark, data), read_menu(spark, data))


def charged_price_audit(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compare charged prices with the prices in effect at the time of sale, per dish and day."""
    return audit_prices(read_orders(spark, data), read_price_changes(spark, data))


def price_rollout_lag(spark: SparkSession, data: DataSource) -> DataFrame:
    """Measure how long tills kept charging the old price after each price change, and the revenue impact."""
    return measure_price_rollout_lag(
        read_orders(spark, data), read_price_changes(spark, data)
    )


def order_id_collisions(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find repeated order ids, distinguishing collisions between different orders from exact duplicates."""
    return copies.find_duplicate_order_ids(read_orders(spark, data))


def resent_orders(
    spark: SparkSession, data: DataSource, within_seconds: int = 120
) -> DataFrame:
    """Find orders likely resent under a new id, and the revenue that may be double-counted."""
    return copies.resent_orders(read_orders(spark, data), within_seconds)


def net_revenue_by_day(
    spark: SparkSession, data: DataSource, within_seconds: int = 120
) -> DataFrame:
    """Compute daily revenue excluding the exact duplicates and resent orders that the dashboard counts."""
    return copies.net_revenue(read_orders(spark, data), within_seconds)


def audit_sample(
    spark: SparkSession, data: DataSource, size: int = 5, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of orders, stratified by day and payment mode, to check against receipts."""
    strata_cols = ["day", "payment_mode"]
    receipt_cols = ["order_id", "timestamp", "table_id", "amount"]
    orders = read_orders(spark, data).select(order_day(), "payment_mode", *receipt_cols)
    sample = stratified_sample(orders, strata_cols, size, seed)
    return sample.select(*strata_cols, "draw_no", "stratum_orders", *receipt_cols)
