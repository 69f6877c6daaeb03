"""Monitoring plans for the order topic, computed from its stored records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillflow.functions.times import DAY, HOUR, MINUTE
from tillflow.operators import topic_health
from tillflow.operators.clocks import repair_event_times
from tillflow.operators.copies import reconcile_by_day
from tillflow.operators.drift import profile_payload_fields
from tillflow.operators.parsing import parse_orders
from tillflow.sources.datasets import DataSource, read_orders, read_records


def offset_gaps(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find offset ranges missing from bronze, since ingestion continues silently after data loss."""
    return topic_health.find_offset_gaps(read_records(spark, data))


def partition_load(spark: SparkSession, data: DataSource) -> DataFrame:
    """Summarize volume, peak throughput and skew per topic partition, for sizing ingestion."""
    return topic_health.summarize_partition_load(read_records(spark, data))


def arrival_delay(spark: SparkSession, data: DataSource) -> DataFrame:
    """Summarize daily order latency from till to topic, which limits dashboard freshness."""
    return topic_health.summarize_arrival_delays(read_records(spark, data))


def out_of_order_events(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find out-of-order events within each partition, which a watermark might drop."""
    return topic_health.find_out_of_order_events(read_records(spark, data))


def lateness_limit_losses(
    spark: SparkSession,
    data: DataSource,
    limits: Sequence[int] = (0, MINUTE, 10 * MINUTE, HOUR, DAY, 7 * DAY),
) -> DataFrame:
    """Compute the orders and revenue that a topic consumer would lose under each watermark delay."""
    return topic_health.compute_watermark_losses(read_records(spark, data), limits)


def second_deliveries(spark: SparkSession, data: DataSource) -> DataFrame:
    """Summarize daily redelivery counts and delays, for sizing the deduplication window."""
    return topic_health.summarize_redeliveries(read_records(spark, data))


def event_time_repair(
    spark: SparkSession,
    data: DataSource,
    max_ahead: int = 15 * MINUTE,
    max_behind: int = 30 * DAY,
) -> DataFrame:
    """Return orders affected by till clock errors, with the fault type and a repaired timestamp for reporting."""
    return repair_event_times(read_records(spark, data), max_ahead, max_behind)


def topic_silences(
    spark: SparkSession, data: DataSource, min_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Find idle periods in which the topic received no records, such as nights, closed days and outages."""
    return topic_health.find_idle_periods(read_records(spark, data), min_seconds)


def approx_frequent_order_ids(
    spark: SparkSession, data: DataSource, min_share: float = 0.01
) -> DataFrame:
    """Find the topic's heavy-hitter order IDs, which indicate a producer stuck on one ID."""
    return topic_health.find_frequent_order_ids(read_records(spark, data), min_share)


def payload_field_census(spark: SparkSession, data: DataSource) -> DataFrame:
    """Profile the payloads' top-level keys and JSON types, including when each was first seen."""
    return profile_payload_fields(read_records(spark, data))


def topic_silver_reconciliation(spark: SparkSession, data: DataSource) -> DataFrame:
    """Reconcile the topic with stored silver by day, counting orders missing from either side."""
    return reconcile_by_day(
        read_orders(spark, data), parse_orders(read_records(spark, data))
    )
