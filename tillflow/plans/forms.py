"""Plans that validate submitted order forms and publish them as events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import tables
from tillflow.functions.payloads import decode_payload
from tillflow.jobs.publishing import publish_forms, publish_orders
from tillflow.operators import drafts
from tillflow.operators.dashboard import daily_sales
from tillflow.operators.outcomes import PUBLISHED, build_outcome_report
from tillflow.operators.parsing import parse_records
from tillflow.schemas import EVENT_SCHEMA, PUBLISHED_EVENT_SCHEMA
from tillflow.sources.datasets import (
    DataSource,
    read_drafts,
    read_menu,
    read_orders,
    stream_drafts,
)
from tillflow.sources.scratch import scratch_folder
from tillflow.sources.topics import RecordFiles, Topic
from tillflow.sources.warehouse import Table, Warehouse, resolve_warehouse
from tillflow.streaming.flow import OrderFlow
from tillflow.streaming.sinks import await_streams


def draft_defaults(spark: SparkSession, data: DataSource) -> DataFrame:
    """Fill form headers with defaults and an event time, and count each form's defaulted values."""
    return drafts.complete_headers(*read_drafts(spark, data))


def draft_line_pricing(spark: SparkSession, data: DataSource) -> DataFrame:
    """Join all ordered lines to menu prices, keeping unknown items and lines without a header."""
    return drafts.get_priced_order_lines(
        *read_drafts(spark, data), read_menu(spark, data)
    )


def draft_totals(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute each form's displayed total, skipping and counting lines that cannot be priced."""
    return drafts.compute_displayed_totals(
        *read_drafts(spark, data), read_menu(spark, data)
    )


def draft_validation(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each form's rejection reason, if any, and flags for out-of-range party sizes and quantities."""
    return _load_validated_drafts(spark, data).select(
        "draft_id", "reject_reason", "party_flag", "quantity_flag"
    )


def till_rejection_rates(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute form rejection rates per till and day, with counts by reason."""
    return drafts.compute_rejection_rates(_load_validated_drafts(spark, data))


def lost_sales(spark: SparkSession, data: DataSource) -> DataFrame:
    """Summarize the revenue lost to rejected or unsubmitted forms, by reason."""
    return drafts.summarize_lost_sales(
        *read_drafts(spark, data), read_menu(spark, data)
    )


def order_publishing(
    spark: SparkSession,
    data: DataSource,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Publish each accepted form as a JSON record, record the rejections, and return the published events."""
    warehouse = resolve_warehouse(spark, warehouse)
    outcomes = _publish_forms(warehouse, data, topic, interval)
    if topic:
        # Other producers may write to the same topic, so read the events from the outcomes table.
        return (
            outcomes.read().filter(F.col("status") == PUBLISHED).select(*EVENT_SCHEMA)
        )
    return parse_records(
        _get_warehouse_topic(warehouse).read(spark), PUBLISHED_EVENT_SCHEMA
    )


def live_order_publishing(
    spark: SparkSession,
    data: DataSource,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Publish each form as soon as it is valid, at submission or after later lines, and return the outcomes."""
    outcomes = _publish_forms(
        resolve_warehouse(spark, warehouse), data, topic, interval, by_entry_time=True
    )
    return build_outcome_report(outcomes.read())


def drafts_to_dashboard(
    spark: SparkSession, data: DataSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run end to end: publish the forms, ingest them through bronze, silver and gold, and report daily sales."""
    warehouse = resolve_warehouse(spark, warehouse)
    menu = read_menu(spark, data)
    _publish_forms(warehouse, data)
    flow = OrderFlow(_get_warehouse_topic(warehouse), warehouse, menu)
    flow.run()
    return daily_sales(
        flow.gold.read().withColumn(
            "day", F.col("timestamp_standard").try_cast("date")
        ),
        menu,
    )


def event_replay(
    spark: SparkSession, data: DataSource, topic_folder: str | None = None
) -> DataFrame:
    """Republish the stored orders for another consumer, and return each parsed event with its `payload`."""
    topic = RecordFiles(topic_folder or scratch_folder(spark, "topic").path)
    publish_orders(read_orders(spark, data), topic)
    records_df = topic.read(spark).withColumn(
        "payload", decode_payload(F.col("record_value"))
    )
    return parse_records(records_df, keep=["payload"]).select(*EVENT_SCHEMA, "payload")


def _load_validated_drafts(spark: SparkSession, data: DataSource) -> DataFrame:
    return drafts.validate_drafts(*read_drafts(spark, data), read_menu(spark, data))


def _get_warehouse_topic(warehouse: Warehouse) -> RecordFiles:
    return RecordFiles((warehouse.root / "order-topic").path)


def _publish_forms(
    warehouse: Warehouse,
    data: DataSource,
    topic: Topic | None = None,
    interval: str | None = None,
    by_entry_time: bool = False,
) -> Table:
    form_streams = stream_drafts(warehouse.spark, data)
    menu = read_menu(warehouse.spark, data)
    outcomes = warehouse.table(tables.FORM_OUTCOMES)
    topic = topic or _get_warehouse_topic(warehouse)
    await_streams(
        publish_forms(
            *form_streams, menu, topic, outcomes, interval, by_entry_time=by_entry_time
        )
    )
    return outcomes
