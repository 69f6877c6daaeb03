"""Low-cardinality streaming aggregates in Spark's state store: one row per payment mode, table or day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import is_valid_event_time, to_utc_date
from tillflow.menu import Menu
from tillflow.operators.dashboard import totals_by_payment_mode, build_panels
from tillflow.operators.gold import with_units
from tillflow.operators.parsing import parse_orders
from tillflow.operators.trends import filter_dated_orders
from tillflow.schemas import RECORD_POSITION, event_fields
from tillflow.sources.warehouse import Table
from tillflow.streaming.sinks import (
    TableStream,
    cached,
    for_each_aggregate_batch,
    upsert_stream,
)


def track_dashboard(
    records: DataFrame,
    table: Table,
    menu: Menu,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> TableStream:
    """Overwrite the snapshot of the revenue, item and payment panels after each micro-batch."""
    orders = with_units(
        parse_orders(records, event_fields("payment_mode", "items", "amount")), menu
    )

    def replace_snapshot(totals: DataFrame, _batch_id: int) -> None:
        with cached(totals):
            table.replace(build_panels(totals, menu))

    payment_totals = totals_by_payment_mode(orders, menu)
    return for_each_aggregate_batch(
        payment_totals, table, replace_snapshot, "complete", interval, state_partitions
    )


def track_table_status(
    records: DataFrame,
    table: Table,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> TableStream:
    """Maintain each restaurant table's order count and its latest order by event time.

    Orders with an invalid event time are excluded; otherwise a future-dated order would remain the latest.
    """
    display_columns = ("timestamp", "customer_per_order", "payment_mode", "amount")
    arrival_columns = ("record_time", *RECORD_POSITION)
    orders = parse_orders(
        records, event_fields("table_id", *display_columns), keep=arrival_columns
    )
    latest_order = F.max_by(
        F.struct("order_id", *display_columns), F.struct("timestamp", *arrival_columns)
    )
    status = (
        orders.filter(F.col("table_id").isNotNull())
        .filter(is_valid_event_time(F.col("timestamp"), F.col("record_time")))
        .groupBy("table_id")
        .agg(F.count("*").alias("orders"), latest_order.alias("latest"))
    )
    flattened_status = status.select("table_id", "orders", "latest.*")
    return upsert_stream(
        flattened_status, table, ["table_id"], interval, state_partitions
    )


def track_delay_quantiles(
    records: DataFrame,
    table: Table,
    interval: str | None = None,
    state_partitions: int | None = None,
    percentiles: Sequence[int] = (50, 95, 99),
    accuracy: int = 2_000,
) -> TableStream:
    """Maintain approximate percentiles of till-to-topic latency per arrival day.

    The relative rank error is at most 1/accuracy. State holds one quantile sketch per day, not the raw delays.
    """
    orders = filter_dated_orders(
        parse_orders(records, event_fields("timestamp"), keep=["record_time"])
    )
    delay_ms = F.unix_millis("record_time") - F.col("timestamp") * 1_000
    quantiles = F.percentile_approx(
        delay_ms, [percentile / 100 for percentile in percentiles], accuracy
    )
    daily_quantiles = orders.groupBy(
        to_utc_date(F.col("record_time")).alias("day")
    ).agg(
        F.count("*").alias("orders"),
        *(
            quantiles[index].alias(f"p{percentile}_ms")
            for index, percentile in enumerate(percentiles)
        ),
    )
    return upsert_stream(daily_quantiles, table, ["day"], interval, state_partitions)
