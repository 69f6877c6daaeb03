"""Streaming deduplication of silver orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.gold import order_day
from tillflow.operators.joins import join_null_safe
from tillflow.schemas import EVENT_SCHEMA
from tillflow.sources.pruning import collect_distinct_dates, build_range_filter
from tillflow.sources.warehouse import Table
from tillflow.streaming.sinks import TableStream, cached, for_each_batch


def write_deduplicated_orders(
    orders: DataFrame, table: Table, interval: str | None = None
) -> TableStream:
    """Append the first occurrence of each event to a table partitioned by `day` and sorted by event time.

    Duplicates can arrive arbitrarily late, so `dropDuplicates` would need unbounded state and would shuffle
    all duplicates of an event to a single task. Since duplicates have the same event time, each batch is
    instead deduplicated and then compared only against the stored Parquet pages that cover its timestamps.
    """
    orders_with_day = orders.select(*EVENT_SCHEMA, order_day())

    def append_new_events(batch_df: DataFrame, batch_id: int) -> None:
        if not table.exists():
            table.append(batch_df.distinct(), batch_id)
            return
        with cached(batch_df.distinct()) as events:
            stored_events = table.stored(collect_distinct_dates(events, "day")).filter(
                F.col("batch_id") < batch_id
            )
            candidates = stored_events.filter(build_range_filter(events, "timestamp"))
            # Put the batch on the right so Spark can broadcast it when small and avoid shuffling the stored rows.
            duplicates = join_null_safe(
                candidates, events, list(EVENT_SCHEMA), "left_semi"
            )
            table.append(
                join_null_safe(events, duplicates, list(EVENT_SCHEMA), "left_anti"),
                batch_id,
            )

    table.declare(orders_with_day.schema)
    return for_each_batch(orders_with_day, table, append_new_events, interval)
