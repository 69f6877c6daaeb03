"""Streaming jobs that maintain the price history (SCD Type 2) and emit price mismatch alerts."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillflow.operators.parsing import parse_orders
from tillflow.operators.prices import price_alerts, get_price_periods
from tillflow.schemas import RECORD_POSITION, event_fields
from tillflow.sources.warehouse import Table
from tillflow.streaming.sinks import TableStream, for_each_batch


def track_price_history(
    changes: DataFrame, price_log: Table, history: Table, interval: str | None = None
) -> TableStream:
    """Upsert each batch of changes into the price history, tolerating late and replayed batches.

    Validity periods for the affected dishes are rebuilt from the full change log. The history alone is not
    enough: a no-op price change can start a new period once a late-arriving change is inserted before it.
    """

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        price_log.append(batch.join(price_log.read(), "change_id", "left_anti"))
        rebuilt_periods = get_price_periods(
            price_log.read().join(batch, "name", "left_semi")
        )
        history.replace(
            history.read().join(batch, "name", "left_anti").unionByName(rebuilt_periods)
        )

    price_log.declare(changes.schema)
    history.declare(get_price_periods(price_log.read()).schema)
    return for_each_batch(changes, history, upsert_batch, interval)


def track_price_alerts(
    records: DataFrame,
    alerts: Table,
    read_changes: Callable[[], DataFrame],
    interval: str | None = None,
) -> TableStream:
    """Append an alert for each mispriced order line. The price log is reloaded for every batch."""
    orders = parse_orders(
        records, event_fields("items", "timestamp"), keep=RECORD_POSITION
    )

    def append_alerts(batch: DataFrame, batch_id: int) -> None:
        alerts.append(price_alerts(batch, read_changes()), batch_id)

    return for_each_batch(orders, alerts, append_alerts, interval)
