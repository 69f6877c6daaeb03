"""Streaming jobs that quarantine records dropped by the silver layer and recover them where possible."""

from pyspark.sql import DataFrame

from tillflow.operators.quarantine import (
    get_unrecoverable_records,
    get_dropped_records,
    recover_orders,
)
from tillflow.sources.warehouse import Table
from tillflow.streaming.sinks import TableStream, append_stream


def land_quarantine(
    records: DataFrame, quarantine: Table, interval: str | None = None
) -> TableStream:
    """Quarantine the records that `write_silver` drops. With both running, each record goes to exactly one table."""
    return append_stream(get_dropped_records(records), quarantine, interval)


def repair_quarantine(
    quarantine: Table, recovered: Table, unrepaired: Table, interval: str | None = None
) -> tuple[TableStream, TableStream]:
    """Route each quarantined record exactly once to either the `recovered` or the `unrepaired` table."""
    return (
        append_stream(recover_orders(quarantine.stream()), recovered, interval),
        append_stream(
            get_unrecoverable_records(quarantine.stream()), unrepaired, interval
        ),
    )
