"""Recover dropped orders and backfill missing ones into the flow's silver and gold tables."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from tillflow import tables
from tillflow.jobs.backfill import backfill_flow
from tillflow.schemas import EVENT_SCHEMA
from tillflow.sources.warehouse import Table, Warehouse
from tillflow.streaming.flow import OrderFlow
from tillflow.streaming.quarantine import land_quarantine, repair_quarantine
from tillflow.streaming.sinks import append_stream, await_streams


def recover_dropped(records: DataFrame, warehouse: Warehouse) -> Table:
    """Quarantine a stream's dropped records, repair them where possible and return the recovered orders table.

    If the silver table exists, each recovered order is appended to it once and propagates to gold from there.
    """
    quarantine = warehouse.table(tables.QUARANTINE)
    recovered = warehouse.table(tables.SILVER_RECOVERED)
    await_streams(land_quarantine(records, quarantine))
    await_streams(
        *repair_quarantine(
            quarantine, recovered, warehouse.table(tables.QUARANTINE_UNREPAIRED)
        )
    )
    if (silver := warehouse.table(tables.SILVER)).exists():
        await_streams(
            append_stream(
                recovered.stream().select(*EVENT_SCHEMA), silver, writer="recovered"
            )
        )
    return recovered


def run_repair_stages(flow: OrderFlow, backfill_orders: DataFrame) -> Iterator[int]:
    """Run the flow, recover dropped records, and backfill from `backfill_orders`.

    Yields each stage number once gold has caught up with silver. Every stage is idempotent.
    """
    flow.run()
    yield 1
    recover_dropped(flow.bronze.stream(), flow.warehouse)
    await_streams(flow.start_gold())
    yield 2
    backfill_flow(backfill_orders, flow.warehouse)
    await_streams(flow.start_gold())
    yield 3
