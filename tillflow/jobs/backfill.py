"""Backfill missing orders into the silver table from a secondary source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import tables
from tillflow.operators.copies import find_missing_orders
from tillflow.operators.parsing import parse_orders
from tillflow.schemas import EVENT_SCHEMA
from tillflow.sources.scratch import Steps
from tillflow.sources.warehouse import Table, Warehouse
from tillflow.streaming.flow import get_bronze_table, write_silver
from tillflow.streaming.sinks import await_streams


def backfill_silver(records: DataFrame, silver: Table) -> None:
    """Append replayed orders missing from silver (a multiset difference), with `origin` set to 'replay'.

    The difference is computed against the current table, so the job is idempotent: a second run adds nothing,
    and a retry after an interruption adds only the remaining orders.
    """
    with Steps(silver.spark) as steps:
        replayed = steps.keep(parse_orders(records))
        silver.append(
            find_missing_orders(silver.read(), replayed).withColumn(
                "origin", F.lit("replay")
            )
        )


def backfill_flow(orders: DataFrame, warehouse: Warehouse) -> None:
    """Append missing occurrences of `orders` to a stopped flow's silver, for gold to pick up on its next run.

    Silver catches up with bronze first, so that unprocessed bronze orders are not counted as missing.
    """
    bronze = get_bronze_table(warehouse)
    silver = warehouse.table(tables.SILVER)
    if bronze.exists():
        await_streams(write_silver(bronze.stream(), silver))
    silver.append(
        find_missing_orders(silver.read(), orders.select(*EVENT_SCHEMA)),
        writer="backfilled",
    )
