"""The order flow: topic to bronze to silver to gold.

All three layers are stateless appends without a shuffle. There is no watermark and no deduplication:
late records, redelivered records and duplicate order IDs are all retained.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import tables
from tillflow.functions.aggregates import total
from tillflow.menu import DEFAULT_MENU, Menu
from tillflow.operators.expectations import (
    VALID_JSON_PARSE,
    VALID_ORDER_ID,
    RuleCounts,
    expect_or_drop,
)
from tillflow.operators.gold import widen_orders
from tillflow.operators.parsing import with_arrival_day, parse_records
from tillflow.schemas import EVENT_SCHEMA, RECORD_SCHEMA, Fields
from tillflow.sources.topics import Topic
from tillflow.sources.warehouse import Table, Warehouse
from tillflow.streaming.sinks import (
    TableStream,
    append_stream,
    await_streams,
    for_each_batch,
)


def get_bronze_table(warehouse: Warehouse, archivable: bool = False) -> Table:
    """Return the bronze table with its existing partitioning. A new table is partitioned by day if `archivable`."""
    first_entry = next(warehouse.table(tables.BRONZE).files_of().names(), None)
    partition_by_day = (
        archivable if first_entry is None else first_entry.startswith("day=")
    )
    return warehouse.table(tables.BRONZE_BY_DAY if partition_by_day else tables.BRONZE)


def write_bronze(
    records: DataFrame, bronze: Table, interval: str | None = None
) -> TableStream:
    """Append every raw record to bronze, including malformed payloads.

    A table partitioned by arrival `day` stores each batch separately, so late records for an archived day
    can be distinguished from those already archived.
    """
    records = records.select(*RECORD_SCHEMA)
    if not bronze.spec.partition_by:
        return append_stream(records, bronze, interval)
    bronze.declare(records.schema)
    return for_each_batch(with_arrival_day(records), bronze, bronze.append, interval)


def write_silver(
    records: DataFrame,
    silver: Table,
    interval: str | None = None,
    fields: Fields = EVENT_SCHEMA,
    keep: Sequence[str] = (),
) -> TableStream:
    """Parse a bronze stream and append the orders to silver, dropping and counting records that fail to parse."""
    orders = expect_or_drop(parse_records(records, fields, keep), VALID_JSON_PARSE)
    return append_stream(orders, silver, interval)


def write_gold(
    orders: DataFrame,
    gold: Table,
    interval: str | None = None,
    menu: Menu = DEFAULT_MENU,
    time_zone: str = "UTC",
) -> TableStream:
    """Append one denormalized row per new silver row. Silver is append-only, so this matches a full refresh."""
    wide_orders = widen_orders(
        orders, menu, time_zone, with_day=gold.spec.partition_by == "day"
    )
    return append_stream(expect_or_drop(wide_orders, VALID_ORDER_ID), gold, interval)


class OrderFlow:
    """The bronze, silver and gold layers in one warehouse. Each reads its upstream source and has its own checkpoint.

    A flow first started as `archivable` partitions bronze by arrival day, so that old partitions can be archived.
    """

    def __init__(
        self,
        topic: Topic,
        warehouse: Warehouse,
        menu: Menu = DEFAULT_MENU,
        time_zone: str = "UTC",
        archivable: bool = False,
    ):
        self.warehouse = warehouse
        self.bronze = get_bronze_table(warehouse, archivable)
        self.silver = warehouse.table(tables.SILVER)
        self.gold = warehouse.table(tables.GOLD)
        self._topic = topic
        self._menu = menu
        self._time_zone = time_zone

    def start_bronze(self, interval: str | None = None) -> TableStream:
        return write_bronze(
            self._topic.stream(self.bronze.spark), self.bronze, interval
        )

    def start_silver(self, interval: str | None = None) -> TableStream:
        return write_silver(self.bronze.stream(), self.silver, interval)

    def start_gold(self, interval: str | None = None) -> TableStream:
        return write_gold(
            _stream_silver_for_gold(self.silver, self.gold),
            self.gold,
            interval,
            self._menu,
            self._time_zone,
        )

    def run(self, interval: str | None = None) -> dict[str, RuleCounts]:
        """Run the flow and return its data quality counts.

        With a trigger interval, run until stopped. Otherwise, process all available data one layer at a time.
        """
        start_functions = (self.start_bronze, self.start_silver, self.start_gold)
        counts = {
            rule.name: RuleCounts() for rule in (VALID_JSON_PARSE, VALID_ORDER_ID)
        }
        if interval is None:
            for start_layer in start_functions:
                counts |= await_streams(start_layer())
            return counts
        streams: list[TableStream] = []
        try:
            for start_layer in start_functions:
                streams.append(start_layer(interval))
            return counts | await_streams(*streams)
        finally:
            for stream in streams:
                stream.query.stop()

    def layer_sizes(self) -> DataFrame:
        """Return a single row with each layer's row count and total gold revenue, for monitoring lag."""
        gold_totals = self.gold.read().agg(
            F.count("*").alias("gold_rows"), total("amount").alias("revenue")
        )
        return gold_totals.select(
            self.bronze.read().agg(F.count("*")).scalar().alias("bronze_rows"),
            self.silver.read().agg(F.count("*")).scalar().alias("silver_rows"),
            *gold_totals.columns,
        )


def rebuild_streamed_gold(
    silver: Table, gold: Table, menu: Menu, time_zone: str
) -> dict[str, RuleCounts]:
    """Fully refresh gold from silver. The flow must be stopped, and can then resume with these settings."""
    with gold.rebuilding() as staging_table:
        return await_streams(
            write_gold(
                _stream_silver_for_gold(silver, staging_table),
                staging_table,
                None,
                menu,
                time_zone,
            )
        )


def _stream_silver_for_gold(silver: Table, gold: Table) -> DataFrame:
    """Stream silver as the source for gold.

    Raise ValueError if silver was rebuilt after gold was created, since gold would reprocess every order as new.
    """
    source_marker = gold.folder / "source"
    if not source_marker.exists():
        source_marker.write_text(silver.folder.name)
    elif source_marker.read_text() != silver.folder.name:
        raise ValueError(
            f"{gold.name} needs a rebuild, since it was made from another {silver.name}"
        )
    return silver.stream()
