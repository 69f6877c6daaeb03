"""Archive old bronze records and rebuild from bronze and the archive, both partitioned by arrival `day`."""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import tables
from tillflow.functions.aggregates import total
from tillflow.menu import DEFAULT_MENU, Menu
from tillflow.operators.parsing import parse_orders, parse_records
from tillflow.schemas import RECORD_SCHEMA, RECORD_POSITION, event_fields
from tillflow.sources.warehouse import Table, Warehouse
from tillflow.streaming.flow import (
    get_bronze_table,
    write_silver,
    rebuild_streamed_gold,
)
from tillflow.streaming.quarantine import land_quarantine
from tillflow.streaming.sinks import await_streams

log = logging.getLogger(__name__)


class ArchiveMismatchError(RuntimeError):
    """Raised when the archive fails verification after a copy. The records remain in bronze."""


@dataclass(frozen=True)
class RecordStores:
    """The bronze table and its archive, which together hold every record."""

    bronze: Table
    archive: Table

    @classmethod
    def of(cls, warehouse: Warehouse) -> "RecordStores":
        return cls(
            get_bronze_table(warehouse, archivable=True),
            warehouse.table(tables.BRONZE_ARCHIVE),
        )

    def read(self) -> DataFrame:
        """Return each record once, tagged with its `store`. Records left in both by an interrupted run are bronze."""
        bronze_df = self.bronze.read().withColumn("store", F.lit("bronze"))
        if not self.archive.exists():
            return bronze_df
        archive_df = self.archive.read().withColumn("store", F.lit("archive"))
        overlap = bronze_df.filter(
            F.col("day") <= _get_latest_partition_date(self.archive)
        )
        return bronze_df.unionByName(
            archive_df
            if overlap.isEmpty()
            else archive_df.join(overlap, list(RECORD_POSITION), "left_anti")
        )

    def stream(self) -> DataFrame:
        """Stream existing and new bronze records. Every record passes through bronze before it is archived."""
        return self.bronze.stream()


def archive_flow(warehouse: Warehouse, keep_days: int) -> int:
    """Bring a stopped flow's silver and quarantine tables up to date, then archive its old records."""
    stores = RecordStores.of(warehouse)
    silver = warehouse.table(tables.SILVER)
    quarantine = warehouse.table(tables.QUARANTINE)
    await_streams(
        write_silver(stores.stream(), silver),
        land_quarantine(stores.stream(), quarantine),
    )
    return archive_old_records(stores.bronze, stores.archive, keep_days)


def archive_old_records(bronze: Table, archive: Table, keep_days: int) -> int:
    """Archive partitions more than `keep_days` older than bronze's latest, and return the number of records moved.

    Only records missing from the archive are copied, so an interrupted run is safe to retry. They are hidden
    from bronze readers once the archive's row count and checksum have been verified. No files are deleted.
    """
    if not bronze.spec.partition_by:
        raise ValueError(
            f"{bronze.name} cannot give up records; only an archivable flow's bronze can"
        )
    stored = bronze.stored()
    archive.declare(stored.schema)
    latest_day, latest_batch_id = stored.agg(F.max("day"), F.max("batch_id")).first()
    if latest_day is None or latest_day.toordinal() <= keep_days + 1:
        return 0
    # Partitions archived under a shorter retention period stay archived.
    cutoff_candidates = latest_day - timedelta(
        keep_days + 1
    ), _get_latest_partition_date(archive)
    cutoff_day = max(filter(None, cutoff_candidates))
    expired = bronze.served(stored.filter(F.col("day") <= cutoff_day))
    expired_count, earliest_day = expired.agg(F.count("*"), F.min("day")).first()
    if not expired_count:
        return 0

    in_archive_range = F.col("day").between(earliest_day, cutoff_day)
    archived = archive.read().filter(in_archive_range)
    pending = expired.join(archived, list(RECORD_POSITION), "left_anti")
    expected_checksum = _checksum(archived.unionByName(pending))
    archive.append(pending)
    if _checksum(archive.read().filter(in_archive_range)) != expected_checksum:
        raise ArchiveMismatchError(
            f"{archive.name} differs from what was copied out of {bronze.name}"
        )
    bronze.restrict(f"day > DATE '{cutoff_day}' OR batch_id > {latest_batch_id}")
    log.info(
        "archived %d records of %s, up to %s and batch %d",
        expired_count,
        bronze.name,
        cutoff_day,
        latest_batch_id,
    )
    return expired_count


def rebuild_layers(
    warehouse: Warehouse, menu: Menu = DEFAULT_MENU, time_zone: str = "UTC"
) -> None:
    """Rebuild a stopped flow's silver and gold from the archive and bronze. The flow can resume afterwards.

    The existing tables are not read, and each is swapped out only when its replacement is complete. Rerun the
    recovery and backfill jobs to restore the orders they added.
    """
    stores = RecordStores.of(warehouse)
    silver = warehouse.table(tables.SILVER)
    with silver.rebuilding() as staging:
        staging.append(
            parse_orders(stores.read().filter("store = 'archive'")), writer="backfilled"
        )
        await_streams(write_silver(stores.stream(), staging))
    rebuild_streamed_gold(silver, warehouse.table(tables.GOLD), menu, time_zone)


def build_manifest(stores: RecordStores) -> DataFrame:
    """Count records, null payloads and payload bytes per day and store."""
    return (
        stores.read()
        .groupBy("day", "store")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("record_value").isNull()).alias("null_payloads"),
            total(F.octet_length("record_value")).alias("payload_bytes"),
        )
    )


def build_replay_report(stores: RecordStores, gold: DataFrame) -> DataFrame:
    """Report the records, orders and revenue a replay yields per day and store, alongside the gold totals."""
    parsed = parse_records(stores.read(), event_fields("amount"), keep=["day", "store"])
    daily_totals = parsed.groupBy("day", "store").agg(
        F.count("*").alias("records"),
        F.count("order_id").alias("orders"),
        total(F.when(F.col("order_id").isNotNull(), F.col("amount"))).alias("revenue"),
    )
    return daily_totals.withColumns(
        {
            "gold_rows": gold.agg(F.count("*")).scalar(),
            "gold_revenue": gold.agg(total("amount")).scalar(),
        }
    )


def _get_latest_partition_date(table: Table) -> date | None:
    """Return the latest partition date from the directory names, without opening any files."""
    days = (name.partition("=")[2] for name in table.files_of().names())
    return max(
        (date.fromisoformat(day) for day in days if day[0].isdigit()), default=None
    )


def _checksum(records: DataFrame) -> tuple[int, int]:
    return tuple(
        records.agg(F.count("*"), F.bit_xor(F.xxhash64("day", *RECORD_SCHEMA))).first()
    )
