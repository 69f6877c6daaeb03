from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import to_multiset
from tests.rows import (
    MONDAY_EPOCH_SECONDS,
    make_df,
    reopen_with_new_catalog,
    make_timestamp,
    order,
    make_orders_df,
    record,
    make_records_df,
)
from tillflow import tables
from tillflow.functions.times import DAY
from tillflow.jobs.archive import (
    ArchiveMismatchError,
    RecordStores,
    archive_old_records,
)
from tillflow.jobs.backfill import backfill_silver
from tillflow.operators.parsing import with_arrival_day
from tillflow.schemas import RECORD_SCHEMA


def test_partial_then_repeated_backfill_inserts_only_missing_occurrences(
    spark, warehouse
):
    silver = warehouse.table(tables.SILVER_BACKFILLED)
    existing_orders = [
        order(),
        order(items=[]),
        order(timestamp=None),
        order(timestamp=None),
    ]
    silver.append(
        make_orders_df(spark, existing_orders).withColumn("origin", F.lit("stored"))
    )
    replay_payloads = [
        order(),
        order(),
        order(),
        order(items=None),
        order(timestamp=None),
        "ping",
    ]
    for payloads in (replay_payloads[:2], replay_payloads, replay_payloads):
        backfill_silver(make_records_df(spark, payloads), silver)
    inserted_df = silver.read().filter("origin = 'replay'").drop("origin")
    assert to_multiset(inserted_df) == to_multiset(
        make_orders_df(spark, [order(), order(), order(items=None)])
    )
    assert silver.read().count() == len(existing_orders) + 3


def make_records_for_days(spark, days: list[int], first_offset: int = 0):
    rows = [
        record(
            order(), first_offset + n, make_timestamp(MONDAY_EPOCH_SECONDS + day * DAY)
        )
        for n, day in enumerate(days)
    ]
    return with_arrival_day(make_df(spark, rows, RECORD_SCHEMA))


@pytest.fixture
def stores(spark, warehouse):
    bronze = warehouse.table(tables.BRONZE_BY_DAY)
    archive = warehouse.table(tables.BRONZE_ARCHIVE)
    bronze.append(make_records_for_days(spark, [0, 0, 1, 31]).repartition(4))
    return bronze, archive


def offsets(table) -> list[int]:
    return sorted(row.record_offset for row in table.read().collect())


def test_archiving_preserves_rows_compacts_partitions_and_is_idempotent(stores):
    bronze, archive = stores
    original_rows = to_multiset(bronze.read())
    assert archive_old_records(bronze, archive, 30) == 2
    assert archive_old_records(bronze, archive, 30) == 0
    assert to_multiset(bronze.read()) + to_multiset(archive.read()) == original_rows
    assert Counter(file.split("/")[-3] for file in archive.read().inputFiles()) == {
        "day=2024-03-04": 1
    }


def test_bronze_excludes_archived_partitions_in_new_catalog(warehouse, stores):
    archive_old_records(*stores, 30)
    assert offsets(reopen_with_new_catalog(warehouse).table(tables.BRONZE_BY_DAY)) == [
        2,
        3,
    ]


def test_archiving_handles_interrupted_copy_and_late_record_without_duplicates(
    spark, stores
):
    bronze, archive = stores
    archive.append(make_records_for_days(spark, [0]))
    assert offsets(RecordStores(bronze, archive)) == [0, 1, 2, 3]
    archive_old_records(bronze, archive, 30)
    bronze.append(make_records_for_days(spark, [0], first_offset=9))
    assert (offsets(archive), offsets(bronze)) == ([0, 1], [2, 3, 9])
    archive_old_records(bronze, archive, 30)
    assert (offsets(archive), offsets(bronze)) == ([0, 1, 9], [2, 3])


def test_bronze_retains_records_when_archive_write_is_incomplete(stores, monkeypatch):
    bronze, archive = stores
    original_append = archive.append
    monkeypatch.setattr(
        archive, "append", lambda df: original_append(df.filter("record_offset > 0"))
    )
    with pytest.raises(ArchiveMismatchError):
        archive_old_records(bronze, archive, 30)
    assert offsets(bronze) == [0, 1, 2, 3]


def test_increasing_retention_does_not_restore_archived_partitions(spark, stores):
    bronze, archive = stores
    archive_old_records(bronze, archive, 5)
    bronze.append(make_records_for_days(spark, [0], first_offset=9))
    archive_old_records(bronze, archive, 30)
    assert (offsets(archive), offsets(bronze)) == ([0, 1, 2, 9], [3])
