import json
import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import to_multiset
from tests.rows import (
    MONDAY_EPOCH_SECONDS,
    entry,
    reopen_with_new_catalog,
    make_timestamp,
    local_path,
    delete_last_commit,
    order,
    record,
)
from tillflow import tables
from tillflow.functions.times import DAY
from tillflow.jobs.archive import RecordStores, archive_flow, rebuild_layers
from tillflow.jobs.polling import poll_dashboard
from tillflow.jobs.refresh import refresh_gold
from tillflow.menu import DEFAULT_MENU
from tillflow.operators.expectations import RuleCounts
from tillflow.operators.gold import widen_orders
from tillflow.plans.gold import gold_refresh
from tillflow.plans.ingestion import quarantine_repair, silver_backfill_merge
from tillflow.sources.datasets import read_orders
from tillflow.sources.topics import RecordFiles
from tillflow.sources.warehouse import Warehouse
from tillflow.streaming.flow import OrderFlow, write_bronze, write_gold
from tillflow.streaming.sinks import await_streams


@pytest.fixture
def topic(inbox) -> RecordFiles:
    return RecordFiles(str(inbox.folder("topic_records")))


def sizes(flow: OrderFlow) -> tuple:
    return tuple(flow.layer_sizes().first())


@pytest.mark.parametrize("archivable", [False, True])
def test_restarts_ingest_exactly_once_including_late_records(
    warehouse, inbox, topic, archivable
):
    def restart_flow() -> tuple:
        flow = OrderFlow(topic, warehouse, archivable=archivable)
        return flow.run(), sizes(flow)

    def make_report(passed: int, dropped: int) -> dict:
        return {
            "valid_json_parse": RuleCounts(passed, dropped),
            "valid_order_id": RuleCounts(passed, 0),
        }

    expiring_file = inbox.deliver(
        "topic_records", [record(order(), 0), record(order(), 1), record("ping", 2)]
    )
    assert restart_flow() == (make_report(2, 1), (3, 2, 2, 370))
    assert restart_flow() == (make_report(0, 0), (3, 2, 2, 370))

    expiring_file.unlink()
    late_file = inbox.deliver(
        "topic_records", [record(order(timestamp=0, amount=30), 9, make_timestamp(5))]
    )
    os.utime(late_file, (DAY, DAY))
    assert restart_flow() == (make_report(1, 0), (4, 3, 3, 400))

    for layer in (tables.BRONZE, tables.SILVER, tables.GOLD):
        delete_last_commit(warehouse.table(layer))
    assert restart_flow()[1] == (4, 3, 3, 400)


def test_rule_counts_accumulate_across_micro_batches(warehouse, inbox):
    for offset in range(0, 8, 2):
        inbox.deliver(
            "topic_records", [record(order(), offset), record(None, offset + 1)]
        )
    topic = RecordFiles(str(inbox.folder("topic_records")), max_files_per_batch=1)
    assert OrderFlow(topic, warehouse).run()["valid_json_parse"] == RuleCounts(4, 4)


def test_restart_ignores_missing_input_files(warehouse, inbox, topic):
    expiring_file = inbox.deliver("topic_records", [record(order(), 0)])
    # Corrupt the file so the first run fails after checkpointing it as part of the batch.
    expiring_file.write_text("made-up damage")
    with pytest.raises(StreamingQueryException):
        OrderFlow(topic, warehouse).run()
    expiring_file.unlink()
    inbox.deliver("topic_records", [record(order(), 1)])
    flow = OrderFlow(topic, warehouse)
    flow.run()
    assert sizes(flow) == (1, 1, 1, 185)


@pytest.mark.parametrize("archivable", [False, True])
def test_continuous_flow_writes_new_records_to_gold_until_stopped(
    spark, warehouse, inbox, topic, archivable
):
    for placeholder in inbox.folder("topic_records").iterdir():
        placeholder.unlink()
    flow = OrderFlow(topic, warehouse, archivable=archivable)

    def count_gold_input_rows() -> int:
        queries = [
            query for query in spark.streams.active if query.name == flow.gold.name
        ]
        return sum(
            progress.numInputRows
            for query in queries
            for progress in query.recentProgress
        )

    with ThreadPoolExecutor() as pool:
        future = pool.submit(flow.run, "200 milliseconds")
        try:
            for offset in range(2):
                inbox.deliver("topic_records", [record(order(), offset)])
                deadline = time.monotonic() + 120
                while (
                    count_gold_input_rows() <= offset
                    and not future.done()
                    and time.monotonic() < deadline
                ):
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert future.result(timeout=60)["valid_order_id"] == RuleCounts(2, 0)
    assert sizes(flow) == (2, 2, 2, 370)
    assert not spark.streams.active


def test_flow_resumes_in_new_catalog_with_orc_tables(spark, inbox, topic, tmp_path):
    for run in range(2):
        inbox.deliver("topic_records", [record(order(), run)])
        flow = OrderFlow(
            topic,
            Warehouse(spark, str(tmp_path / "my tables"), f"orc_flow_{run}", "orc"),
        )
        flow.run()
    assert sizes(flow) == (2, 2, 2, 370)
    assert all(file.endswith(".orc") for file in flow.gold.read().inputFiles())
    assert spark.catalog.getTable(flow.gold.name).description == tables.GOLD.comment


def test_flow_resumes_after_gold_refresh_with_new_menu(spark, warehouse, inbox, topic):
    menu = DEFAULT_MENU.with_prices({"Coffee": 18, "Upma": 45})
    time_zone = "Asia/Kolkata"
    inbox.deliver("topic_records", [record(order(items=[entry("Upma", 2)]), 0)])
    OrderFlow(topic, warehouse).run()
    with pytest.raises(ValueError, match="rebuild"):
        OrderFlow(topic, warehouse, menu, time_zone).run()

    gold_refresh(spark, str(inbox.path), warehouse, menu, time_zone)
    inbox.deliver("topic_records", [record(order(), 1)])
    flow = OrderFlow(topic, warehouse, menu, time_zone)
    flow.run()
    assert sizes(flow) == (2, 2, 2, 370)
    assert to_multiset(flow.gold.read()) == to_multiset(
        widen_orders(flow.silver.read(), menu, time_zone)
    )


def test_flow_rejects_price_or_time_zone_mismatch_with_gold(warehouse, inbox, topic):
    inbox.deliver("topic_records", [record(order(), 0)])
    OrderFlow(topic, warehouse).run()
    with pytest.raises(ValueError, match="changed: Coffee_P$"):
        OrderFlow(topic, warehouse, DEFAULT_MENU.with_prices({"Coffee": 18})).run()
    with pytest.raises(ValueError, match="changed: timestamp_standard$"):
        OrderFlow(topic, warehouse, time_zone="Asia/Kolkata").run()


def test_incremental_gold_matches_full_refresh_and_is_partitioned_by_day(
    spark, warehouse, inbox
):
    gold = warehouse.table(tables.GOLD_BY_DAY)
    for timestamps in (
        [MONDAY_EPOCH_SECONDS + DAY, None],
        [MONDAY_EPOCH_SECONDS, MONDAY_EPOCH_SECONDS + DAY, 2**63 - 1],
        [],
    ):
        inbox.deliver(
            "order_events", [order(timestamp=seconds) for seconds in timestamps]
        )
        await_streams(write_gold(inbox.stream("order_events"), gold))

    refreshed_gold = Warehouse.scratch(spark).table(tables.GOLD_BY_DAY)
    for _ in range(2):
        assert refresh_gold(
            read_orders(spark, str(inbox.path)), refreshed_gold
        ) == RuleCounts(5, 0)
    assert to_multiset(gold.read()) == to_multiset(refreshed_gold.read())
    assert spark.read.parquet((gold.files_of() / "day=2024-03-05").path).count() == 2


def test_flow_resumes_after_archiving_and_rebuilds_from_archive_and_bronze(
    spark, warehouse, inbox, topic
):
    inbox.deliver(
        "topic_records",
        [
            record(order(), n, make_timestamp(MONDAY_EPOCH_SECONDS + 10 * n * DAY))
            for n in range(3)
        ],
    )
    flow = OrderFlow(topic, warehouse, archivable=True)
    await_streams(flow.start_bronze())
    assert archive_flow(warehouse, keep_days=5) == 2
    inbox.deliver(
        "topic_records", [record(order(), 3, make_timestamp(MONDAY_EPOCH_SECONDS))]
    )
    flow.run()
    assert sizes(flow) == (2, 4, 4, 740)
    assert RecordStores.of(warehouse).read().count() == 4

    bronze_copy = Warehouse.scratch(spark).table(tables.BRONZE)
    await_streams(write_bronze(flow.bronze.stream(), bronze_copy))
    assert to_multiset(bronze_copy.read()) == to_multiset(
        flow.bronze.read().drop("day")
    )

    expected_silver = to_multiset(flow.silver.read())
    for table in (flow.silver, flow.gold):
        shutil.rmtree(local_path(table.home.path))
    rebuild_layers(warehouse)
    assert to_multiset(flow.silver.read()) == expected_silver
    inbox.deliver("topic_records", [record(order(), 4)])
    flow.run()
    assert sizes(flow) == (3, 5, 5, 925)


def test_rebuild_interrupted_before_gold_does_not_duplicate_orders(
    warehouse, inbox, topic, monkeypatch
):
    inbox.deliver("topic_records", [record(order(), 0)])
    flow = OrderFlow(topic, warehouse)
    flow.run()
    with monkeypatch.context() as patch:
        patch.setattr("tillflow.jobs.archive.rebuild_streamed_gold", lambda *_: None)
        rebuild_layers(warehouse)
    with pytest.raises(ValueError, match="needs a rebuild"):
        flow.run()
    rebuild_layers(warehouse)
    flow.run()
    assert sizes(flow) == (1, 1, 1, 185)


def test_polled_dashboard_counts_recovered_and_backfilled_orders_exactly_once(
    spark, warehouse, inbox, topic
):
    gold = reopen_with_new_catalog(warehouse).table(tables.GOLD)

    def run_flow_and_get_revenue() -> int:
        OrderFlow(topic, warehouse).run()
        return (
            poll_dashboard(gold, DEFAULT_MENU)
            .filter("panel = 'revenue'")
            .first()
            .revenue
        )

    with pytest.raises(FileNotFoundError):
        poll_dashboard(gold, DEFAULT_MENU)
    inbox.deliver(
        "topic_records",
        [record(order(amount=1), 0), record(json.dumps([order(amount=10)]), 1)],
    )
    inbox.deliver(
        "order_events", [order(amount=1), order(amount=10), order(amount=100)]
    )
    assert run_flow_and_get_revenue() == 1
    for repair, expected_revenue in (
        (quarantine_repair, 11),
        (silver_backfill_merge, 111),
    ):
        repair(spark, str(inbox.path), warehouse)
        repair(spark, str(inbox.path), warehouse)
        assert run_flow_and_get_revenue() == expected_revenue
    inbox.deliver("topic_records", [record(order(amount=1_000), 2)])
    assert run_flow_and_get_revenue() == 1_111
