"""Test that streaming tables produce the same results regardless of batching, late data or replays."""

from collections import Counter
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tests.awkward import generate_edge_case_datasets
from tests.comparing import assert_matches_sql, to_multiset
from tests.rows import (
    MONDAY_EPOCH_SECONDS,
    change,
    entry,
    make_header,
    make_timestamp,
    make_line,
    delete_last_commit,
    order,
    record,
)
from tillflow import tables
from tillflow.functions.times import DAY
from tillflow.menu import DEFAULT_MENU
from tillflow.operators.parsing import parse_orders
from tillflow.plans import ingestion_sql, live_sql
from tillflow.sources.datasets import read_price_changes, read_records
from tillflow.sources.storage import Folder
from tillflow.sources.warehouse import Table
from tillflow.streaming import monitors, prices, summaries
from tillflow.streaming.duplicates import write_deduplicated_orders
from tillflow.streaming.flow import write_silver
from tillflow.streaming.kitchen import track_kitchen_tickets
from tillflow.streaming.quarantine import land_quarantine, repair_quarantine
from tillflow.streaming.sinks import await_streams
from tillflow.streaming.tills import track_till_sessions

DATA = generate_edge_case_datasets()


def land_distinct(records, table):
    return write_deduplicated_orders(parse_orders(records), table)


RECORD_JOBS = {
    tables.DASHBOARD: (
        partial(monitors.track_dashboard, menu=DEFAULT_MENU),
        live_sql.LIVE_DASHBOARD,
    ),
    tables.TABLE_STATUS: (monitors.track_table_status, live_sql.LIVE_TABLE_STATUS),
    tables.REVENUE_PER_MINUTE: (
        summaries.track_revenue_per_minute,
        live_sql.LIVE_REVENUE_PER_MINUTE,
    ),
    tables.TRENDING_ITEMS: (
        partial(summaries.track_trending_items, menu=DEFAULT_MENU),
        live_sql.LIVE_TRENDING_ITEMS,
    ),
    tables.DAILY_SUMMARY: (
        summaries.track_daily_summary,
        live_sql.LIVE_DAILY_SUMMARY_UPSERT,
    ),
    tables.QUALITY_LOG: (
        summaries.track_quality,
        f"SELECT day, rule_name, checked, passed FROM ({ingestion_sql.EXPECTATION_METRICS})",
    ),
    tables.SILVER_DISTINCT: (land_distinct, live_sql.LIVE_DUPLICATE_REMOVAL),
    tables.QUARANTINE: (land_quarantine, ingestion_sql.PAYLOAD_QUARANTINE),
}


@pytest.fixture
def check_in_pieces(inbox, warehouse, awkward_dir):
    def check(spec, datasets, start_stream, sql) -> None:
        """Restart the job for each third of the shuffled input and compare the result with the reference SQL.

        The first batch's input files are deleted after processing, and the second batch is replayed.
        """
        for batch_index in range(3):
            files = [
                inbox.deliver(name, DATA[name][batch_index::3]) for name in datasets
            ]
            table = warehouse.table(spec)
            await_streams(start_stream(table))
            if batch_index == 0:
                for file in files:
                    file.unlink()
            if batch_index == 1:
                delete_last_commit(table)
        assert_matches_sql(read_without_partition_columns(table), sql, awkward_dir)

    return check


def read_without_partition_columns(table: Table):
    return table.read().drop(*table.spec.partition_columns)


@pytest.mark.parametrize("spec", RECORD_JOBS, ids=lambda spec: spec.name)
def test_record_jobs_match_reference_sql(inbox, check_in_pieces, spec):
    job, sql = RECORD_JOBS[spec]
    check_in_pieces(
        spec, ["topic_records"], partial(job, inbox.stream("topic_records")), sql
    )


def test_price_alerts(spark, inbox, check_in_pieces, awkward_dir):
    read_changes = partial(read_price_changes, spark, str(awkward_dir))
    start_stream = partial(
        prices.track_price_alerts,
        inbox.stream("topic_records"),
        read_changes=read_changes,
    )
    check_in_pieces(
        tables.PRICE_ALERTS, ["topic_records"], start_stream, live_sql.LIVE_PRICE_ALERTS
    )


def test_running_alert_stream_picks_up_price_changes(spark, inbox, warehouse):
    alerts = warehouse.table(tables.PRICE_ALERTS)
    read_changes = partial(read_price_changes, spark, str(inbox.path))
    inbox.deliver("price_changes", [change(1, "Tea", 10, make_timestamp(0))])
    stream = prices.track_price_alerts(
        inbox.stream("topic_records"), alerts, read_changes, "100 milliseconds"
    )
    try:
        stream.query.processAllAvailable()
        inbox.deliver(
            "price_changes",
            [change(2, "Tea", 12, make_timestamp(MONDAY_EPOCH_SECONDS))],
        )
        inbox.deliver(
            "topic_records",
            [record(order(items=[entry("Tea", 1, n)]), n) for n in (10, 12)],
        )
        # Wait twice: the first call may return after a trigger that listed the directory before the file arrived.
        stream.query.processAllAvailable()
        stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    assert to_multiset(alerts.read().select("charged_price", "due_price")) == Counter(
        [(10, 12)]
    )


def test_price_history(inbox, warehouse, check_in_pieces):
    price_log = warehouse.table(tables.PRICE_LOG)
    start_stream = partial(
        prices.track_price_history, inbox.stream("price_changes"), price_log
    )
    check_in_pieces(
        tables.PRICE_HISTORY,
        ["price_changes"],
        start_stream,
        live_sql.PRICE_HISTORY_MERGE,
    )


def test_till_sessions(inbox, check_in_pieces):
    start_stream = partial(track_till_sessions, inbox.stream("draft_orders"))
    check_in_pieces(
        tables.TILL_SESSIONS,
        ["draft_orders"],
        start_stream,
        live_sql.LIVE_TILL_SESSIONS,
    )


def test_kitchen_tickets(inbox, warehouse, check_in_pieces):
    datasets = ["draft_orders", "draft_lines"]
    join_buffer = warehouse.table(tables.KITCHEN_WAITING)
    start_stream = partial(
        track_kitchen_tickets, *map(inbox.stream, datasets), join_buffer
    )
    check_in_pieces(
        tables.KITCHEN_TICKETS, datasets, start_stream, live_sql.LIVE_KITCHEN_TICKETS
    )


def test_silver_recovered_and_unrepaired_counts_reconcile_with_input(
    spark, inbox, warehouse
):
    specs = (
        tables.SILVER,
        tables.QUARANTINE,
        tables.SILVER_RECOVERED,
        tables.QUARANTINE_UNREPAIRED,
    )
    silver, quarantine, recovered, unrepaired = map(warehouse.table, specs)
    records_df = inbox.stream("topic_records")
    for batch in (DATA["topic_records"][:200], DATA["topic_records"][200:], []):
        inbox.deliver("topic_records", batch)
        await_streams(
            write_silver(records_df, silver), land_quarantine(records_df, quarantine)
        )
        await_streams(*repair_quarantine(quarantine, recovered, unrepaired))
    assert_matches_sql(recovered.read(), ingestion_sql.QUARANTINE_REPAIR, inbox.path)
    output_count = sum(
        table.read().count() for table in (silver, recovered, unrepaired)
    )
    assert output_count == read_records(spark, str(inbox.path)).count()


def test_late_draft_merges_sessions_across_midnight(inbox, warehouse):
    table = warehouse.table(tables.TILL_SESSIONS)
    for time_offsets, expected_count in (([-900, 900], 2), ([0], 1), ([], 1)):
        inbox.deliver(
            "draft_orders",
            [
                make_header(seconds, make_timestamp(MONDAY_EPOCH_SECONDS + seconds))
                for seconds in time_offsets
            ],
        )
        await_streams(track_till_sessions(inbox.stream("draft_orders"), table))
        assert table.read().count() == expected_count
    assert to_multiset(table.read().select("drafts", "guests")) == Counter([(3, 6)])


def test_late_draft_extends_multi_day_session_and_writes_only_affected_partitions(
    inbox, warehouse
):
    table = warehouse.table(tables.TILL_SESSIONS)

    def ingest_and_list_files(time_offsets: list[int]) -> set[str]:
        inbox.deliver(
            "draft_orders",
            [
                make_header(seconds, make_timestamp(MONDAY_EPOCH_SECONDS + seconds))
                for seconds in time_offsets
            ],
        )
        await_streams(track_till_sessions(inbox.stream("draft_orders"), table))
        return set(table.read().inputFiles())

    session_times = list(range(7_200, 3 * DAY + 7_200, 1_500))
    files_before = ingest_and_list_files([*session_times, 5 * DAY + 7_200])
    files_after = ingest_and_list_files([7_000, 9 * DAY])
    assert sorted(row.drafts for row in table.read().collect()) == [
        1,
        1,
        len(session_times) + 1,
    ]
    assert {file.split("/")[-3] for file in files_after - files_before} == {
        "last_day=2024-03-07",
        "last_day=2024-03-13",
    }


@pytest.mark.parametrize("first", ["draft_orders", "draft_lines"])
def test_line_joins_header_across_midnight_regardless_of_arrival_order(
    inbox, warehouse, first
):
    rows = {
        "draft_orders": make_header(1, make_timestamp(MONDAY_EPOCH_SECONDS + 1_799)),
        "draft_lines": make_line(
            1, "Tea", "2", entered_at=make_timestamp(MONDAY_EPOCH_SECONDS - 1)
        ),
    }
    join_buffer = warehouse.table(tables.KITCHEN_WAITING)
    tickets = warehouse.table(tables.KITCHEN_TICKETS)
    for expected_count, dataset in enumerate(sorted(rows, key=first.__ne__)):
        inbox.deliver(dataset, [rows[dataset]])
        await_streams(
            track_kitchen_tickets(*map(inbox.stream, rows), join_buffer, tickets)
        )
        assert tickets.read().count() == expected_count


def test_late_price_change_restores_previously_redundant_change(inbox, warehouse):
    price_log = warehouse.table(tables.PRICE_LOG)
    history = warehouse.table(tables.PRICE_HISTORY)
    on_time_changes = [
        change(1, "Tea", 10, make_timestamp(100)),
        change(2, "Tea", 10, make_timestamp(300)),
    ]
    for batch, expected in (
        (on_time_changes, [10]),
        ([change(3, "Tea", 12, make_timestamp(200))], [10, 12, 10]),
    ):
        inbox.deliver("price_changes", batch)
        await_streams(
            prices.track_price_history(
                inbox.stream("price_changes"), price_log, history
            )
        )
        assert [
            row.price for row in history.read().orderBy("valid_from").collect()
        ] == expected


@pytest.mark.parametrize(
    "failing_step",
    [(DataFrameWriter, "save"), (Table, "replace"), (Folder, "write_text")],
)
def test_crash_during_merge_causes_no_data_loss_or_duplicates(
    inbox, warehouse, monkeypatch, failing_step
):
    def run_job():
        table = warehouse.table(tables.REVENUE_PER_MINUTE)
        await_streams(
            summaries.track_revenue_per_minute(inbox.stream("topic_records"), table)
        )
        return table

    monkeypatch.setattr(
        summaries, "track_summary", partial(summaries.track_summary, fold_every=2)
    )

    def simulate_crash(*_, **__) -> None:
        raise OSError("made-up crash")

    inbox.deliver("topic_records", [record(order(), 0)])
    run_job()
    inbox.deliver(
        "topic_records", [record(order(timestamp=MONDAY_EPOCH_SECONDS + 60), 1)]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(*failing_step, simulate_crash)
        run_job()
    delete_last_commit(run_job())
    assert to_multiset(read_without_partition_columns(run_job())) == Counter(
        [(MONDAY_EPOCH_SECONDS, 1, 185), (MONDAY_EPOCH_SECONDS + 60, 1, 185)]
    )
