"""Test that compaction merges batch directories, preserves rows and lets the streaming job resume."""

import pytest

from tests.comparing import to_multiset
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
from tillflow.cli import main
from tillflow.jobs.compaction import compact
from tillflow.menu import DEFAULT_MENU
from tillflow.plans import forms, live


@pytest.mark.parametrize(
    ("plan", "spec"),
    [
        (live.live_duplicate_removal, tables.SILVER_DISTINCT),
        (forms.live_order_publishing, tables.FORM_OUTCOMES),
        (live.live_kitchen_tickets, tables.KITCHEN_TICKETS),
    ],
    ids=["duplicates", "publishing", "kitchen"],
)
def test_replaying_last_batch_after_compaction_is_idempotent(
    spark, inbox, warehouse, plan, spec
):
    def run_batch(batch_id: int):
        inbox.deliver(
            "draft_orders",
            [make_header(batch_id, make_timestamp(MONDAY_EPOCH_SECONDS + batch_id))],
        )
        inbox.deliver(
            "draft_lines",
            [
                make_line(
                    batch_id,
                    "Tea",
                    "1",
                    entered_at=make_timestamp(MONDAY_EPOCH_SECONDS + batch_id),
                )
            ],
        )
        inbox.deliver(
            "topic_records",
            [
                record(order(timestamp=MONDAY_EPOCH_SECONDS + n), 10 * batch_id + n)
                for n in {0, batch_id}
            ],
        )
        return to_multiset(plan(spark, str(inbox.path), warehouse))

    inbox.deliver("menu", map(vars, DEFAULT_MENU))
    *_, before = map(run_batch, range(3))
    table = warehouse.table(spec)
    delete_last_commit(table)
    main(
        [
            "compact",
            "--warehouse",
            warehouse.root.path,
            "--namespace",
            warehouse.namespace,
        ]
    )
    assert sorted(row.batch_id for row in table.stored().collect()) == [1, 1, 2]
    assert not compact(table)
    after = run_batch(3)
    assert before < after and after.total() == 4


def test_till_session_continues_after_compaction(spark, inbox, warehouse):
    def run_batch(draft_id: int) -> list[int]:
        inbox.deliver(
            "draft_orders",
            [make_header(draft_id, make_timestamp(MONDAY_EPOCH_SECONDS + draft_id))],
        )
        return [
            row.drafts
            for row in live.live_till_sessions(
                spark, str(inbox.path), warehouse
            ).collect()
        ]

    assert list(map(run_batch, range(3))) == [[1], [2], [3]]
    table = warehouse.table(tables.TILL_SESSIONS)
    delete_last_commit(table)
    assert compact(table)
    assert run_batch(3) == [4]


def test_price_alerts_are_not_duplicated_after_compaction(spark, inbox, warehouse):
    def run_batch(price: int) -> list[int]:
        inbox.deliver(
            "topic_records", [record(order(items=[entry("Tea", 1, price)]), price)]
        )
        return sorted(
            row.charged_price
            for row in live.live_price_alerts(
                spark, str(inbox.path), warehouse
            ).collect()
        )

    inbox.deliver("price_changes", [change(1, "Tea", 10, make_timestamp(0))])
    assert list(map(run_batch, (11, 12, 13))) == [[11], [11, 12], [11, 12, 13]]
    table = warehouse.table(tables.PRICE_ALERTS)
    delete_last_commit(table)
    assert compact(table)
    assert run_batch(14) == [11, 12, 13, 14]


def test_concurrent_append_aborts_compaction_without_data_loss(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(tables.PRICE_ALERTS)
    original_rebuilding = table.rebuilding

    def rebuild_with_concurrent_append():
        table.append(spark.range(1), 3)
        return original_rebuilding()

    for batch_id in range(3):
        table.append(spark.range(1), batch_id)
    monkeypatch.setattr(table, "rebuilding", rebuild_with_concurrent_append)
    with pytest.raises(ValueError, match="still being written"):
        compact(table)
    assert table.read().count() == 4


def test_compaction_skips_missing_tables_and_rejects_streaming_sources(warehouse):
    assert not compact(warehouse.table(tables.FORM_OUTCOMES))
    with pytest.raises(ValueError, match="cannot be compacted"):
        compact(warehouse.table(tables.SILVER))
