"""Test that forms are published exactly once in any arrival order, and that cost scales with batch size."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_datasets
from tests.comparing import assert_matches_sql, to_multiset
from tests.rows import (
    MONDAY_EPOCH_SECONDS,
    collect_dicts,
    entry,
    make_header,
    make_timestamp,
    make_line,
    delete_last_commit,
    order,
    record,
)
from tests.work import ExecutionMetrics
from tillflow import tables
from tillflow.menu import DEFAULT_MENU
from tillflow.operators.drafts import REJECT_REASONS
from tillflow.operators.parsing import parse_orders, parse_records
from tillflow.plans import forms, forms_sql, live
from tillflow.schemas import EVENT_SCHEMA, PUBLISHED_EVENT_SCHEMA
from tillflow.sources.topics import RecordFiles


@pytest.fixture(autouse=True)
def menu(inbox) -> None:
    inbox.deliver("menu", map(vars, DEFAULT_MENU))


@pytest.fixture
def topic(tmp_path) -> RecordFiles:
    return RecordFiles(str(tmp_path / "topic"))


def test_outcomes_are_independent_of_batch_boundaries(
    spark, inbox, warehouse, awkward_dir, topic
):
    datasets = generate_edge_case_datasets()
    events = [
        (row["submitted_at"], "draft_orders", row) for row in datasets["draft_orders"]
    ]
    events += [
        (row["entered_at"] or make_timestamp(-(10**9)), "draft_lines", row)
        for row in datasets["draft_lines"]
    ]
    timestamps = sorted({ts for ts, *_ in events})
    for batch_index in range(4):
        batch_timestamps = timestamps[
            len(timestamps)
            * batch_index
            // 4 : len(timestamps)
            * (batch_index + 1)
            // 4
        ]
        for dataset in ("draft_orders", "draft_lines"):
            inbox.deliver(
                dataset,
                [
                    row
                    for ts, name, row in events
                    if name == dataset and ts in batch_timestamps
                ],
            )
        outcomes_df = forms.live_order_publishing(
            spark, str(inbox.path), warehouse, topic=topic
        )
        if batch_index == 1:
            delete_last_commit(warehouse.table(tables.FORM_OUTCOMES))
    assert_matches_sql(
        outcomes_df.drop("order_id"), forms_sql.LIVE_FORM_OUTCOMES, awkward_dir
    )
    assert {row.status for row in outcomes_df.collect()} == {
        "published",
        *REJECT_REASONS,
    }
    published_df = outcomes_df.filter("status = 'published'").select(*EVENT_SCHEMA)
    assert to_multiset(
        parse_records(topic.read(spark), PUBLISHED_EVENT_SCHEMA)
    ) == to_multiset(published_df)


def test_lines_can_arrive_before_or_after_header(spark, inbox, warehouse, topic):
    def process_batch(headers: list[dict], lines: list[dict]) -> list[tuple]:
        inbox.deliver("draft_orders", headers)
        inbox.deliver("draft_lines", lines)
        outcomes_df = forms.live_order_publishing(
            spark, str(inbox.path), warehouse, topic=topic
        )
        return sorted(
            map(
                tuple,
                outcomes_df.select(
                    "draft_id", "status", "amount", "timestamp", "late_lines"
                ).collect(),
            )
        )

    second_batch_ts = make_timestamp(MONDAY_EPOCH_SECONDS + 5)
    third_batch_ts = make_timestamp(MONDAY_EPOCH_SECONDS + 9)
    early_lines = [make_line(2, "Tea", "1"), make_line(3, "Tea", "-1")]
    assert process_batch([make_header(1)], early_lines) == [
        (1, "empty_order", None, None, None)
    ]
    process_batch(
        [make_header(2, second_batch_ts), make_header(3, second_batch_ts)],
        [make_line(n, "Tea", "2", entered_at=second_batch_ts) for n in (1, 2, 3)],
    )
    assert process_batch(
        [], [make_line(1, "Pizza", "1", entered_at=third_batch_ts)]
    ) == [
        (1, "published", 20, MONDAY_EPOCH_SECONDS + 5, 1),
        (2, "published", 30, MONDAY_EPOCH_SECONDS + 5, 0),
        (3, "total_mismatch", None, None, None),
    ]
    assert to_multiset(parse_orders(topic.read(spark)).select("amount")) == Counter(
        [(20,), (30,)]
    )


def test_batches_from_different_publishers_are_not_deduplicated(spark, inbox, topic):
    inbox.deliver("draft_orders", [make_header(1)])
    inbox.deliver("draft_lines", [make_line(1, "Tea", "2")])
    for _ in range(2):
        forms.order_publishing(spark, str(inbox.path), topic=topic)
    assert topic.read(spark).count() == 2


def test_publish_failure_does_not_lose_orders(
    spark, inbox, warehouse, topic, monkeypatch
):
    def fail_publish(*_) -> None:
        raise OSError("made-up crash")

    inbox.deliver("draft_orders", [make_header(1)])
    assert forms.order_publishing(
        spark, str(inbox.path), warehouse, topic=topic
    ).isEmpty()
    inbox.deliver("draft_lines", [make_line(1, "Tea", "2")])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(RecordFiles, "publish", fail_publish)
        forms.order_publishing(spark, str(inbox.path), warehouse, topic=topic)
    forms.order_publishing(spark, str(inbox.path), warehouse, topic=topic)
    assert collect_dicts(parse_orders(topic.read(spark)).select("items")) == [
        {"items": [entry("Tea", 2, 10)]}
    ]


@pytest.mark.parametrize(
    "plan",
    [
        forms.live_order_publishing,
        live.live_kitchen_tickets,
        live.live_duplicate_removal,
    ],
)
def test_single_row_batch_avoids_full_scan_of_large_day(spark, inbox, warehouse, plan):
    def deliver_batch(ids: range) -> None:
        inbox.deliver(
            "draft_orders",
            [make_header(n, make_timestamp(MONDAY_EPOCH_SECONDS + n)) for n in ids],
        )
        inbox.deliver(
            "draft_lines",
            [
                make_line(
                    n, "Tea", "1", entered_at=make_timestamp(MONDAY_EPOCH_SECONDS + n)
                )
                for n in ids
            ],
        )
        inbox.deliver(
            "topic_records",
            [record(order(timestamp=MONDAY_EPOCH_SECONDS + n), n) for n in ids],
        )

    deliver_batch(range(0, 60_000, 2))
    plan(spark, str(inbox.path), warehouse)
    deliver_batch(range(30_001, 30_002))
    metrics = ExecutionMetrics(spark)
    result_df = plan(spark, str(inbox.path), warehouse)
    assert metrics.rows_read() < 3_000 and metrics.rows_shuffled() < 100
    assert result_df.count() == 30_001
