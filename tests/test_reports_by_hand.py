"""Test reports against manually calculated results, independent of the reference SQL."""

from datetime import date, datetime

from tests.comparing import to_multiset
from tests.rows import (
    MONDAY_EPOCH_SECONDS,
    change,
    entry,
    make_header,
    make_timestamp,
    make_line,
    order,
    record,
)
from tillflow.functions.times import DAY, HOUR
from tillflow.menu import DEFAULT_MENU
from tillflow.plans import audits, forms, sales, topic

MONDAY_DATE = date(2024, 3, 4)


def collect_plan_rows(plan, spark, inbox, *columns: str, **plan_kwargs) -> set[tuple]:
    rows = to_multiset(
        plan(spark, str(inbox.path), **plan_kwargs).select(*columns or ["*"])
    )
    assert rows.total() == len(rows)
    return set(rows)


def test_watermark_is_global_and_advances_on_future_timestamps(spark, inbox):
    times_and_amounts = [
        (2 * HOUR, 1),
        (0, 10),
        (365 * DAY, 100),
        (3 * HOUR, 1_000),
        (None, 10_000),
    ]
    records = [
        record(
            order(
                timestamp=None if seconds is None else MONDAY_EPOCH_SECONDS + seconds,
                amount=amount,
            ),
            0,
            make_timestamp(MONDAY_EPOCH_SECONDS + 3 * HOUR + n),
            record_partition=n,
        )
        for n, (seconds, amount) in enumerate(times_and_amounts)
    ]
    inbox.deliver("topic_records", records)
    losses = collect_plan_rows(
        topic.lateness_limit_losses, spark, inbox, limits=[HOUR, 7 * DAY]
    )
    assert losses == {(HOUR, 1, 10, 2, 1_010), (7 * DAY, 0, 0, 1, 1_000)}


def test_redeliveries_are_attributed_to_first_delivery_date(spark, inbox):
    arrivals = [
        (order(), 0),
        (order(), 60),
        (order(), DAY),
        (order(order_id=2), 0),
        (order(amount=1), 5),
    ]
    inbox.deliver(
        "topic_records",
        [
            record(event, offset, make_timestamp(MONDAY_EPOCH_SECONDS + delay))
            for offset, (event, delay) in enumerate(arrivals)
        ],
    )
    assert collect_plan_rows(topic.second_deliveries, spark, inbox) == {
        (MONDAY_DATE, 1, 2, 370, DAY)
    }


def test_invalid_event_times_are_classified_and_repaired(spark, inbox):
    timestamps = [
        MONDAY_EPOCH_SECONDS,
        None,
        (MONDAY_EPOCH_SECONDS + 2) * 1_000,
        MONDAY_EPOCH_SECONDS + DAY,
        7,
    ]
    inbox.deliver(
        "topic_records",
        [record(order(timestamp=ts), offset) for offset, ts in enumerate(timestamps)],
    )
    assert collect_plan_rows(
        topic.event_time_repair,
        spark,
        inbox,
        "record_offset",
        "fault",
        "repaired_timestamp",
    ) == {
        (1, "missing", MONDAY_EPOCH_SECONDS + 5),
        (2, "milliseconds", MONDAY_EPOCH_SECONDS + 2),
        (3, "ahead", MONDAY_EPOCH_SECONDS + 5),
        (4, "behind", MONDAY_EPOCH_SECONDS + 5),
    }


def test_lost_sales_sums_ordered_lines_of_unpublished_forms(spark, inbox):
    inbox.deliver("menu", map(vars, DEFAULT_MENU))
    inbox.deliver(
        "draft_orders",
        [
            make_header(1),
            make_header(2, table_id="Bar"),
            make_header(3),
            make_header(4),
        ],
    )
    lines = [
        (1, "Tea", "1"),
        (2, "Idli", "2"),
        (3, "Tea", "3"),
        (3, "Coffee", "-1"),
        (5, "Lassi", "2"),
    ]
    inbox.deliver("draft_lines", [make_line(*line) for line in lines])
    assert collect_plan_rows(forms.lost_sales, spark, inbox) == {
        ("invalid_domain", 1, 80),
        ("total_mismatch", 1, 30),
        ("empty_order", 1, 0),
        ("never_submitted", 1, 50),
    }


def test_rollout_lag_ends_at_last_sale_at_old_price(spark, inbox):
    inbox.deliver(
        "price_changes",
        [
            change(1, "Tea", 10, make_timestamp(0)),
            change(2, "Tea", 12, make_timestamp(MONDAY_EPOCH_SECONDS)),
        ],
    )
    tea_sales = [(-1, 1, 10), (60, 3, 10), (600, 2, 10), (900, 1, 12), (999, 1, 99)]
    orders = [
        order(
            timestamp=MONDAY_EPOCH_SECONDS + seconds, items=[entry("Tea", units, price)]
        )
        for seconds, units, price in tea_sales
    ]
    inbox.deliver("order_events", orders)
    assert collect_plan_rows(audits.price_rollout_lag, spark, inbox) == {
        ("Tea", datetime(2024, 3, 4), 10, 12, 4, 2, 600, 10)
    }


def test_net_revenue_excludes_duplicate_and_resent_orders(spark, inbox):
    duplicate = order(amount=1)
    original = order(amount=10, table_id="T4")
    resent = original | {"order_id": 2, "timestamp": MONDAY_EPOCH_SECONDS + 30}
    repeat_order = original | {"order_id": 3, "timestamp": MONDAY_EPOCH_SECONDS + HOUR}
    inbox.deliver(
        "order_events", [duplicate, duplicate, original, resent, repeat_order]
    )
    assert collect_plan_rows(audits.net_revenue_by_day, spark, inbox) == {
        (MONDAY_DATE, 32, 1, 10, 21)
    }


def test_counts_only_positive_integer_tips(spark, inbox):
    events = [
        order(amount=50, channel="kiosk", tip=tip) for tip in (20, 0, -3, "10")
    ] + [order(amount=None)]
    inbox.deliver(
        "topic_records", [record(event, offset) for offset, event in enumerate(events)]
    )
    march = date(2024, 3, 1)
    expected = {(march, "kiosk", 4, 200, 1, 20, 0.1), (march, None, 1, 0, 0, 0, None)}
    assert collect_plan_rows(sales.tips_by_channel, spark, inbox) == expected
