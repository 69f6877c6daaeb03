"""Test operators that bucket rows by block or time slot against pure-Python reference implementations."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import to_multiset
from tests.rows import (
    MONDAY_EPOCH_SECONDS,
    change,
    make_df,
    make_timestamp,
    order,
    make_orders_df,
)
from tillflow.operators.copies import resent_orders
from tillflow.operators.multisets import repeat_rows
from tillflow.operators.order_values import exact_percentiles, revenue_deciles
from tillflow.operators.ordering import (
    merge_sessions,
    aggregate_time_slots,
    with_running_aggregates,
)
from tillflow.operators.prices import with_effective_price
from tillflow.schemas import PRICE_CHANGE


def test_running_sums_span_blocks_and_handle_null_keys(spark):
    rng = random.Random(1)
    rows = [
        {"key": key, "n": n, "value": rng.randint(-9, 9)}
        for key in ("a", None)
        for n in rng.sample(range(-200, 200), 60)
    ]
    df = make_df(spark, rows, {"key": "string", "n": "int", "value": "int"})
    df = df.withColumn("block", F.shiftright("n", 3))
    result = with_running_aggregates(
        df, ["key"], "block", "n", {"value": F.sum("value")}
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        partition_rows = [other for other in rows if other["key"] == row.key]
        preceding_values = [
            other["value"] for other in partition_rows if other["n"] < row.n
        ]
        assert row.value_before == (sum(preceding_values) if preceding_values else None)
        assert row.value_overall == sum(other["value"] for other in partition_rows)


@pytest.mark.parametrize("gap", [1, 7, 10])
def test_time_slot_sessionization_matches_row_level_reference(spark, gap):
    times = sorted(random.Random(gap).choices(range(-400, 400), k=150))
    expected_sessions = [[times[0]]]
    for time in times[1:]:
        if time - expected_sessions[-1][-1] >= gap:
            expected_sessions.append([])
        expected_sessions[-1].append(time)

    schema = dict.fromkeys(("key", "time", "n"), "int")
    events_df = make_df(
        spark, [{"key": 1, "time": time, "n": 1} for time in times], schema
    )
    aggregations = {"n": F.sum("n")}
    sessions_df = merge_sessions(
        aggregate_time_slots(events_df, ["key"], F.col("time"), gap, aggregations),
        ["key"],
        gap,
        aggregations,
    )
    assert to_multiset(sessions_df) == Counter(
        (1, session[0], session[-1], len(session)) for session in expected_sessions
    )


@pytest.mark.parametrize(
    "amounts",
    [[], [5], [7, 7, 7], [5, -5], [3] * 25 + [70_000, 1, 1], [*range(-40, 61)]],
)
def test_deciles_and_percentiles_handle_small_inputs_and_ties(spark, amounts):
    orders_df = make_orders_df(
        spark, [order(amount=amount) for amount in [*amounts, None]]
    )
    amounts_by_decile: dict[int, list[int]] = {}
    for rank, amount in enumerate(sorted(amounts, reverse=True)):
        amounts_by_decile.setdefault(1 + 10 * rank // len(amounts), []).append(amount)
    deciles_df = revenue_deciles(orders_df).drop("cumulative_share")
    expected_deciles = [
        (decile, len(values), min(values), max(values), sum(values))
        for decile, values in amounts_by_decile.items()
    ]
    assert to_multiset(deciles_df) == Counter(expected_deciles)

    percentiles_df = exact_percentiles(orders_df, ["table_id"], (50, 99)).select(
        "p50", "p99"
    )
    ranks = [math.ceil(percentile * len(amounts) / 100) for percentile in (50, 99)]
    expected_percentiles = (
        [tuple(sorted(amounts)[nearest_rank - 1] for nearest_rank in ranks)]
        if amounts
        else []
    )
    assert to_multiset(percentiles_df) == Counter(expected_percentiles)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_effective_price_uses_latest_change_as_of_sale_time(spark, max_broadcast_bytes):
    rng = random.Random(2)
    changes = [
        change(
            n,
            rng.choice("aab"),
            rng.choice([1, 2, 3, None]),
            make_timestamp(rng.randint(-30, 30), n % 3),
        )
        for n in range(120)
    ]
    sales = [
        {"name": name, "timestamp": seconds}
        for name in "abc"
        for seconds in range(-35, 36)
    ]

    def get_expected_price(name: str, seconds: int) -> int | None:
        sold_at = make_timestamp(seconds)
        eligible_changes = [
            row
            for row in changes
            if row["name"] == name and row["effective_at"] <= sold_at
        ]
        latest_change = max(
            eligible_changes,
            key=lambda row: (row["effective_at"], row["change_id"]),
            default={},
        )
        return latest_change.get("price")

    sales_df = make_df(spark, sales, {"name": "string", "timestamp": "bigint"})
    priced_df = with_effective_price(
        sales_df, make_df(spark, changes, PRICE_CHANGE), max_broadcast_bytes
    )
    matched_sales = [tuple(sale.values()) for sale in sales if sale["name"] != "c"]
    assert to_multiset(priced_df) == Counter(
        (*sale, get_expected_price(*sale)) for sale in matched_sales
    )


def test_resent_order_chain_has_inclusive_max_gap_and_counts_distinct_ids(spark):
    events = [(1, 0), (5, 0), (3, 0), (3, 1), (1, 121), (9, 241), (7, 362), (7, 363)]
    orders = [
        order(order_id=order_id, timestamp=MONDAY_EPOCH_SECONDS + seconds)
        for order_id, seconds in events
    ]
    chains_df = resent_orders(
        make_orders_df(spark, [*orders, order(order_id=2, items=[])]), 120
    )
    assert to_multiset(chains_df) == Counter(
        [
            (
                "T3",
                "UPI",
                185,
                MONDAY_EPOCH_SECONDS,
                MONDAY_EPOCH_SECONDS + 241,
                6,
                4,
                555,
            )
        ]
    )


def test_repeat_rows_produces_exact_counts_across_chunks(spark):
    repeated_df = repeat_rows(spark.range(-2, 14), F.col("id"), chunk=4)
    assert to_multiset(repeated_df) == Counter({(n,): n for n in range(1, 14)})
