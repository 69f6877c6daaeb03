"""Small synthetic datasets covering edge cases: nulls, duplicates, ties, overflow and malformed payloads."""

import json
import random

from tests.rows import (
    INT_MAX,
    MONDAY_EPOCH_SECONDS,
    change,
    entry,
    make_header,
    make_timestamp,
    make_line,
    order,
    record,
)
from tillflow.functions.times import DAY
from tillflow.menu import DEFAULT_MENU

_EDGE_CASE_NAMES = [
    "tea",
    " Coffee",
    "Lasssi",
    "Tea 🌶",
    "Ragi Crêpe",
    "Millet Upma",
    "",
    None,
]
_NAMES = DEFAULT_MENU.names * 3 + _EDGE_CASE_NAMES
_QUANTITIES = [1, 1, 1, 1, 2, 2, 3, 50, 51, 0, -2, INT_MAX, None]
_EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    899,
    -1,
    253_402_300_799,
    253_402_300_800,
    9 * 10**12,
    9 * 10**12 + 1,
    2**63 - 1,
]
_GAP_SECONDS = [
    0,
    0,
    1,
    59,
    60,
    120,
    121,
    900,
    1_799,
    1_800,
    2_699,
    2_700,
    3_600,
    DAY,
    7 * DAY,
]
_QUANTITY_STRINGS = [
    "1",
    "1",
    "2",
    "2",
    "3",
    "30",
    "0",
    None,
    "-1",
    " 3",
    "2.5",
    ".5",
    "1e1",
    "2147483647",
    "",
    "2x",
]


def generate_edge_case_datasets(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    orders = _generate_orders(rng)
    headers, lines = _generate_forms(rng)
    datasets = {
        "order_events": orders[:450],
        "topic_records": _generate_records(rng, orders[300:] + orders[440:460]),
        "draft_orders": headers,
        "draft_lines": lines,
        "menu": [
            {"name": item.name, "pos": item.pos, "price": item.price}
            for item in DEFAULT_MENU
        ],
        "price_changes": _generate_price_changes(rng, orders),
    }
    for rows in datasets.values():
        rng.shuffle(rows)
    return datasets


def _generate_orders(rng: random.Random) -> list[dict]:
    orders = [order(**dict.fromkeys(order().keys() - {"order_id"}))]
    now = MONDAY_EPOCH_SECONDS - 60 * DAY
    while len(orders) < 750:
        now += rng.choices(_GAP_SECONDS, weights=[8] * 13 + [3, 1])[0]
        items = [
            entry(
                rng.choice(_NAMES),
                rng.choice(_QUANTITIES),
                rng.choice([10, 15, 70, None]),
            )
            for _ in range(rng.randint(1, 5))
        ]
        new_order = order(
            order_id=rng.choice([417_000, rng.randint(100_000, 100_200)]),
            table_id=rng.choice(["T1", "T1", "T1", "T10", "t1", "T1 ", "", None]),
            customer_per_order=rng.choice([1, 2, 10, 0, 11, None]),
            payment_mode=rng.choice(["CASH", "CARD", "UPI", "upi", "null", "", None]),
            items=rng.choice([items] * 8 + [[*items, None], [], None]),
            amount=rng.choice(
                [10, 10, 15, 70, 185, 0, -5, 70_000, INT_MAX, -INT_MAX - 1, None]
            ),
            timestamp=rng.choice(_EDGE_CASE_TIMESTAMPS) if rng.random() < 0.08 else now,
        )
        resent_order = orders[-1] | {
            "order_id": rng.randint(100_000, 100_003),
            "timestamp": now,
        }
        orders.append(
            rng.choice(
                [
                    new_order,
                    new_order,
                    new_order,
                    resent_order,
                    resent_order,
                    orders[-1],
                ]
            )
        )
    return orders


def _generate_records(rng: random.Random, orders: list[dict]) -> list[dict]:
    next_offsets = {
        ("orders", 0): 2**32 - 100,
        ("orders", 1): 0,
        ("orders", 2): 7,
        ("takeaway", 0): 0,
    }
    records, now = [], MONDAY_EPOCH_SECONDS
    for event in orders:
        event_json = json.dumps(event)
        payload_variants = [
            None,
            " \n",
            b"\xff\xfe",
            "ping",
            event_json[: rng.randrange(len(event_json))],
            f"[{event_json}]",
            f"[{event_json}, {event_json}]",
            json.dumps(event_json),
            event_json.replace("order_id", "ORDER_ID"),
            event_json.replace('"', "'"),
            event_json + " ok",
            event_json.encode().replace(b"Tea", b"T\xeaa"),
            event
            | {"order_id": rng.choice([None, "100001", "A-1", 100_001.0, 1.5, 2**31])},
            event
            | {
                "amount": "12",
                "table_id": 7,
                "tip": rng.choice([5, 7.5, "10"]),
                "note": 'say "hi"',
            },
            event
            | {
                "items": "Tea",
                "replaces": {"order_id": 1, "tip": 3},
                "parcel": True,
                "channel": None,
            },
            event
            | {
                "items": rng.choice(
                    [[1, entry("Tea")], [entry("Tea"), "x"], [[1], entry("Tea")]]
                )
            },
            event
            | {
                "tip": rng.choice([0, 5, 20, -3]),
                "channel": rng.choice(["kiosk", "waiter"]),
            },
        ]
        if 10**9 < (event["timestamp"] or 0) < 10**10:
            now = event["timestamp"]
        arrival_time = make_timestamp(
            now + rng.choice([-1, 0, 0, 59, 60, 3_599, 3_600, DAY]),
            rng.choice([0, 999_999]),
        )
        topic, partition = topic_partition = rng.choice(list(next_offsets))
        next_offsets[topic_partition] += rng.choice([1] * 12 + [2, 70_000])
        payload = rng.choice(payload_variants) if rng.random() < 0.4 else event
        offset = next_offsets[topic_partition]
        records.append(
            record(
                payload, offset, arrival_time, topic=topic, record_partition=partition
            )
        )
    return records


def _generate_forms(rng: random.Random) -> tuple[list[dict], list[dict]]:
    headers, lines, now = [], [], MONDAY_EPOCH_SECONDS - 7_200
    for draft_id in range(2**40, 2**40 + 250):
        now += rng.choice(_GAP_SECONDS[:-2])
        micros = rng.choice([0, 0, 1])
        fields = {
            "till_id": rng.choice([1, 1, 1, 2, None]),
            "table_id": rng.choice(["T1", "T2", "T10", "T10", None, None, "t1"]),
            "customer_per_order": rng.choice([1, 10, 0, 11, None]),
            "payment_mode": rng.choice(["CASH", "CARD", "UPI", "UPI", None, None, ""]),
        }
        if rng.random() < 0.9:
            headers.append(make_header(draft_id, make_timestamp(now, micros), **fields))
        for _ in range(rng.randint(0, 4)):
            name = rng.choice(["Tea", "Idli", "Lassi"] * 7 + ["tea", None])
            entered_at = rng.choice(
                [
                    None,
                    *(
                        make_timestamp(now - age)
                        for age in (-1, 0, 60, 60, 1_800, 1_801)
                    ),
                ]
            )
            lines += [
                make_line(
                    draft_id, name, rng.choice(_QUANTITY_STRINGS), entered_at=entered_at
                )
            ] * rng.choice([1, 1, 2])
    return headers, lines


def _generate_price_changes(rng: random.Random, orders: list[dict]) -> list[dict]:
    typical_timestamps = [
        event["timestamp"]
        for event in orders
        if 10**9 < (event["timestamp"] or 0) < 10**10
    ]
    change_timestamps = rng.sample(typical_timestamps, 9)
    return [
        change(
            change_id,
            rng.choice(["Tea", "Coffee", "Idli", "Lassi", "Ragi Crêpe"]),
            rng.choice([10, 10, 15, 70, 0, None]),
            make_timestamp(rng.choice(change_timestamps), rng.choice([0, 0, 1, 2])),
        )
        for change_id in range(60)
    ]
