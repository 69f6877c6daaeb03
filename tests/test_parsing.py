import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Observation

from tests.comparing import to_multiset
from tests.rows import (
    INT_MAX,
    collect_dicts,
    entry,
    order,
    make_orders_df,
    make_records_df,
)
from tillflow.operators.expectations import Expectation, expect_or_drop
from tillflow.operators.parsing import encode_orders, parse_orders
from tillflow.plans.forms import event_replay
from tillflow.schemas import EVENT_SCHEMA, EXTENDED_EVENT_SCHEMA, event_fields
from tillflow.sources.datasets import read_orders

# The payloads in this module are synthetic and intentionally malformed.
ORDER_JSON = json.dumps(order())


def parsed(spark, *payloads, fields=EVENT_SCHEMA) -> list[dict]:
    return collect_dicts(parse_orders(make_records_df(spark, payloads), fields))


def test_drops_payloads_without_integer_id(spark):
    non_objects = [
        None,
        "",
        "  ",
        "ping",
        "42",
        "null",
        b"\x00\xff",
        f"[{ORDER_JSON}]",
        json.dumps(ORDER_JSON),
    ]
    invalid_ids = [
        order(order_id=value)
        for value in (None, "100001", 100_001.0, INT_MAX + 1, True, [1])
    ]
    misplaced_ids = [
        ORDER_JSON.replace("order_id", "ORDER_ID"),
        {"replaces": {"order_id": 1}},
        {},
    ]
    assert parsed(spark, *non_objects, *invalid_ids, *misplaced_ids) == []


def test_drops_truncated_payloads_regardless_of_selected_fields(spark):
    malformed = [ORDER_JSON[:length] for length in range(len(ORDER_JSON))]
    malformed.append(ORDER_JSON.replace('"quantity": 2', '"quantity": 2x'))
    for fields in (
        EVENT_SCHEMA,
        event_fields(),
        event_fields("items"),
        event_fields("table_id", "timestamp"),
    ):
        assert parsed(spark, *malformed, fields=fields) == []


def test_ignores_formatting_unknown_keys_and_trailing_text(spark):
    variants = [
        json.dumps(order(), indent=2, sort_keys=True),
        ORDER_JSON.replace('"', "'"),
        ORDER_JSON + " ok",
        order(
            replaces={"order_id": 5, "amount": 0},
            note='"amount": 1}',
            _flagged_text="x",
        ),
    ]
    assert parsed(spark, *variants) == [order()] * len(variants)


def test_type_mismatch_nulls_only_the_affected_field(spark):
    cases = [
        (order(amount=185.0), order(amount=None)),
        (order(customer_per_order="2"), order(customer_per_order=None)),
        (order(timestamp=2**63), order(timestamp=None)),
        (
            order(table_id=7, payment_mode=True),
            order(table_id="7", payment_mode="true"),
        ),
        (order(items="Tea"), order(items=None)),
        (order(items=entry("Tea")), order(items=None)),
        (
            order(items=[entry("Tea", "4"), None]),
            order(items=[entry("Tea", None), None]),
        ),
        (order(items=[]), order(items=[])),
        ({"order_id": -1}, dict.fromkeys(EVENT_SCHEMA) | {"order_id": -1}),
    ]
    payloads, expected = zip(*cases)
    assert parsed(spark, *payloads) == list(expected)


def test_invalid_utf8_becomes_replacement_character(spark):
    assert parsed(spark, ORDER_JSON.encode().replace(b"T3", b"T\xea3")) == [
        order(table_id="T�3")
    ]


def test_extended_schema_fields_follow_same_parsing_rules(spark):
    note = "long " * 10_000
    payloads = order(tip=5, channel="kiosk", note=note), order(
        tip=7.5, Channel="x", replaces={"note": "y"}
    )
    assert parsed(spark, *payloads, fields=EXTENDED_EVENT_SCHEMA) == [
        order(tip=5, channel="kiosk", note=note),
        order(tip=None, channel=None, note=None),
    ]


def test_expectation_counts_null_condition_as_failed(spark):
    observation = Observation()
    orders_df = make_orders_df(spark, [order(amount=amount) for amount in (5, 0, None)])
    valid_df = expect_or_drop(orders_df, Expectation("paid", "amount > 0"), observation)
    assert [row.amount for row in valid_df.collect()] == [5]
    assert observation.get == {"passed": 1, "dropped": 2}


integers = st.none() | st.integers(-INT_MAX - 1, INT_MAX)
texts = st.none() | st.text()
events = st.builds(
    order,
    table_id=texts,
    customer_per_order=integers,
    payment_mode=texts,
    items=st.none() | st.lists(st.none() | st.builds(entry, texts, integers, integers)),
    amount=integers,
    timestamp=st.none() | st.integers(-(2**63), 2**63 - 1),
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(events, min_size=5, max_size=20))
def test_encode_parse_round_trip(spark, orders):
    payloads_df = encode_orders(make_orders_df(spark, orders)).toDF("record_value")
    assert [json.loads(row.record_value) for row in payloads_df.collect()] == orders
    assert collect_dicts(parse_orders(payloads_df)) == orders


def test_replayed_events_match_stored_events(spark, data_dir):
    replayed_df = event_replay(spark, str(data_dir))
    assert to_multiset(replayed_df.drop("payload")) == to_multiset(
        read_orders(spark, str(data_dir))
    )
    for row in collect_dicts(replayed_df):
        payload = row.pop("payload")
        assert "\n" not in payload and json.loads(payload) == row


def test_invalid_array_element_nulls_items_without_dropping_order(spark):
    tea = {"name": "Tea", "quantity": 2, "price": 10}
    payloads = [
        order(items=items) for items in ([1, tea], [tea, "x"], [[1], tea], [None, tea])
    ]
    actual = collect_dicts(parse_orders(make_records_df(spark, payloads)))
    assert actual == [order(items=None)] * 3 + [order(items=[None, tea])]
