import json

from tests.rows import INT_MAX, collect_dicts, order, make_records_df
from tillflow.operators.drift import explode_top_level_fields
from tillflow.operators.quarantine import (
    get_unrecoverable_records,
    get_dropped_records,
    recover_orders,
)
from tillflow.schemas import EVENT_SCHEMA

# The payloads in this module are synthetic and intentionally malformed.
ORDER_JSON = json.dumps(order())


def with_id(written: str) -> str:
    return ORDER_JSON.replace("100001", written)


def test_dropped_records_get_first_matching_reason(spark):
    truncated = [ORDER_JSON[:-1], ORDER_JSON.partition(' 2, "price')[0]]
    misplaced_ids = [
        ORDER_JSON.replace("order_id", "ORDER_ID"),
        "{'a': {'order_id': 1}} ok",
    ]
    mistyped_ids = ['"100001"', '""', "100001.0", "3000000000", "false", "{}"]
    payloads_by_reason = {
        "no_payload": [None, "", " \t\r\n"],
        "not_object": ["\x0b", "null", "42", f"[{ORDER_JSON}]", *truncated, b"\xff"],
        "id_missing": ["{}", with_id("null"), *misplaced_ids],
        "id_mistyped": [with_id(raw_id) for raw_id in mistyped_ids],
    }
    payloads = [payload for group in payloads_by_reason.values() for payload in group]
    dropped_df = get_dropped_records(
        make_records_df(spark, [*payloads, ORDER_JSON, order(amount="x")])
    )
    expected_reasons = [
        reason for reason, group in payloads_by_reason.items() for _ in group
    ]
    assert [row.reason for row in dropped_df.collect()] == expected_reasons


def test_recovers_wrapped_payloads_and_misformatted_ids(spark):
    expected_ids = {
        f" [ {ORDER_JSON} ] ": 100_001,
        json.dumps(ORDER_JSON): 100_001,
        json.dumps(with_id('"7"')): 7,
        f"[{with_id('12345678.000')}]": 12_345_678,
        with_id('"0000000000000042"'): 42,
        with_id("-5.0"): -5,
        with_id("0.0"): 0,
        with_id("100000.0"): 100_000,
        with_id("8." + "0" * 60): 8,
        with_id(f"{INT_MAX}.0"): INT_MAX,
        with_id('null, "ORDER_ID": "9"'): 9,
        ORDER_JSON.replace("order_id", "ORDER_ID").replace('"', "'"): 100_001,
    }
    dropped_df = get_dropped_records(make_records_df(spark, expected_ids))
    assert collect_dicts(recover_orders(dropped_df).select(*EVENT_SCHEMA)) == [
        order(order_id=n) for n in expected_ids.values()
    ]
    assert get_unrecoverable_records(dropped_df).isEmpty()


def test_unrecoverable_records_stay_in_quarantine(spark):
    invalid_ids = [
        '"-5"',
        '"5.0"',
        '" 5"',
        '""',
        '"२"',
        "1e5",
        "1.0e0",
        "5.5",
        "2147483648",
        "true",
    ]
    invalid_ids.append("5." + "0" * 60 + "1")
    wrapped_payloads = [
        f"[{ORDER_JSON}, {ORDER_JSON}]",
        f"[[{ORDER_JSON}]]",
        f"[{ORDER_JSON}",
        json.dumps([ORDER_JSON]),
        json.dumps(f"[{ORDER_JSON}]"),
    ]
    other_payloads = [
        None,
        "[]",
        "[null]",
        with_id('"7"')[:-1],
        json.dumps(ORDER_JSON[:-1]),
        with_id('"x", "ORDER_ID": 9'),
    ]
    payloads = [*map(with_id, invalid_ids), *wrapped_payloads, *other_payloads]
    dropped_df = get_dropped_records(make_records_df(spark, payloads))
    assert recover_orders(dropped_df).collect() == []
    assert get_unrecoverable_records(dropped_df).count() == len(payloads)


def test_recovery_does_not_repair_non_id_fields(spark):
    dropped_df = get_dropped_records(
        make_records_df(spark, [order(order_id="5", amount="185")])
    )
    assert collect_dicts(recover_orders(dropped_df).select(*EVENT_SCHEMA)) == [
        order(order_id=5, amount=None)
    ]


def collect_field_types(spark, *payloads) -> list[tuple[str, str]]:
    fields_df = explode_top_level_fields(make_records_df(spark, payloads))
    return [(row.field_name, row.json_type) for row in fields_df.collect()]


def test_field_profiling_distinguishes_all_json_types(spark):
    values_by_type = {
        "null": ["null"],
        "boolean": ["true", "false"],
        "integer": ["0", "-7", "9" * 60],
        "fraction": ["1.0", "1e2", "-0.5", "1e999"],
        "string": ['"10"', '"null"', '"[1]"', '""', "'true'", '"\\"quoted\\""'],
        "array": ["[]", '["a", 1]'],
        "object": ["{}", '{"a": 1, "a": 2}'],
    }
    payloads = [
        f'{{"key": {value}}} trailing'
        for values in values_by_type.values()
        for value in values
    ]
    assert collect_field_types(spark, *payloads) == [
        ("key", json_type)
        for json_type, values in values_by_type.items()
        for _ in values
    ]


def test_field_profiling_preserves_key_names_and_deduplicates_keys(spark):
    unusual_keys_json = (
        r"""{"": 1, " a": 1, "A": 1, "it's": 1, "say \" ": 1, "x' y": 1}"""
    )
    assert [key for key, _ in collect_field_types(spark, unusual_keys_json)] == [
        "",
        " a",
        "A",
        "it's",
        'say " ',
        "x' y",
    ]
    assert collect_field_types(spark, '{"a": 1, "b": {"c": 1}, "a": "x"}') == [
        ("b", "object"),
        ("a", "string"),
    ]


def test_field_profiling_skips_non_object_and_truncated_payloads(spark):
    assert (
        collect_field_types(
            spark,
            None,
            "{}",
            f"[{ORDER_JSON}]",
            *(ORDER_JSON[:length] for length in range(len(ORDER_JSON))),
        )
        == []
    )
