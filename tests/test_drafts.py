import itertools
import re
from fractions import Fraction

from pyspark.sql import functions as F

from tests.rows import (
    INT_MAX,
    MONDAY_EPOCH_SECONDS,
    collect_dicts,
    entry,
    make_df,
    make_header,
    make_timestamp,
    make_line,
)
from tillflow.functions.forms import derive_order_id, parse_quantity
from tillflow.functions.times import to_epoch_seconds
from tillflow.menu import DEFAULT_MENU
from tillflow.operators.drafts import compute_displayed_totals, validate_drafts
from tillflow.operators.outcomes import update_form_outcomes
from tillflow.schemas import DRAFT_LINE, DRAFT_ORDER, EVENT_SCHEMA


def read(spark, texts) -> list:
    df = make_df(spark, [{"text": text} for text in texts], {"text": "string"})
    return [row[0] for row in df.select(parse_quantity(F.col("text"))).collect()]


def make_forms(spark, *cases):
    """Build header and line DataFrames. Each case pairs header overrides with a list of (name, quantity) items."""
    headers = [
        make_header(draft_id, **overrides)
        for draft_id, (overrides, _) in enumerate(cases)
    ]
    lines = [
        make_line(draft_id, *item)
        for draft_id, (_, items) in enumerate(cases)
        for item in items
    ]
    return make_df(spark, headers, DRAFT_ORDER), make_df(spark, lines, DRAFT_LINE)


def test_parse_quantity_truncates_without_precision_loss(spark):
    expected = {
        None: 0,
        " 3 ": 3,
        "-2.9": -2,
        "0.99999999999999999999": 0,
        "2147483647.99999999999": INT_MAX,
        "-2147483648.5": -INT_MAX - 1,
        "21474836.47e2": INT_MAX,
        "0" * 500 + "7": 7,
        "0e999999999999999999999": 0,
        "5e-999999999999999999999": 0,
    }
    assert read(spark, expected) == list(expected.values())


def test_parse_quantity_returns_null_for_malformed_or_out_of_range_input(spark):
    malformed = [
        "",
        " ",
        ".",
        "-",
        "1 2",
        "1,5",
        "3f",
        "3d",
        "0x1",
        "NaN",
        "inf",
        "२",
        "\t3",
        "3\n",
        "1e",
        "e1",
    ]
    out_of_range = ["2147483648", "-2147483649", "1e10", "1" * 400, "1e" + "9" * 400]
    assert set(read(spark, malformed + out_of_range)) == {None}


def test_parse_quantity_matches_exact_arithmetic_for_all_short_strings(spark):
    def parse_exact(text: str) -> int | None:
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text):
            return None
        value = int(Fraction(text))
        return value if -INT_MAX - 1 <= value <= INT_MAX else None

    texts = [
        "".join(chars)
        for n in range(6)
        for chars in itertools.product("029.e-+ ", repeat=n)
    ]
    assert read(spark, texts) == list(map(parse_exact, texts))


def test_drafts_get_first_matching_reject_reason_and_lenient_total(spark):
    cases = [
        ({}, [("Coffee", "1"), ("Tea", "2"), ("Idli", "0")], None, 35),
        ({}, [("Tea", "2.5"), ("Idli", "-0.5")], None, 20),
        ({}, [], "empty_order", 0),
        ({}, [("Tea", None)], "empty_order", 0),
        ({}, [("Tea", "-1")], "empty_order", -10),
        ({}, [("Tea", "-1"), ("Coffee", "2")], "total_mismatch", 20),
        ({}, [("Tea", "abc"), ("Coffee", "-2")], "invalid_quantity", -30),
        ({}, [("tea", "0"), ("Coffee", "abc")], "invalid_domain", 0),
        ({}, [(None, "1"), ("Tea", "1")], "invalid_domain", 10),
        ({"payment_mode": "CHEQUE"}, [("Tea", "1")], "invalid_domain", 10),
        ({"table_id": ""}, [], "invalid_domain", 0),
    ]
    headers_df, lines_df = make_forms(spark, *(case[:2] for case in cases))
    validated = (
        validate_drafts(headers_df, lines_df, DEFAULT_MENU)
        .orderBy("draft_id")
        .collect()
    )
    totals = (
        compute_displayed_totals(headers_df, lines_df, DEFAULT_MENU)
        .orderBy("draft_id")
        .collect()
    )
    assert [(a.reject_reason, b.draft_total) for a, b in zip(validated, totals)] == [
        case[2:] for case in cases
    ]


def test_out_of_range_values_are_flagged_but_accepted(spark):
    headers_df, lines_df = make_forms(
        spark,
        ({"customer_per_order": 10}, [("Tea", "50"), ("Idli", "50")]),
        ({"customer_per_order": 11}, [("Tea", "30"), ("Tea", "21")]),
    )
    validated_df = validate_drafts(headers_df, lines_df, DEFAULT_MENU).orderBy(
        "draft_id"
    )
    results = validated_df.select(
        "reject_reason", "party_flag", "quantity_flag"
    ).collect()
    assert list(map(tuple, results)) == [(None, False, False), (None, True, True)]


def test_event_has_defaults_and_one_entry_per_item_in_menu_order(spark):
    null_fields = dict.fromkeys(["table_id", "customer_per_order", "payment_mode"])
    items = [("Coffee", "1"), ("Tea", "1"), ("Idli", "0"), ("Tea", "2")]
    headers_df, lines_df = make_forms(
        spark,
        (null_fields | {"at": make_timestamp(MONDAY_EPOCH_SECONDS, 999_999)}, items),
        ({}, []),
    )
    events_df = (
        update_form_outcomes(headers_df, lines_df, None, DEFAULT_MENU)
        .filter("is_due")
        .select(*EVENT_SCHEMA)
    )
    assert collect_dicts(events_df.drop("order_id")) == [
        {
            "table_id": "T1",
            "customer_per_order": 1,
            "payment_mode": "CASH",
            "items": [entry("Tea", 3, 10), entry("Coffee", 1, 15)],
            "amount": 45,
            "timestamp": MONDAY_EPOCH_SECONDS,
        }
    ]


def test_order_ids_are_distributed_across_six_digit_range(spark):
    order_id = derive_order_id(F.col("id"))
    keys_df = spark.range(-5_000, 5_000)
    min_id, max_id, distinct_count = keys_df.agg(
        F.min(order_id), F.max(order_id), F.count_distinct(order_id)
    ).first()
    assert (
        100_000 <= min_id < 110_000
        and 990_000 < max_id <= 999_999
        and distinct_count > 9_900
    )


def test_event_times_are_rounded_down_and_default_to_now(spark):
    pre_epoch_df = make_df(
        spark, [{"at": make_timestamp(-1, 500_000)}], {"at": "timestamp"}
    )
    explicit_ts, default_ts, current_ts = pre_epoch_df.select(
        to_epoch_seconds(F.col("at")), to_epoch_seconds(), F.unix_timestamp()
    ).first()
    assert explicit_ts == -1 and default_ts == current_ts
