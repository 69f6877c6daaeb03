import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.rows import INT_MAX, collect_dicts, entry, make_df, order, make_orders_df
from tillflow.menu import DEFAULT_MENU, MAX_MENU_ITEMS, Menu
from tillflow.operators.dashboard import item_popularity
from tillflow.operators.gold import describe_menu, widen_orders
from tillflow.schemas import MENU


def collect_widened_column(spark, orders, column, **options) -> list:
    return [
        row[column]
        for row in widen_orders(make_orders_df(spark, orders), **options).collect()
    ]


def test_gold_has_expected_columns_and_values(spark):
    gold_df = widen_orders(
        make_orders_df(spark, [order(amount=1, timestamp=1_700_000_000)])
    )
    assert gold_df.columns[:7] == [
        *("order_id", "table_id", "customer_per_order", "payment_mode"),
        *("Masala_Dosa_Q", "Masala_Dosa_P", "Idli_Q"),
    ]
    assert tuple(gold_df.first()) == (
        *(100_001, "T3", 2, "UPI"),
        *(2, 70, 0, 40, 0, 70, 0, 50, 0, 50, 0, 50, 0, 10, 3, 15, 0, 20, 0, 25),
        *(1, "2023-11-14 22:13:20"),
    )


def test_units_sum_exact_name_matches_and_are_zero_on_null_or_overflow(spark):
    cases = [
        ([entry("Coffee", 3), entry("Tea"), entry("Coffee", 4)], 7),
        ([entry("Coffee", -3)], -3),
        ([None, entry(None), entry("Coffee", 2)], 2),
        ([entry("Tea", None), entry("Coffee", 2)], 2),
        ([entry("coffee"), entry("Coffee ")], 0),
        ([entry("Coffee", 2), entry("Coffee", None)], 0),
        ([entry("Coffee", INT_MAX), entry("Coffee", 1), entry("Coffee", -5)], 0),
        (
            [entry("Coffee", -5), entry("Coffee", INT_MAX), entry("Coffee", 1)],
            INT_MAX - 4,
        ),
        ([], 0),
        (None, 0),
    ]
    assert collect_widened_column(
        spark, [order(items=items) for items, _ in cases], "Coffee_Q"
    ) == [n for _, n in cases]


def test_timestamps_are_formatted_in_configured_time_zone(spark):
    expected = {
        -1: "1969-12-31 23:59:59",
        1_700_000_000_000: "+55840-11-08 22:13:20",
        -62_167_219_201: "-0001-12-31 23:59:59",
        9 * 10**12: "+287168-08-24 16:00:00",
        9 * 10**12 + 1: None,
        -(2**63): None,
        None: None,
    }
    orders = [order(timestamp=seconds) for seconds in expected]
    assert collect_widened_column(spark, orders, "timestamp_standard") == list(
        expected.values()
    )
    local_times = collect_widened_column(
        spark,
        [order(timestamp=1_700_000_000)],
        "timestamp_standard",
        time_zone="Asia/Kolkata",
    )
    assert local_times == ["2023-11-15 03:43:20"]


def compute_expected_units(items: list, name: str) -> int:
    total = 0
    for quantity in (
        item["quantity"] for item in items if item and item["name"] == name
    ):
        if quantity is None or not -INT_MAX - 1 <= total + quantity <= INT_MAX:
            return 0
        total += quantity
    return total


entries = st.none() | st.builds(
    entry,
    st.sampled_from(["Tea", "Idli", "Idli Vada", "Lassi", "Pizza", None]),
    st.sampled_from([1, 2, 0, -1, INT_MAX, -INT_MAX, None]),
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(entries, max_size=6), min_size=20, max_size=40))
def test_units_match_reference_implementation(spark, item_lists):
    gold_rows = collect_dicts(
        widen_orders(
            make_orders_df(spark, [order(items=items) for items in item_lists])
        )
    )
    for item in DEFAULT_MENU:
        expected = [compute_expected_units(items, item.name) for items in item_lists]
        assert [row[item.quantity_column] for row in gold_rows] == expected


def test_item_names_support_special_characters(spark):
    name = "St. John's `special` {1}"
    menu = Menu.of({name: 5, "चाय": 7})
    gold_df = widen_orders(make_orders_df(spark, [order(items=[entry(name, 2)])]), menu)
    assert item_popularity(gold_df, menu).collect() == [
        (name, 2, 1, 1),
        ("चाय", 0, 0, 2),
    ]


@pytest.mark.parametrize("names", [("Tea", "TEA"), ("Cold Drink", "cold_drink"), ()])
def test_rejects_empty_menu_or_colliding_column_names(names):
    with pytest.raises(ValueError):
        Menu.of(dict.fromkeys(names, 10))


def test_rejects_oversized_menu_table(spark):
    rows = [
        {"name": f"Dish {n}", "pos": n, "price": 1} for n in range(MAX_MENU_ITEMS + 1)
    ]
    with pytest.raises(ValueError):
        Menu.from_table(make_df(spark, rows, MENU))


def test_menu_dimension_maps_to_gold_columns_despite_position_gaps(spark):
    rows = [
        {"name": "Cold Drink", "pos": 40, "price": 20},
        {"name": "Tea", "pos": 3, "price": 10},
    ]
    menu = Menu.from_table(make_df(spark, rows, MENU))
    columns = widen_orders(make_orders_df(spark, []), menu).columns
    dimension_rows = describe_menu(spark, menu).collect()
    assert [row.quantity_position for row in dimension_rows] == [5, 7]
    assert all(
        columns[row.quantity_position - 1] == row.quantity_column
        for row in dimension_rows
    )


def test_max_items_overrides_menu_size_limit():
    prices = {f"Dish {n}": 1 for n in range(MAX_MENU_ITEMS + 1)}
    assert (
        len(Menu.of(prices, max_items=1_000).with_prices({"Tea": 10}))
        == MAX_MENU_ITEMS + 2
    )
