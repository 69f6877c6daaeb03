import random
from collections import Counter
from itertools import combinations

import pytest

from tests.comparing import to_multiset
from tests.rows import entry, order, make_orders_df
from tillflow.menu import DEFAULT_MENU, Menu
from tillflow.operators.baskets import (
    count_baskets,
    count_dish_pairs,
    find_frequent_itemsets,
    rank_items_by_reach,
)
from tillflow.operators.entries import find_off_menu_items
from tillflow.operators.gold import widen_orders


def compute_basket_counts(spark, baskets, menu=DEFAULT_MENU):
    orders = [order(items=[entry(name) for name in names]) for names in baskets]
    return count_baskets(widen_orders(make_orders_df(spark, orders), menu), menu)


@pytest.mark.parametrize("items_per_pass", [3, 10])
def test_frequent_itemsets_match_brute_force(spark, items_per_pass):
    rng = random.Random(3)
    baskets = [
        [name for name in DEFAULT_MENU.names if rng.random() < 0.35] or ["Tea"]
        for _ in range(200)
    ]
    subset_counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 11)
        for subset in combinations(basket, size)
    )
    itemsets_df = find_frequent_itemsets(
        compute_basket_counts(spark, [*baskets, [], ["Pizza"]]),
        DEFAULT_MENU,
        2,
        items_per_pass,
    )
    assert to_multiset(itemsets_df) == Counter(
        (subset, n, n / 200) for subset, n in subset_counts.items() if n >= 4
    )


def test_large_basket_does_not_cause_combinatorial_explosion(spark):
    menu = Menu.of({f"Dish {n}": 10 for n in range(40)})
    baskets = [menu.names] + [["Dish 3", "Dish 38"]] * 9
    itemsets_df = find_frequent_itemsets(
        compute_basket_counts(spark, baskets, menu), menu, 50
    ).select("items")
    assert set(to_multiset(itemsets_df)) == {
        (("Dish 3",),),
        (("Dish 38",),),
        (("Dish 3", "Dish 38"),),
    }


def test_ranks_items_by_incremental_reach_and_breaks_ties_by_menu_order(spark):
    baskets = [["Tea", "Coffee"]] * 3 + [["Lassi"]]
    ranked = (
        rank_items_by_reach(compute_basket_counts(spark, baskets), DEFAULT_MENU)
        .orderBy("pick_no")
        .collect()
    )
    assert len(ranked) == len(DEFAULT_MENU)
    assert ranked[:3] == [
        (1, "Tea", 3, 0.75),
        (2, "Lassi", 1, 1.0),
        (3, "Masala Dosa", 0, 1.0),
    ]


def test_pair_counts_for_large_baskets_match_brute_force(spark):
    dishes = [f"Dish {n:02}" for n in range(60)]
    baskets = [dishes, dishes, dishes[::-3], dishes[50:], ["Dish 07"]]
    orders = [
        order(items=[*map(entry, names * 2), None, entry("Tea", 0)])
        for names in baskets
    ]
    expected = Counter(
        pair for names in baskets for pair in combinations(sorted(names), 2)
    )
    assert {
        row[:2]: row.together
        for row in count_dish_pairs(make_orders_df(spark, orders)).collect()
    } == expected


def test_off_menu_matching_measures_edit_distance_in_code_points(spark):
    expected = {
        "  TEA ": ("Tea", 0),
        "Tea 🌶": ("Tea", 2),
        "Idli Va": ("Idli Vada", 2),
        "Pizza": (None, None),
    }
    orders_df = make_orders_df(
        spark, [order(items=[entry(name) for name in [*expected, "Tea", None]])]
    )
    matches = find_off_menu_items(orders_df, DEFAULT_MENU).collect()
    assert {row.name: (row.likely_item, row.distance) for row in matches} == expected
