"""Expressions over an order's line items and the gold table's per-item columns."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.menu import Menu, MenuItem


def quantity_columns(items: Column, menu: Menu) -> list[Column]:
    """Return one `<Item>_Q` column per menu item, summing the quantities of entries with that exact name.

    The result is 0 if no entry matches, a matching entry has a null quantity, or the running sum overflows.

    Higher-order array functions are interpreted and several times slower than generated code. Nearly all
    orders have unique item names and use a codegen lookup; only the rest fall back to `aggregate`.
    """
    names = items["name"]
    quantities = items["quantity"]
    has_unique_names = F.array_size(F.array_distinct(names)) == F.array_size(names)

    def get_quantity(name: str) -> Column:
        first_quantity = F.get(
            quantities, F.array_position(names, name).cast("int") - 1
        )
        matching_entries = F.filter(items, lambda entry: entry["name"] == name)
        summed_quantity = F.aggregate(matching_entries["quantity"], F.lit(0), F.try_add)
        return F.zeroifnull(
            F.when(has_unique_names, first_quantity).otherwise(summed_quantity)
        )

    return [get_quantity(item.name).alias(item.quantity_column) for item in menu]


def price_columns(menu: Menu) -> list[Column]:
    """Return one literal `<Item>_P` column per menu item with its list price, regardless of the price charged."""
    return [
        F.lit(item.price).alias(
            item.price_column, metadata={"comment": f"List price: {item.price}"}
        )
        for item in menu
    ]


def line_amount(quantity: Column, price: Column) -> Column:
    """Multiply quantity by price using 64-bit arithmetic. Return null if either is null."""
    return quantity.cast("bigint") * price


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum one or more columns pairwise, since chaining one addition per menu item would overflow the JVM stack."""
    columns = list(columns)
    mid = len(columns) // 2
    return (
        sum_columns(columns[:mid]) + sum_columns(columns[mid:]) if mid else columns[0]
    )


def sum_entries(items: Column, value_fn: Callable[[Column], Column]) -> Column:
    """Sum `value_fn` over an order's entries as a bigint: 0 if there are none, null on a null value or overflow."""
    entries = F.coalesce(items, F.array())
    return F.aggregate(
        entries,
        F.lit(0).cast("bigint"),
        lambda acc, entry: F.try_add(acc, value_fn(entry)),
    )


def menu_lookup(
    name: Column, menu: Menu, value_fn: Callable[[MenuItem], Column | int]
) -> Column:
    """Return `value_fn(item)` for the menu item with this exact name, or null if there is no match."""
    position = F.array_position(F.lit(menu.names), name).cast("int")
    return F.get(F.array(*(F.lit(value_fn(item)) for item in menu)), position - 1)


def explode_menu_items(
    menu: Menu, **value_fns: Callable[[MenuItem], Column | int]
) -> Column:
    """Explode each row into one row per menu item, with `name`, `pos` and a column per keyword argument.

    Aggregate before exploding, so that only the aggregated rows fan out.
    """

    def to_struct(item: MenuItem) -> Column:
        fields = {"name": item.name, "pos": item.pos} | {
            key: value_fn(item) for key, value_fn in value_fns.items()
        }
        return F.struct(*(F.lit(value).alias(key) for key, value in fields.items()))

    return F.inline(F.array(*map(to_struct, menu)))
