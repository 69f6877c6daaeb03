"""Menu configuration, which determines the gold table's columns and the prices of order form line items."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Query plans have a column per item and broadcast the menu, so guard against loading a huge table by mistake.
MAX_MENU_ITEMS = 500


@dataclass(frozen=True)
class MenuItem:
    """A menu item with its position on the menu and its list price in whole rupees."""

    name: str
    pos: int
    price: int

    @property
    def quantity_column(self) -> str:
        return self.name.replace(" ", "_") + "_Q"

    @property
    def price_column(self) -> str:
        return self.name.replace(" ", "_") + "_P"

    @property
    def units(self) -> Column:
        """The item's quantity column in the gold table."""
        return _quoted_col(self.quantity_column)

    @property
    def list_price(self) -> Column:
        """The item's price column in the gold table."""
        return _quoted_col(self.price_column)


def _quoted_col(column: str) -> Column:
    """Return a backtick-quoted column reference. Gold columns use item names, which may contain any character."""
    return F.col("`" + column.replace("`", "``") + "`")


@dataclass(frozen=True)
class Menu:
    """An ordered collection of menu items. Rejects more than `max_items` items and colliding gold column names."""

    items: tuple[MenuItem, ...]
    max_items: int = field(default=MAX_MENU_ITEMS, compare=False)

    def __post_init__(self) -> None:
        if not 1 <= len(self.items) <= self.max_items:
            raise ValueError(
                f"a menu holds 1 to {self.max_items} items, unless a higher limit is given"
            )
        column_counts = Counter(item.quantity_column.lower() for item in self.items)
        colliding = [
            item.name
            for item in self.items
            if column_counts[item.quantity_column.lower()] > 1
        ]
        if colliding:
            raise ValueError(
                f"the gold columns of these menu items collide: {colliding}"
            )

    @classmethod
    def of(cls, prices: Mapping[str, int], max_items: int = MAX_MENU_ITEMS) -> Menu:
        """Build a menu from names and prices, in the order given."""
        items = (
            MenuItem(name, pos, price)
            for pos, (name, price) in enumerate(prices.items())
        )
        return cls(tuple(items), max_items)

    @classmethod
    def from_table(cls, table: DataFrame, max_items: int = MAX_MENU_ITEMS) -> Menu:
        """Load a menu from a (name, pos, price) table. An oversized table is rejected rather than truncated."""
        rows = (
            table.select("name", "pos", "price")
            .orderBy("pos", "name")
            .take(max_items + 1)
        )
        return cls(tuple(MenuItem(*row) for row in rows), max_items)

    def __iter__(self) -> Iterator[MenuItem]:
        return iter(self.items)

    def __len__(self) -> int:
        return len(self.items)

    @property
    def names(self) -> list[str]:
        return [item.name for item in self.items]

    def with_prices(self, prices: Mapping[str, int]) -> Menu:
        """Return a copy with updated prices. New items are appended to the end of the menu."""
        return Menu.of(
            {item.name: item.price for item in self.items} | dict(prices),
            self.max_items,
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the menu as a DataFrame of (name, pos, price)."""
        rows = (
            F.struct(F.lit(item.name), F.lit(item.pos), F.lit(item.price))
            for item in self.items
        )
        return spark.tvf.inline(
            F.array(*rows).cast("array<struct<name:string,pos:bigint,price:int>>")
        )


# The restaurant's dishes and list prices, in menu order.
DEFAULT_MENU = Menu.of(
    {
        "Masala Dosa": 70,
        "Idli": 40,
        "Idli Vada": 70,
        "Poori": 50,
        "Chapati": 50,
        "Plain Dosa": 50,
        "Tea": 10,
        "Coffee": 15,
        "Cold Drink": 20,
        "Lassi": 25,
    }
)
