"""Market basket analysis for set meals, combo offers and menu planning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import tables
from tillflow.operators import baskets
from tillflow.operators.gold import widen_orders
from tillflow.rules import DEFAULT_RULES
from tillflow.sources.datasets import DataSource, read_menu, read_orders, stream_dataset
from tillflow.sources.warehouse import Warehouse, resolve_warehouse
from tillflow.streaming.sinks import await_streams
from tillflow.streaming.summaries import track_basket_sketches


def item_pairs(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute co-occurrence counts and lift for item pairs, including off-menu items."""
    return baskets.count_dish_pairs(read_orders(spark, data))


def top_baskets(spark: SparkSession, data: DataSource, places: int = 10) -> DataFrame:
    """Return the most frequent baskets for each party size, as candidates for set meals."""
    menu = read_menu(spark, data)
    gold_df = widen_orders(read_orders(spark, data), menu)
    valid_party_df = gold_df.filter(
        F.col("customer_per_order").between(*DEFAULT_RULES.party_range)
    )
    orders_df = valid_party_df.withColumnRenamed("customer_per_order", "party_size")
    return baskets.top_baskets(orders_df, menu, "party_size", places)


def frequent_item_sets(
    spark: SparkSession, data: DataSource, min_percent: float = 1
) -> DataFrame:
    """Return the menu itemsets of any size whose support is at least `min_percent` percent."""
    label_col = baskets.format_itemset("items").alias("item_set")
    size_col = F.size("items").alias("set_size")
    return _find_frequent_itemsets(spark, data, min_percent).select(
        label_col, size_col, "orders", "support"
    )


def combo_rules(
    spark: SparkSession,
    data: DataSource,
    min_percent: float = 1,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Derive association rules from frequent itemsets, for combo offers."""
    return baskets.derive_association_rules(
        _find_frequent_itemsets(spark, data, min_percent), min_confidence
    )


def menu_reach(spark: SparkSession, data: DataSource) -> DataFrame:
    """Rank menu items greedily by incremental reach: the orders that no higher-ranked item covers."""
    menu = read_menu(spark, data)
    gold_df = widen_orders(read_orders(spark, data), menu)
    return baskets.rank_items_by_reach(baskets.count_baskets(gold_df, menu), menu)


def approx_distinct_baskets(
    spark: SparkSession, data: DataSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate distinct basket counts per day, per month and overall from stored daily sketches."""
    sketch_table = resolve_warehouse(spark, warehouse).table(tables.BASKET_SKETCHES)
    menu = read_menu(spark, data)
    await_streams(
        track_basket_sketches(
            stream_dataset(spark, data, "order_events"), sketch_table, menu
        )
    )
    return baskets.estimate_distinct_baskets(sketch_table.read())


def _find_frequent_itemsets(
    spark: SparkSession, data: DataSource, min_percent: float
) -> DataFrame:
    menu = read_menu(spark, data)
    gold_df = widen_orders(read_orders(spark, data), menu)
    return baskets.find_frequent_itemsets(
        baskets.count_baskets(gold_df, menu), menu, min_percent
    )
