"""Market basket analysis of dishes that are ordered together.

Many orders have the same basket, so each calculation first aggregates orders into distinct baskets with a count.
Any later row fan-out then applies to those baskets rather than to individual orders.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.aggregates import orders_and_revenue, total
from tillflow.menu import Menu
from tillflow.operators.skew import find_hot_keys_from_counts, join_salted
from tillflow.sources.scratch import materialize

# Menu items processed per itemset mining pass. Each basket yields at most 2^10 subsets of them.
_ITEMS_PER_PASS = 10

# Chunk size used to split pair generation for a large basket across tasks.
_DISHES_PER_TASK = 64

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
_SKETCH_BITS = 14


def count_baskets(gold: DataFrame, menu: Menu, by: Sequence[str] = ()) -> DataFrame:
    """Count `orders` per non-empty `basket` (the menu items with positive units, in menu order).

    The counts, overall or per group, are materialized because every caller reads them more than once.
    """
    item_flags = [(item.units > 0).alias(item.quantity_column) for item in menu]
    basket = F.array_compact(F.array(*(F.when(item.units, item.name) for item in menu)))
    counts = gold.groupBy(*by, *item_flags).agg(F.count("*").alias("orders"))
    return materialize(counts.select(*by, basket.alias("basket"), "orders")).filter(
        F.size("basket") > 0
    )


def format_itemset(names: Column | str) -> Column:
    return F.array_join(names, " + ")


def top_baskets(gold: DataFrame, menu: Menu, by: str, top_n: int) -> DataFrame:
    """Return the `top_n` most common complete orders, such as 'Idli x2, Tea x1', for each value of `by`."""
    units = [
        F.greatest(item.units, F.lit(0)).alias(item.quantity_column) for item in menu
    ]
    item_labels = (
        F.when(item.units > 0, F.concat(F.lit(f"{item.name} x"), item.units))
        for item in menu
    )
    # Referencing the count blocks predicate pushdown past the aggregate, so labels are built per basket, not per order.
    is_non_empty = F.length("basket") * F.col("orders") > 0
    rank = F.row_number().over(
        Window.partitionBy(by).orderBy(F.desc("orders"), "basket")
    )
    return (
        gold.groupBy(by, *units)
        .agg(*orders_and_revenue())
        .withColumn("basket", F.concat_ws(", ", *item_labels))
        .filter(is_non_empty)
        .select(by, rank.alias("place"), "basket", "orders", "revenue")
        .filter(F.col("place") <= top_n)
    )


def count_dish_pairs(orders: DataFrame) -> DataFrame:
    """Return co-occurrence counts and lift for every pair of dishes ordered together, including off-menu dishes.

    Large baskets are split into chunks so that no single task generates all their pairs. Each dish is shuffled with
    the dishes that sort after it, which merges baskets with a common suffix. Joins are salted for dishes in many pairs.
    """
    valid_items = F.filter(
        "items", lambda entry: (entry["quantity"] > 0) & entry["name"].isNotNull()
    )
    basket = F.sort_array(F.array_distinct(valid_items["name"])).alias("basket")
    baskets = materialize(orders.groupBy(basket).count()).filter(F.size("basket") > 0)
    exploded = baskets.select(
        "count", F.size("basket").alias("size"), F.explode("basket").alias("name")
    )
    dishes = materialize(
        exploded.groupBy("name").agg(
            F.sum("count").alias("orders"), F.sum("size").alias("partners")
        )
    )
    hot_keys = find_hot_keys_from_counts(dishes, ["name"], "partners")
    dishes = dishes.drop("partners")
    chunk_starts = F.explode(
        F.sequence(F.lit(1), F.size("basket"), F.lit(_DISHES_PER_TASK))
    )
    chunks = baskets.withColumn("first", chunk_starts).repartition("basket", "first")
    chunk_items = F.posexplode(F.slice("basket", "first", _DISHES_PER_TASK)).alias(
        "index", "name_a"
    )
    suffix = F.slice(
        "basket", F.col("first") + F.col("index") + 1, F.size("basket")
    ).alias("later")
    pairs = (
        chunks.select("*", chunk_items)
        .groupBy("name_a", suffix)
        .agg(F.sum("count").alias("count"))
        .withColumn("name_b", F.explode("later"))
        .groupBy("name_a", "name_b")
        .agg(F.sum("count").alias("together"))
    )
    count_product = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = (
        F.col("together").cast("double")
        * baskets.agg(F.sum("count")).scalar()
        / count_product
    )
    for side, other_side in ("ab", "ba"):
        counts = dishes.toDF(f"name_{side}", f"orders_{side}")
        pairs = join_salted(
            pairs, counts, [f"name_{side}"], hot_keys, spread_by=[f"name_{other_side}"]
        )
    return pairs.select(
        "name_a", "name_b", "together", "orders_a", "orders_b", lift.alias("lift")
    )


def find_frequent_itemsets(
    baskets: DataFrame,
    menu: Menu,
    min_support_pct: float,
    items_per_pass: int = _ITEMS_PER_PASS,
) -> DataFrame:
    """Return `items`, `orders` and `support` for itemsets found in at least `min_support_pct` percent of baskets.

    MLlib's FP-growth does not accept weights and would have to rescan every order. Instead, a large menu is
    processed a few items per pass, and only frequent itemsets are extended. This pruning is lossless because
    an itemset is never more frequent than its subsets (the Apriori property).
    """
    total_orders = baskets.agg(F.sum("orders")).scalar()
    candidates = baskets.withColumn("items", F.array().cast("array<string>"))
    frequent = None
    for start in range(0, len(menu), items_per_pass):
        if frequent is not None:
            candidates = materialize(candidates.join(frequent, "items", "left_semi"))
        extensions = _subsets(
            F.array_intersect(
                "basket", F.lit(menu.names[start : start + items_per_pass])
            )
        )
        candidates = candidates.withColumn("added", F.explode(extensions)).select(
            "basket", "orders", F.concat("items", "added").alias("items")
        )
        counts = candidates.groupBy("items").agg(F.sum("orders").alias("orders"))
        frequent = counts.filter(
            100 * F.col("orders") >= min_support_pct * total_orders
        )
    return frequent.filter(F.size("items") > 0).withColumn(
        "support", F.col("orders") / total_orders
    )


def _subsets(names: Column) -> Column:
    def extend_subsets(subsets: Column, name: Column) -> Column:
        return F.concat(
            subsets, F.transform(subsets, lambda subset: F.array_append(subset, name))
        )

    return F.aggregate(
        names, F.array(F.array()).cast("array<array<string>>"), extend_subsets
    )


def derive_association_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Derive `if_items` -> `then_item` rules, with confidence and lift, from `find_frequent_itemsets` output."""
    antecedents = itemsets.select(
        F.col("items").alias("premise"), F.col("orders").alias("premise_orders")
    )
    consequents = itemsets.filter(F.size("items") == 1).select(
        F.get("items", 0).alias("then_item"), "support"
    )
    confidence = F.col("orders") / F.col("premise_orders")
    return (
        itemsets.filter(F.size("items") > 1)
        .select("items", "orders", F.explode("items").alias("then_item"))
        .withColumn("premise", F.array_remove("items", F.col("then_item")))
        .join(antecedents, "premise")
        .join(consequents, "then_item")
        .filter(confidence >= min_confidence)
        .select(
            format_itemset("premise").alias("if_items"),
            "then_item",
            "orders",
            confidence.alias("confidence"),
            (confidence / F.col("support")).alias("lift"),
        )
    )


def rank_items_by_reach(baskets: DataFrame, menu: Menu) -> DataFrame:
    """Rank menu items by incremental reach, greedily picking the item in the most baskets not yet covered.

    Each pick runs one aggregation over the baskets, which returns one count per remaining item.
    """
    gains = {
        name: total(F.when(F.array_contains("basket", name), F.col("orders")))
        for name in menu.names
    }
    uncovered, picks = baskets, []
    while gains:
        counts = uncovered.agg(*gains.values()).first()
        name, new_orders = max(zip(gains, counts), key=lambda gain: gain[1])
        picks.append(
            F.struct(
                F.lit(len(picks) + 1), F.lit(name), F.lit(new_orders).cast("bigint")
            )
        )
        uncovered = uncovered.filter(~F.array_contains("basket", name))
        del gains[name]

    cumulative_window = Window.orderBy("pick_no")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reach = F.try_divide(
        F.sum("new_orders").over(cumulative_window),
        F.sum("new_orders").over(full_window),
    )
    ranking = baskets.sparkSession.tvf.inline(F.array(*picks)).toDF(
        "pick_no", "name", "new_orders"
    )
    return ranking.withColumn("reach", reach)


def build_daily_basket_sketches(gold: DataFrame, menu: Menu) -> DataFrame:
    """Return each day's `orders` count and a HyperLogLog `sketch` of its distinct combinations of units."""
    sketch = F.hll_sketch_agg(F.xxhash64(*(item.units for item in menu)), _SKETCH_BITS)
    return gold.groupBy("day").agg(F.count("*").alias("orders"), sketch.alias("sketch"))


def estimate_distinct_baskets(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into distinct basket estimates at daily, monthly and all-time grain."""
    periods = F.create_map(
        F.lit("day"),
        F.col("day"),
        F.lit("month"),
        F.trunc("day", "month"),
        F.lit("all"),
        F.lit(None),
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    # Emit the all-time row even when there are no orders.
    all_time = sketches.sparkSession.tvf.explode(F.lit(["all"])).toDF("grain")
    return (
        sketches.select(
            "orders", "sketch", F.explode(periods).alias("grain", "period_start")
        )
        .unionByName(all_time, allowMissingColumns=True)
        .groupBy("grain", "period_start")
        .agg(total("orders").alias("orders"), estimate.alias("baskets"))
    )
