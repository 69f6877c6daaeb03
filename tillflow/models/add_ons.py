"""Add-on item recommendations for partially entered orders. Input baskets come from `count_baskets`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.aggregates import total
from tillflow.menu import Menu
from tillflow.operators.baskets import format_itemset

# Weight of the smoothing prior, as a pseudo-count of orders.
_PRIOR_ORDERS = 2.0


def leave_one_item_out(baskets: DataFrame) -> DataFrame:
    """Explode multi-item baskets into one row per held-out `item`, with the remaining `given` items and `orders`."""
    basket_items = baskets.filter(F.size("basket") > 1).withColumn(
        "item", F.explode("basket")
    )
    return basket_items.select(
        F.array_remove("basket", F.col("item")).alias("given"), "item", "orders"
    )


def suggest_add_ons(
    partial_orders: DataFrame, history: DataFrame, menu: Menu
) -> DataFrame:
    """Return one `suggestion` for each distinct `given` item list that does not already cover the menu.

    Suggests the item that most often completed that exact list in the history. Rare or unseen lists
    fall back on the candidate's average co-occurrence rate with the given items.
    """
    partial_baskets = partial_orders.select("given").distinct()
    basket_items = history.withColumn("member", F.explode("basket"))
    pair_counts = (
        total(F.when(F.array_contains("basket", name), F.col("orders")))
        for name in menu.names
    )
    shares = basket_items.groupBy("member").agg(
        F.array(*(n / F.sum("orders") for n in pair_counts)).alias("shares")
    )
    affinities = (
        F.avg(F.zeroifnull(F.get("shares", index))) for index in range(len(menu))
    )
    candidates = (
        partial_baskets.withColumn("member", F.explode_outer("given"))
        .join(shares, "member", "left")
        .groupBy("given")
        .agg(F.array(*affinities).alias("affinities"))
        .select("given", F.posexplode("affinities").alias("index", "affinity"))
        .withColumn("item", F.get(F.lit(menu.names), "index"))
        .filter(~F.array_contains("given", F.col("item")))
    )
    score = F.zeroifnull("orders") + _PRIOR_ORDERS * F.col("affinity")
    scored = candidates.join(leave_one_item_out(history), ["given", "item"], "left")
    return scored.groupBy("given").agg(
        F.max_by("item", F.struct(score, -F.col("index"))).alias("suggestion")
    )


def evaluate_add_ons(history: DataFrame, held_out: DataFrame, menu: Menu) -> DataFrame:
    """Run leave-one-out evaluation on the held-out baskets, counting cases and hits per given item list."""
    cases = leave_one_item_out(held_out)
    hit_count = F.when(F.col("item") == F.col("suggestion"), F.col("orders"))
    return (
        cases.join(suggest_add_ons(cases, history, menu), "given")
        .groupBy("given", "suggestion")
        .agg(F.sum("orders").alias("cases"), total(hit_count).alias("hits"))
        .select(
            format_itemset("given").alias("given_items"), "cases", "suggestion", "hits"
        )
    )
