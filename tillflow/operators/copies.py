"""Duplicate order detection and reconciliation.

Orders have no primary key, so two rows are exact duplicates only if all seven fields match, nulls included.
Duplicates are counted map-side, so each task shuffles one row per distinct order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.aggregates import total
from tillflow.functions.times import floor_div
from tillflow.operators.gold import order_day
from tillflow.operators.joins import join_null_safe
from tillflow.operators.multisets import count_copies, except_all
from tillflow.operators.ordering import number_sessions, aggregate_time_slots
from tillflow.operators.skew import MIN_HOT_ROWS, find_hot_keys_from_counts, join_salted
from tillflow.operators.trends import filter_dated_orders
from tillflow.schemas import EVENT_SCHEMA
from tillflow.sources.scratch import materialize

# Grouping keys for orders with identical content, ignoring order ID and timestamp.
_CONTENT_KEYS = ("hash", "content")


def find_missing_orders(stored: DataFrame, replayed: DataFrame) -> DataFrame:
    """Return the multiset difference of replayed minus stored orders. Both inputs are scanned more than once.

    Only days present on both sides are shuffled and compared, so a short replay does not shuffle the full
    history and an entirely missing day skips the comparison. There are under three million possible days,
    which bounds the broadcast size.
    """
    stored_days, replayed_days = (
        orders.select(order_day()).distinct() for orders in (stored, replayed)
    )
    shared_days = F.broadcast(stored_days.intersect(replayed_days))

    def join_shared_days(orders: DataFrame, how: str) -> DataFrame:
        return join_null_safe(
            orders.select(*EVENT_SCHEMA, order_day()), shared_days, ["day"], how
        ).drop("day")

    missing = except_all(
        join_shared_days(replayed, "left_semi"), join_shared_days(stored, "left_semi")
    )
    return missing.union(join_shared_days(replayed, "left_anti"))


def reconcile_by_day(stored: DataFrame, topic_orders: DataFrame) -> DataFrame:
    """Count matched, stored-only and topic-only rows per UTC day, and sum the topic-only revenue."""
    matched = F.least("left_copies", "right_copies")
    only_topic = F.col("right_copies") - matched
    by_day = count_copies(stored.select(*EVENT_SCHEMA), topic_orders).groupBy(
        order_day()
    )
    return by_day.agg(
        F.sum(matched).alias("matched"),
        F.sum(F.col("left_copies") - matched).alias("only_stored"),
        F.sum(only_topic).alias("only_topic"),
        total(only_topic * F.col("amount")).alias("missing_revenue"),
    )


def find_duplicate_order_ids(orders: DataFrame) -> DataFrame:
    """Classify repeated order IDs as `copies` (exact duplicates), `collision` (different orders) or `both`."""
    events = F.col("events")
    distinct_events = F.col("distinct_events")
    kind = (
        F.when(distinct_events == 1, "copies")
        .when(distinct_events == events, "collision")
        .otherwise("both")
    )
    return (
        orders.groupBy(*EVENT_SCHEMA)
        .count()
        .groupBy("order_id")
        .agg(
            F.sum("count").alias("events"),
            F.count("*").alias("distinct_events"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .filter(events > 1)
        .select(
            "order_id",
            events,
            distinct_events,
            kind.alias("kind"),
            "first_timestamp",
            "last_timestamp",
        )
    )


def resent_orders(orders: DataFrame, within_seconds: int) -> DataFrame:
    """Find likely resubmissions: sessions of orders with identical content and two or more order IDs.

    Consecutive orders in a session are at most `within_seconds` apart. Resubmitting a form generates a
    new ID, so such a session may count one sale several times. A session's IDs are counted with a
    distributed distinct count, never collected into a set.
    """
    gap = within_seconds + 1
    content = F.struct(
        "amount", "table_id", "customer_per_order", "payment_mode", "items"
    )
    # The hash only speeds up sorting. Orders are still compared on their full content.
    hashed_orders = filter_dated_orders(orders).select(
        F.xxhash64(content).alias("hash"),
        content.alias("content"),
        "order_id",
        "timestamp",
    )
    slots = materialize(_find_suspect_or_hot_slots(hashed_orders, gap))
    suspect_slots = slots.filter("is_suspect")

    session_cols = ("content", "first_timestamp", "last_timestamp", "events")
    min_max_ids = suspect_slots.select(
        *session_cols, F.explode(F.array("lowest_id", "highest_id")).alias("order_id")
    )
    slots_to_expand = suspect_slots.filter(
        (F.col("rows") > 2) & (F.col("lowest_id") < F.col("highest_id"))
    )
    slotted = hashed_orders.withColumn("slot", floor_div(F.col("timestamp"), gap))
    hot_keys = find_hot_keys_from_counts(slots, ["slot", *_CONTENT_KEYS], "rows")
    slot_ids = join_salted(
        slotted, slots_to_expand, ["slot", *_CONTENT_KEYS], hot_keys
    ).select(*session_cols, "order_id")
    sessions = (
        min_max_ids.union(slot_ids)
        .groupBy(*session_cols)
        .agg(F.count_distinct("order_id").alias("order_ids"))
    )
    return sessions.select(
        "content.table_id",
        "content.payment_mode",
        "content.amount",
        *sessions.drop("content").columns,
        (F.col("content.amount") * (F.col("order_ids") - 1)).alias("suspect_revenue"),
    )


def net_revenue(orders: DataFrame, resent_within_seconds: int) -> DataFrame:
    """Compute reported, duplicated, resubmitted and net revenue per UTC day.

    A session of resubmitted orders is attributed to the day on which it ends.
    """
    amount = F.col("amount")
    row_count = F.col("count")
    reported = (
        orders.groupBy(*EVENT_SCHEMA)
        .count()
        .select(
            "timestamp",
            (row_count * amount).alias("stated"),
            ((row_count - 1) * amount).alias("copied"),
        )
    )
    sessions = resent_orders(orders, resent_within_seconds)
    resent = sessions.select("last_timestamp", "suspect_revenue").toDF(
        "timestamp", "resent"
    )
    by_day = reported.unionByName(resent, allowMissingColumns=True).groupBy(order_day())
    return by_day.agg(
        total("stated").alias("revenue"),
        total("copied").alias("copied_revenue"),
        total("resent").alias("resent_revenue"),
        (total("stated") - total("copied") - total("resent")).alias("net_revenue"),
    )


def _find_suspect_or_hot_slots(hashed_orders: DataFrame, gap: int) -> DataFrame:
    """Return time slots in sessions with multiple IDs, flagged `is_suspect`, and hot slots that need salting.

    Each slot includes its min and max order ID and its session's time range and event count.
    """
    is_hot = F.col("rows") >= MIN_HOT_ROWS
    measures = {
        "rows": F.count("*"),
        "lowest_id": F.min("order_id"),
        "highest_id": F.max("order_id"),
    }
    time_window = Window.partitionBy(*_CONTENT_KEYS).orderBy("first", "last")
    gap_before = F.col("first") - F.lag("last").over(time_window)
    gap_after = F.lead("first").over(time_window) - F.col("last")
    # Most slots are isolated and have one ID; filtering them out removes nearly all input to the later windows.
    slots = (
        aggregate_time_slots(
            hashed_orders, _CONTENT_KEYS, F.col("timestamp"), gap, measures
        )
        .withColumn("to_neighbour", F.least(gap_before, gap_after))
        .filter(
            (F.col("to_neighbour") < gap)
            | (F.col("lowest_id") < F.col("highest_id"))
            | is_hot
        )
    )
    session_window = Window.partitionBy(*_CONTENT_KEYS, "session")
    session_stats = {
        "first_timestamp": F.min("first").over(session_window),
        "last_timestamp": F.max("last").over(session_window),
        "events": F.sum("rows").over(session_window),
        "is_suspect": F.min("lowest_id").over(session_window)
        < F.max("highest_id").over(session_window),
    }
    return (
        number_sessions(slots, _CONTENT_KEYS, gap)
        .withColumns(session_stats)
        .filter(F.col("is_suspect") | is_hot)
    )
