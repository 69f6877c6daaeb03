"""Validity periods and point-in-time price lookups built from the price change log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.aggregates import total
from tillflow.functions.items import line_amount
from tillflow.functions.times import MICROS_PER_SECOND, floor_div
from tillflow.operators.gold import order_day
from tillflow.operators.trends import filter_dated_orders
from tillflow.schemas import RECORD_POSITION

# Change logs up to this size are broadcast; larger ones use a shuffle join.
MAX_BROADCAST_LOG_BYTES = 8 << 20
_ROW_OVERHEAD_BYTES = 48

_MIN_TIMESTAMP = -(2**62)
_MAX_TIMESTAMP = 2**62


def build_price_history(changes: DataFrame) -> DataFrame:
    """Build each dish's price history: `name`, `valid_from`, `valid_to` (exclusive) and `price`.

    Changes with the same effective time are deduplicated to the last one recorded, and no-op changes are
    dropped. A null price means the dish was withdrawn.
    """
    dish_window = Window.partitionBy("name").orderBy("valid_from")
    is_first = F.row_number().over(dish_window) == 1
    price_changed = ~F.col("price").eqNullSafe(F.lag("price").over(dish_window))
    return (
        changes.groupBy("name", F.col("effective_at").alias("valid_from"))
        .agg(F.max_by("price", "change_id").alias("price"))
        .withColumn("is_step", is_first | price_changed)
        .filter("is_step")
        .select(
            "name",
            "valid_from",
            F.lead("valid_from").over(dish_window).alias("valid_to"),
            "price",
        )
    )


def get_price_periods(changes: DataFrame) -> DataFrame:
    """Return the non-overlapping periods in which each dish has a price; `valid_to` is null if open-ended."""
    return build_price_history(changes).filter(F.col("price").isNotNull())


def with_effective_price(
    df: DataFrame,
    changes: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_LOG_BYTES,
    details: Sequence[str] = (),
) -> DataFrame:
    """Add `due_price`, the effective price for each row's `name` at its `timestamp`, using an as-of join.

    `df` may be a streaming DataFrame. `due_price` is null before a dish's first price and while the dish is
    withdrawn. Rows for dishes absent from the change log are dropped. Use `details` to also include the
    price's `valid_from` and `previous_price`.

    The log's time range is split into as many buckets as the average number of changes per dish, and the
    join key is name and bucket. Each row is therefore compared with a few periods instead of the dish's
    full history, and the price side of the join grows at most threefold.
    """
    effective_seconds = F.unix_seconds("effective_at")
    log_stats = changes.agg(
        F.ceil(F.try_divide(F.count("*"), F.count_distinct("name"))).alias(
            "changes_per_dish"
        ),
        F.sum(F.octet_length("name") + _ROW_OVERHEAD_BYTES).alias("bytes"),
        F.min(effective_seconds).alias("start"),
        F.max(effective_seconds).alias("end"),
    )
    num_buckets, log_bytes, start, end = log_stats.fillna(1).first()

    def to_bucket(seconds: Column) -> Column:
        clamped_seconds = F.least(F.greatest(seconds, F.lit(start)), F.lit(end))
        return floor_div(clamped_seconds - start, (end - start) // num_buckets + 1)

    bucket_range = F.sequence(to_bucket(F.col("_from")), to_bucket(F.col("_until")))
    intervals = _build_price_timeline(changes).withColumn(
        "_bucket", F.explode(bucket_range)
    )
    if log_bytes <= max_broadcast_bytes:
        intervals = F.broadcast(intervals)
    event_time = F.col("timestamp")
    return (
        df.withColumn("_bucket", to_bucket(event_time))
        .join(intervals, ["name", "_bucket"])
        .filter((event_time >= F.col("_from")) & (event_time < F.col("_until")))
        .select(*df.columns, "due_price", *details)
    )


def _build_price_timeline(changes: DataFrame) -> DataFrame:
    """Build intervals of whole epoch seconds covering all time for each dish, with a nullable `due_price`."""
    first_second = -floor_div(-F.unix_micros("valid_from"), MICROS_PER_SECOND)
    history = build_price_history(changes).select(
        "name", first_second.alias("_from"), "valid_from", "price"
    )
    initial_intervals = changes.select(
        "name", F.lit(_MIN_TIMESTAMP).alias("_from")
    ).distinct()
    dish_window = Window.partitionBy("name").orderBy("valid_from")
    return history.unionByName(initial_intervals, allowMissingColumns=True).select(
        "name",
        "_from",
        F.lead("_from", default=_MAX_TIMESTAMP).over(dish_window).alias("_until"),
        F.col("price").alias("due_price"),
        "valid_from",
        F.lag("price").over(dish_window).alias("previous_price"),
    )


def audit_prices(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Count line items sold above, below or without an effective price, per dish in the log and UTC day."""
    line_items = with_effective_price(
        filter_dated_orders(orders).select("timestamp", F.inline("items")), changes
    )
    price_diff = F.col("price").cast("bigint") - F.col("due_price")
    return line_items.groupBy("name", order_day()).agg(
        F.count("*").alias("entries"),
        F.count_if(F.col("due_price").isNull()).alias("unlisted"),
        F.count_if(price_diff > 0).alias("overcharged"),
        F.count_if(price_diff < 0).alias("undercharged"),
        total(line_amount(F.col("quantity"), price_diff)).alias("net_difference"),
    )


def measure_price_rollout_lag(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Count line items still charged at the previous price, for each price change with sales.

    `lag_seconds` is the time from the change to the last sale at the stale price. `lost_revenue` is the
    resulting shortfall, which is negative after a price cut.
    """
    line_items = filter_dated_orders(orders).select("timestamp", F.inline("items"))
    priced_items = with_effective_price(
        line_items, changes, details=["valid_from", "previous_price"]
    )
    is_stale = F.col("price") == F.col("previous_price")
    shortfall = line_amount(
        F.col("quantity"), F.col("due_price").cast("bigint") - F.col("price")
    )
    repriced_items = priced_items.dropna(subset=["previous_price", "due_price"])
    return repriced_items.groupBy(
        "name", "valid_from", "previous_price", "due_price"
    ).agg(
        F.count("*").alias("entries"),
        F.count_if(is_stale).alias("stale_entries"),
        F.max(
            F.when(is_stale, F.col("timestamp") - F.unix_seconds("valid_from"))
        ).alias("lag_seconds"),
        total(F.when(is_stale, shortfall)).alias("lost_revenue"),
    )


def price_alerts(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return line items whose charged and effective prices differ. `orders` must include the record position."""
    line_items = filter_dated_orders(orders).select(
        *RECORD_POSITION,
        "order_id",
        "timestamp",
        F.posexplode("items").alias("index", "entry"),
    )
    priced_items = with_effective_price(
        line_items.withColumn("name", F.col("entry.name")), changes
    )
    return priced_items.filter(F.col("entry.price") != F.col("due_price")).select(
        *RECORD_POSITION,
        (F.col("index") + 1).alias("entry_no"),
        "order_id",
        "name",
        F.col("entry.price").alias("charged_price"),
        "due_price",
    )
