"""Sales trends computed from the silver layer.

Orders are pre-aggregated by second, hour, day or week. Window functions run only on those aggregates,
so window size does not depend on the number of orders.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.aggregates import orders_and_revenue, total
from tillflow.functions.forms import party_size
from tillflow.functions.times import (
    epoch_to_date,
    epoch_to_hour,
    is_in_date_range,
    to_local_seconds,
    format_event_time,
)
from tillflow.operators.gold import order_day
from tillflow.operators.ordering import with_running_aggregates
from tillflow.operators.skew import find_hot_keys_from_counts, join_salted
from tillflow.rules import DEFAULT_RULES, FormRules
from tillflow.sources.scratch import materialize

_DAYS_PER_WEEK = 7
_HOURS_PER_DAY = 24


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Keep orders whose event time falls in the UTC years 1970 to 9999."""
    return orders.filter(is_in_date_range(F.col("timestamp")))


def latest_orders(orders: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` dated orders, ranked from 1. Each task keeps only its local top rows."""
    detail_cols = ("order_id", "amount", "table_id", "payment_mode")
    sort_order = [F.desc("timestamp"), *map(F.asc_nulls_last, detail_cols)]
    latest = filter_dated_orders(orders).orderBy(*sort_order).limit(limit)
    return latest.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"),
        format_event_time(F.col("timestamp")).alias("timestamp_standard"),
        *detail_cols,
    )


def revenue_cube(orders: DataFrame) -> DataFrame:
    """Aggregate order counts and revenue for every grouping set of month, table and payment mode.

    The `rolled_up` bitmask distinguishes subtotals from actual nulls: 4 is month, 2 table and 1 payment mode.
    The cube expands its input eightfold, so it runs on the finest-grained aggregate instead of raw orders.
    """
    month = F.trunc(order_day(), "month").alias("month")
    dimensions = ("month", "table_id", "payment_mode")
    base_totals = orders.groupBy(month, "table_id", "payment_mode").agg(
        *orders_and_revenue()
    )
    cube = base_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
    )
    return cube.select("rolled_up", *dimensions, "orders", "revenue")


def running_revenue(orders: DataFrame) -> DataFrame:
    """Return each dated order with running totals of daily orders, daily revenue and all-time revenue.

    Totals are computed per second and joined back, so they include all orders in the same second. The join
    is salted because a stuck clock can give a very large number of orders the same timestamp.
    """
    orders = filter_dated_orders(orders).select("order_id", "timestamp", "amount")
    totals_by_second = materialize(
        orders.groupBy("timestamp").agg(*orders_and_revenue())
    ).select("*", order_day())
    day_window = Window.partitionBy("day").orderBy("timestamp")
    running_totals = with_running_aggregates(
        totals_by_second, [], "day", "timestamp", {"revenue": F.sum("revenue")}
    ).select(
        "timestamp",
        F.sum("orders").over(day_window).alias("day_orders"),
        F.sum("revenue").over(day_window).alias("day_revenue"),
        (F.zeroifnull("revenue_before") + F.col("revenue")).alias("total_revenue"),
    )
    metric_cols = ("day_orders", "day_revenue", "total_revenue")
    hot_key_hashes = find_hot_keys_from_counts(
        totals_by_second, ["timestamp"], "orders"
    )
    return join_salted(orders, running_totals, ["timestamp"], hot_key_hashes).select(
        *orders.columns, *metric_cols
    )


def revenue_trend(orders: DataFrame) -> DataFrame:
    """Compute daily revenue with a seven-day moving average, month-to-date total and week-over-week comparison.

    Days without orders have no row and count as 0.
    """
    daily_revenue = (
        filter_dated_orders(orders)
        .groupBy(order_day())
        .agg(total("amount").alias("revenue"))
    )
    # Replicate each month's last week into the next month so that the window can be partitioned by month.
    window_months = F.array(
        F.trunc("day", "month"), F.trunc(F.date_add("day", _DAYS_PER_WEEK), "month")
    )
    is_in_month = F.col("day") >= F.col("month")
    month_window = Window.partitionBy("month").orderBy(F.unix_date("day"))
    rolling_7d_revenue = F.sum("revenue").over(
        month_window.rangeBetween(1 - _DAYS_PER_WEEK, 0)
    )
    revenue_7d_ago = F.sum("revenue").over(
        month_window.rangeBetween(-_DAYS_PER_WEEK, -_DAYS_PER_WEEK)
    )
    return (
        daily_revenue.withColumn("month", F.explode(F.array_distinct(window_months)))
        .withColumns(
            {
                "average_7d": rolling_7d_revenue / _DAYS_PER_WEEK,
                "month_to_date": F.sum(F.when(is_in_month, F.col("revenue"))).over(
                    month_window
                ),
                "week_before": F.coalesce(revenue_7d_ago, F.lit(0)),
            }
        )
        .filter(is_in_month)
        .withColumn("week_ratio", F.try_divide("revenue", "week_before"))
        .drop("month")
    )


def payment_trend(orders: DataFrame, rules: FormRules = DEFAULT_RULES) -> DataFrame:
    """Compute each payment mode's order share per UTC week and the prior week, grouping unknown modes as OTHER."""
    mode = F.col("payment_mode")
    mode_group = F.when(mode.isin(*rules.payment_modes), mode).otherwise("OTHER")
    group_metrics = (
        F.struct(
            F.lit(name).alias("mode_group"),
            F.count_if(mode_group == name).alias("orders"),
            total(F.when(mode_group == name, F.col("amount"))).alias("revenue"),
            (F.count_if(mode_group == name) / F.count("*")).alias("order_share"),
        )
        for name in (*rules.payment_modes, "OTHER")
    )
    orders_by_week = filter_dated_orders(orders).groupBy(
        F.trunc(order_day(), "week").alias("week")
    )
    shares = orders_by_week.agg(F.array(*group_metrics).alias("groups")).select(
        "week", F.inline("groups")
    )
    mode_window = Window.partitionBy("mode_group").orderBy(F.unix_date("week"))
    previous_share = F.max("order_share").over(
        mode_window.rangeBetween(-_DAYS_PER_WEEK, -_DAYS_PER_WEEK)
    )
    return shares.withColumn("previous_share", previous_share)


def channel_tips(orders: DataFrame) -> DataFrame:
    """Aggregate revenue and positive tips by UTC month and channel. Requires the fields sent by newer tills."""
    tip = F.when(F.col("tip") > 0, F.col("tip"))
    return orders.groupBy(F.trunc(order_day(), "month").alias("month"), "channel").agg(
        *orders_and_revenue(),
        F.count(tip).alias("tipped_orders"),
        total(tip).alias("tips"),
        F.try_divide(total(tip), total("amount")).alias("tip_rate"),
    )


def peak_hours(
    orders: DataFrame, time_zone: str, rules: FormRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate orders, guests and revenue for all 168 local hours of the week (Monday is 1) and flag daily peaks."""
    local_seconds = F.col("clock")
    hourly_sales = (
        filter_dated_orders(orders)
        .withColumn("clock", to_local_seconds(F.col("timestamp"), time_zone))
        .groupBy(
            (F.weekday(epoch_to_date(local_seconds)) + 1).alias("weekday"),
            epoch_to_hour(local_seconds).alias("local_hour"),
        )
        .agg(
            *orders_and_revenue(),
            total(party_size(F.col("customer_per_order"), rules)).alias("guests"),
        )
    )
    hour_spine = orders.sparkSession.range(
        0, _DAYS_PER_WEEK * _HOURS_PER_DAY, numPartitions=1
    ).select(
        (F.col("id") / _HOURS_PER_DAY + 1).cast("int").alias("weekday"),
        (F.col("id") % _HOURS_PER_DAY).cast("int").alias("local_hour"),
    )
    all_hours = hour_spine.join(hourly_sales, hour_spine.columns, "left").fillna(0)
    is_peak = (F.col("orders") > 0) & (
        F.col("orders") == F.max("orders").over(Window.partitionBy("weekday"))
    )
    return all_hours.select(
        *hour_spine.columns, "orders", "guests", "revenue", is_peak.alias("is_peak")
    )


def detect_hourly_anomalies(orders: DataFrame, tolerance: float = 5.0) -> DataFrame:
    """Flag anomalous order counts for each UTC hour of every trading day, relative to the same weekday and hour.

    `usual` is the median and `spread` is the median absolute deviation; both are robust to holidays and outages.
    An hour is high or low if it deviates from the median by more than `tolerance * max(spread, 1)`.
    """
    hourly_counts = (
        filter_dated_orders(orders)
        .groupBy(order_day(), epoch_to_hour(F.col("timestamp")).alias("utc_hour"))
        .count()
    )
    all_hours = (
        hourly_counts.groupBy("day")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("utc_hour", "count"))).alias(
                "by_hour"
            )
        )
        .withColumn(
            "utc_hour", F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_DAY - 1)))
        )
        .select(
            "day",
            "utc_hour",
            F.zeroifnull(F.try_element_at("by_hour", "utc_hour")).alias("orders"),
        )
        .withColumn("weekday", F.weekday("day"))
    )
    baseline_window = Window.partitionBy("weekday", "utc_hour")
    deviation = F.col("orders") - F.col("usual")
    threshold = tolerance * F.greatest("spread", F.lit(1.0))
    anomaly_label = (
        F.when(deviation > threshold, "high")
        .when(deviation < -threshold, "low")
        .otherwise("normal")
    )
    return (
        all_hours.withColumn("usual", F.median("orders").over(baseline_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(baseline_window))
        .withColumn("verdict", anomaly_label)
        .drop("weekday")
    )
