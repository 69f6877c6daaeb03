"""Health metrics computed from the order topic's records: data loss, load, delays and stuck producers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.aggregates import total
from tillflow.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_div,
    is_valid_event_time,
    to_utc_date,
    is_in_date_range,
)
from tillflow.operators.ordering import aggregate_time_slots, with_running_aggregates
from tillflow.operators.parsing import parse_orders
from tillflow.operators.skew import (
    find_frequent_values,
    find_hot_keys_from_counts,
    join_salted,
)
from tillflow.schemas import EVENT_SCHEMA, RECORD_POSITION, event_fields
from tillflow.sources.scratch import Steps, materialize

_PARTITION_KEYS = ("topic", "record_partition")

# Sort each topic partition in blocks of 2^16 offsets so that a large one is spread across many tasks.
_OFFSET_BLOCK_BITS = 16


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges in each partition, with the times of the records before and after each gap."""
    offset = F.col("record_offset")
    previous_offset = F.col("record_offset_before")
    blocks = _with_offset_block(records.select(*RECORD_POSITION, "record_time"))
    last_record_aggs = {
        "record_offset": F.max(offset),
        "record_time": F.max_by("record_time", offset),
    }
    with_previous = with_running_aggregates(
        blocks, _PARTITION_KEYS, "block", offset, last_record_aggs
    )
    return with_previous.filter(offset - 1 > previous_offset).select(
        *_PARTITION_KEYS,
        (previous_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - previous_offset - 1).alias("missing"),
        F.col("record_time_before").alias("time_before"),
        F.col("record_time").alias("time_after"),
    )


def find_out_of_order_events(records: DataFrame) -> DataFrame:
    """Find orders that reached their partition after a newer order, ignoring those with invalid event times."""
    event_time = F.col("timestamp")
    max_event_time = F.col("timestamp_before")
    orders = parse_orders(
        records, event_fields("timestamp", "amount"), [*RECORD_POSITION, "record_time"]
    )
    with Steps(records.sparkSession) as steps:
        # The running maximum reads its input twice, and materializing is cheaper than parsing again.
        valid_orders = steps.keep(
            orders.filter(is_valid_event_time(event_time, F.col("record_time"))).drop(
                "record_time"
            )
        )
        blocks = _with_offset_block(valid_orders)
        with_running_max = with_running_aggregates(
            blocks,
            _PARTITION_KEYS,
            "block",
            "record_offset",
            {"timestamp": F.max(event_time)},
        )
        lateness_cols = max_event_time.alias("newest_before"), (
            max_event_time - event_time
        ).alias("seconds_behind")
        return materialize(
            with_running_max.filter(event_time < max_event_time).select(
                *valid_orders.columns, *lateness_cols
            )
        )


def compute_watermark_losses(
    records: DataFrame, delay_thresholds: Sequence[int]
) -> DataFrame:
    """Compute the count and revenue of dated orders that a watermark would drop at each delay threshold.

    The watermark trails the maximum event time of all earlier arrivals across the topic's partitions.
    `lost_orders` and `lost_revenue` assume the consumer filters out invalid event times first. The `_unguarded`
    columns assume it does not, so a single future-dated order advances the watermark permanently.
    """
    event_time = F.col("timestamp")
    arrival_keys = ["topic", "record_time"]
    orders = parse_orders(
        records, event_fields("timestamp", "amount"), arrival_keys
    ).filter(is_in_date_range(event_time))
    orders = orders.withColumn(
        "sound",
        F.when(is_valid_event_time(event_time, F.col("record_time")), event_time),
    )
    max_time_aggs = {name: F.max(name) for name in ("timestamp", "sound")}

    def build_loss_metrics(delay_threshold: int) -> Column:
        metrics = []
        for time_col, suffix in (("sound", ""), ("timestamp", "_unguarded")):
            is_dropped = F.col(f"{time_col}_before") - F.col(time_col) > delay_threshold
            metrics.append(F.count_if(is_dropped).alias(f"lost_orders{suffix}"))
            metrics.append(
                total(F.when(is_dropped, F.col("amount"))).alias(
                    f"lost_revenue{suffix}"
                )
            )
        return F.struct(F.lit(delay_threshold).alias("limit_seconds"), *metrics)

    with Steps(records.sparkSession) as steps:
        orders = steps.keep(orders.drop("order_id"))
        arrival_stats = orders.groupBy(*arrival_keys).agg(
            F.count("*").alias("orders"),
            *(max_time_aggs[n].alias(n) for n in max_time_aggs),
        )
        blocks = arrival_stats.withColumn(
            "block", floor_div(F.unix_seconds("record_time"), MINUTE)
        )
        high_watermarks = steps.keep(
            with_running_aggregates(
                blocks, ["topic"], "block", "record_time", max_time_aggs
            ).drop(*max_time_aggs)
        )
        joined = join_salted(
            orders,
            high_watermarks,
            arrival_keys,
            find_hot_keys_from_counts(high_watermarks, arrival_keys, "orders"),
        )
        return materialize(
            joined.agg(
                F.array(*map(build_loss_metrics, delay_thresholds)).alias("limits")
            ).select(F.inline("limits"))
        )


def _with_offset_block(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "block", F.shiftright("record_offset", _OFFSET_BLOCK_BITS)
    )


def summarize_partition_load(records: DataFrame) -> DataFrame:
    """Summarize each partition's record count, bytes, peak rate per minute and load relative to the topic mean."""
    payload_size = F.coalesce(F.octet_length("record_value"), F.lit(0)).cast("bigint")
    minute_stats = records.groupBy(
        *_PARTITION_KEYS, floor_div(F.unix_seconds("record_time"), MINUTE)
    ).agg(
        F.count("*").alias("records"),
        F.sum(payload_size).alias("bytes"),
        F.max(payload_size).alias("largest"),
        F.max("record_offset").alias("last_offset"),
    )
    partition_stats = minute_stats.groupBy(*_PARTITION_KEYS).agg(
        F.sum("records").alias("records"),
        F.sum("bytes").alias("payload_bytes"),
        F.max("largest").alias("largest_payload"),
        (F.max("last_offset") + 1).alias("next_offset"),
        F.max("records").alias("peak_per_minute"),
    )
    mean_records = F.avg("records").over(Window.partitionBy("topic"))
    return partition_stats.withColumn("load_ratio", F.col("records") / mean_records)


def summarize_arrival_delays(records: DataFrame) -> DataFrame:
    """Count orders by till-to-topic latency bucket and report the maximum delay for each arrival day."""
    orders = parse_orders(records, event_fields("timestamp"), keep=["record_time"])
    event_time = F.col("timestamp")
    delay = F.col("delay")
    return (
        orders.withColumn(
            "delay",
            F.when(
                is_in_date_range(event_time), F.unix_seconds("record_time") - event_time
            ),
        )
        .groupBy(to_utc_date(F.col("record_time")).alias("day"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(delay.isNull()).alias("undated"),
            F.count_if(delay < 0).alias("ahead"),
            F.count_if(delay.between(0, MINUTE - 1)).alias("under_minute"),
            F.count_if(delay.between(MINUTE, HOUR - 1)).alias("under_hour"),
            F.count_if(delay.between(HOUR, DAY - 1)).alias("under_day"),
            F.count_if(delay >= DAY).alias("later"),
            F.max(delay).alias("max_delay"),
        )
    )


def find_idle_periods(records: DataFrame, min_seconds: int) -> DataFrame:
    """Find gaps of at least `min_seconds` between consecutive records of a topic, across all its partitions."""
    min_gap_micros = min_seconds * MICROS_PER_SECOND
    slots = aggregate_time_slots(
        records, ["topic"], F.unix_micros("record_time"), min_gap_micros, {}
    )
    gap_micros = F.col("first") - F.col("previous")
    return (
        slots.withColumn(
            "previous", F.lag("last").over(Window.partitionBy("topic").orderBy("slot"))
        )
        .filter(gap_micros >= min_gap_micros)
        .select(
            "topic",
            F.timestamp_micros("previous").alias("silent_from"),
            F.timestamp_micros("first").alias("silent_until"),
            floor_div(gap_micros, MICROS_PER_SECOND).alias("silent_seconds"),
        )
    )


def summarize_redeliveries(records: DataFrame) -> DataFrame:
    """Summarize redelivered orders by first arrival day: counts, duplicated revenue and maximum delay."""
    deliveries = parse_orders(records, keep=["record_time"]).groupBy(*EVENT_SCHEMA)
    delivery_stats = deliveries.agg(
        (F.count("*") - 1).alias("extra"),
        F.min("record_time").alias("first"),
        F.max("record_time").alias("last"),
    )
    duplicates_by_day = delivery_stats.filter(F.col("extra") > 0).groupBy(
        to_utc_date(F.col("first")).alias("day")
    )
    return duplicates_by_day.agg(
        F.count("*").alias("repeated_orders"),
        F.sum("extra").alias("extra_deliveries"),
        total(F.col("extra") * F.col("amount")).alias("extra_revenue"),
        F.max(F.unix_seconds("last") - F.unix_seconds("first")).alias(
            "max_seconds_apart"
        ),
    )


def find_frequent_order_ids(records: DataFrame, min_share: float) -> DataFrame:
    """Find all ids used by at least `min_share` of orders, and none below half that share, in a single pass."""
    frequent_ids = find_frequent_values(
        parse_orders(records, event_fields()), F.col("order_id"), min_share
    )
    return frequent_ids.toDF("order_id", "estimated_orders", "all_orders")
