"""Skew-resistant running aggregates and sessionization.

A window partitioned by key sorts all of that key's rows in one task, and one topic partition, table or
till can hold a third of the data. Both operators split the sort order into small ranges, so that only
one summary row per range goes through the per-key window.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.times import floor_div

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    block_col: str,
    sort_key: str | Column,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add per-key aggregates: `<column>_before` over preceding rows and `<column>_overall` over all rows.

    `aggregates` maps a column to an aggregate that can be reapplied to its partial results, such as
    sum or max. `sort_key` must be unique per key. `block_col` must be non-decreasing in `sort_key`
    order, and the block size bounds the rows that one task sorts.

    Each block is windowed independently, starting with a seed row that aggregates all preceding blocks.
    """
    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy(block_col).rowsBetween(*_PRECEDING_FRAME)
    seed_rows = (
        df.groupBy(*keys, block_col)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select(
            *keys,
            block_col,
            F.lit(True).alias("_leads"),
            *(
                aggregate.over(preceding_window).alias(name)
                for name, aggregate in aggregates.items()
            ),
            *(
                aggregate.over(key_window).alias(f"{name}_overall")
                for name, aggregate in aggregates.items()
            ),
        )
    )
    block_window = Window.partitionBy(*keys, block_col).orderBy(
        F.desc_nulls_last("_leads"), sort_key
    )
    new_cols = {}
    for name, aggregate in aggregates.items():
        new_cols[f"{name}_before"] = aggregate.over(
            block_window.rowsBetween(*_PRECEDING_FRAME)
        )
        new_cols[f"{name}_overall"] = F.first(f"{name}_overall").over(
            block_window.rowsBetween(*_CUMULATIVE_FRAME)
        )
    seeded = df.unionByName(seed_rows, allowMissingColumns=True)
    return seeded.withColumns(new_cols).filter(F.col("_leads").isNull()).drop("_leads")


def aggregate_time_slots(
    df: DataFrame,
    keys: Sequence[str],
    time_col: Column,
    gap: int,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Aggregate rows per key and `slot` of `gap` time units, with their `first` and `last` time.

    Rows in one slot are less than `gap` apart and always share a session, so slots can be sessionized
    instead of rows. The number of slots per key is bounded by the time range, regardless of row count.
    """
    return df.groupBy(*keys, floor_div(time_col, gap).alias("slot")).agg(
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
        *(measure.alias(name) for name, measure in measures.items()),
    )


def number_sessions(intervals: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Add a per-key `session` number to (`first`, `last`) intervals, splitting on inactivity of `gap` or more."""
    time_window = Window.partitionBy(*keys).orderBy("first", "last")
    idle_time = F.col("first") - F.max("last").over(
        time_window.rowsBetween(*_PRECEDING_FRAME)
    )
    flagged = intervals.withColumn("session", F.when(idle_time >= gap, 1).otherwise(0))
    return flagged.withColumn("session", F.sum("session").over(time_window))


def merge_sessions(
    intervals: DataFrame, keys: Sequence[str], gap: int, measures: Mapping[str, Column]
) -> DataFrame:
    """Merge slots or existing sessions into one row per session with `first`, `last` and the measures."""
    return (
        number_sessions(intervals, keys, gap)
        .groupBy(*keys, "session")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .drop("session")
    )
