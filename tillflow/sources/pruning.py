"""Partition pruning and predicate pushdown helpers that limit a scan to the rows relevant to a batch."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A batch with more distinct days than this (e.g. from clock skew) falls back to listing the whole table.
_MAX_LISTED_DAYS = 1_000

_NUM_BUCKETS = 1_024
_MAX_RANGES = 32


def collect_distinct_dates(
    df: DataFrame, column: Column | str
) -> list[date | None] | None:
    """Collect a column's distinct dates for `Table.stored`, or return None (all partitions) if there are too many."""
    dates = [row[0] for row in df.select(column).distinct().take(_MAX_LISTED_DAYS + 1)]
    return dates if len(dates) <= _MAX_LISTED_DAYS else None


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a pushdown predicate from a few literal ranges that cover every value of an integer column.

    Values are grouped into a fixed number of buckets, with neighbouring values sharing a bucket. The bucket
    ranges are then merged, preserving only the widest gaps between them.
    """
    value = F.col(column)
    buckets = (
        df.groupBy(F.pmod(F.shiftright(value, 6), F.lit(_NUM_BUCKETS)))
        .agg(F.min(value), F.max(value))
        .collect()
    )
    predicates = [
        (
            value.isNull()
            if any(bucket is None for bucket, *_ in buckets)
            else F.lit(False)
        )
    ]
    if ranges := sorted(
        (low, high) for bucket, low, high in buckets if bucket is not None
    ):
        gaps, running_max = [], ranges[0][1]
        for low, high in ranges:
            gaps += [(running_max, low)] * (low > running_max + 1)
            running_max = max(running_max, high)
        widest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
        )
        bounds = [
            ranges[0][0],
            *(bound for gap in widest_gaps for bound in gap),
            running_max,
        ]
        predicates += map(value.between, bounds[::2], bounds[1::2])
    return reduce(or_, predicates)
