"""Event time repair for till clock errors, which leave gold orders in the wrong year or without a timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import floor_div
from tillflow.operators.parsing import parse_orders
from tillflow.schemas import RECORD_POSITION, event_fields


def repair_event_times(
    records: DataFrame, max_seconds_ahead: int, max_seconds_behind: int
) -> DataFrame:
    """Return orders whose event time is null or too far from their arrival, with `fault` and `repaired_timestamp`.

    A timestamp that is within tolerance when read as `milliseconds` is converted to seconds. One that is
    `missing`, `ahead` or `behind` is replaced by the arrival time.
    """
    event_time = F.col("timestamp")
    arrival_time = F.unix_seconds("record_time")
    earliest = arrival_time - max_seconds_behind
    latest = arrival_time + max_seconds_ahead
    converted = F.when(event_time > latest, floor_div(event_time, 1_000))
    is_in_milliseconds = converted.between(earliest, latest)
    fault = (
        F.when(event_time.isNull(), "missing")
        .when(is_in_milliseconds, "milliseconds")
        .when(event_time > latest, "ahead")
        .when(event_time < earliest, "behind")
    )
    repaired_time = F.when(is_in_milliseconds, converted).otherwise(arrival_time)
    orders = parse_orders(
        records, event_fields("timestamp"), keep=[*RECORD_POSITION, "record_time"]
    )
    classified = orders.withColumns(
        {"fault": fault, "repaired_timestamp": repaired_time}
    )
    return classified.filter(F.col("fault").isNotNull()).drop("record_time")
