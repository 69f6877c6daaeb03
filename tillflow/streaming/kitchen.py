"""Build kitchen tickets by joining the streams of draft order lines and headers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    explode_dates_within,
    to_utc_date,
)
from tillflow.operators.drafts import apply_defaults, filter_ordered_lines
from tillflow.operators.skew import find_hot_keys, join_salted
from tillflow.sources.pruning import collect_distinct_dates, build_range_filter
from tillflow.sources.warehouse import Table
from tillflow.streaming.sinks import TableStream, cached, for_each_batch

_JOIN_KEYS = ("draft_id",)
_HEADER_COLUMNS = ("draft_id", "table_id", "submitted_at")
_LINE_COLUMNS = ("draft_id", "name", "quantity", "entered_at")


def build_ticket_lines(
    headers: DataFrame,
    lines: DataFrame,
    fresh_seconds: int,
    hot_keys: Sequence[int] = (),
) -> DataFrame:
    """Join lines to their headers, keeping those entered at most `fresh_seconds` before the draft was submitted."""
    age_micros = F.unix_micros("submitted_at") - F.unix_micros("entered_at")
    joined = join_salted(
        lines.select(*_LINE_COLUMNS),
        headers.select(*_HEADER_COLUMNS),
        _JOIN_KEYS,
        hot_keys,
    )
    recent_lines = joined.filter(
        age_micros.between(0, fresh_seconds * MICROS_PER_SECOND)
    )
    return recent_lines.select(
        "draft_id", "table_id", "name", "quantity", "entered_at", "submitted_at"
    )


def track_kitchen_tickets(
    headers: DataFrame,
    lines: DataFrame,
    waiting: Table,
    tickets: Table,
    interval: str | None = None,
    fresh_seconds: int = 30 * MINUTE,
) -> TableStream:
    """Append a ticket line as soon as both an ordered line and its header have arrived, in either order.

    Without a watermark, Spark's stream-stream join would keep unbounded state and process all lines of a
    draft in one task. Instead, the join state (all headers and any unmatched lines) is stored in `waiting`,
    partitioned by day. Each batch scans that state once, reading only the partitions in its time window and
    the Parquet pages that cover its draft IDs. Drafts with very many lines are salted to mitigate skew.
    """
    headers = apply_defaults(headers).select(
        *_HEADER_COLUMNS, F.lit(True).alias("is_header")
    )
    timestamped_lines = lines.filter(F.col("entered_at").isNotNull())
    lines = filter_ordered_lines(timestamped_lines).select(
        *_LINE_COLUMNS, F.lit(False).alias("is_header")
    )
    events = headers.unionByName(lines, allowMissingColumns=True)
    event_time = F.coalesce("submitted_at", "entered_at")

    def with_event_day(df: DataFrame) -> DataFrame:
        return df.withColumn("day", to_utc_date(event_time))

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            stored_df = waiting.stored(
                collect_distinct_dates(
                    batch_df, explode_dates_within(event_time, fresh_seconds)
                )
            )
            candidates = stored_df.filter(
                build_range_filter(batch_df, "draft_id")
                & (F.col("batch_id") < batch_id)
            )
            with cached(candidates.select(*batch_df.columns)) as state_df:
                ticket_lines, state_updates = _match_headers_and_lines(
                    batch_df, state_df, fresh_seconds
                )
                tickets.append(with_event_day(ticket_lines), batch_id)
                waiting.append(with_event_day(state_updates), batch_id)

    waiting.declare(events.schema)
    tickets.declare(build_ticket_lines(headers, lines, fresh_seconds).schema)
    return for_each_batch(events, tickets, join_batch, interval)


def _match_headers_and_lines(
    batch_df: DataFrame, state_df: DataFrame, fresh_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ticket lines completed by this batch, and the headers and unmatched lines to add to the join state."""
    is_header = F.col("is_header")
    new_headers = batch_df.filter(is_header)
    new_lines = batch_df.filter(~is_header)
    all_headers = new_headers.union(state_df.filter(is_header))
    hot_keys = find_hot_keys(batch_df.union(state_df).filter(~is_header), _JOIN_KEYS)
    new_line_matches = build_ticket_lines(
        all_headers, new_lines, fresh_seconds, hot_keys
    )
    buffered_line_matches = build_ticket_lines(
        new_headers, state_df.filter(~is_header), fresh_seconds, hot_keys
    )
    unmatched_lines = join_salted(
        new_lines, all_headers.select(*_JOIN_KEYS), _JOIN_KEYS, hot_keys, "left_anti"
    )
    return new_line_matches.union(buffered_line_matches), new_headers.unionByName(
        unmatched_lines
    )
