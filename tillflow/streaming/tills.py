"""Incremental sessionization of till activity from a stream of order forms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import MICROS_PER_SECOND, MINUTE, to_utc_date
from tillflow.operators.drafts import apply_defaults
from tillflow.operators.multisets import count_copies
from tillflow.operators.ordering import merge_sessions, aggregate_time_slots
from tillflow.sources.warehouse import Table
from tillflow.streaming.sinks import TableStream, cached, for_each_batch


def track_till_sessions(
    headers: DataFrame,
    table: Table,
    interval: str | None = None,
    gap_seconds: int = 30 * MINUTE,
) -> TableStream:
    """Maintain each till's sessions, including open ones, in a table partitioned by `last_day`.

    A session ends after at least `gap_seconds` of inactivity. A late form may extend a session or merge two.
    Each batch reads only its tills' sessions that overlap its time range, padded by the gap. It appends new
    sessions with a `change` of 1 and retracts superseded sessions with -1.
    """
    gap_micros = gap_seconds * MICROS_PER_SECOND
    measures = {"drafts": F.sum("drafts"), "guests": F.sum("guests")}
    forms = apply_defaults(headers.filter(F.col("till_id").isNotNull())).select(
        "till_id",
        "submitted_at",
        F.lit(1).alias("drafts"),
        F.col("customer_per_order").alias("guests"),
    )

    def build_slots(batch: DataFrame) -> DataFrame:
        return aggregate_time_slots(
            batch, ["till_id"], F.unix_micros("submitted_at"), gap_micros, measures
        ).drop("slot")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(build_slots(batch)) as slots:
            start_micros, end_micros = slots.agg(
                F.min("first") - gap_micros, F.max("last") + gap_micros
            ).first()
            if start_micros is None:
                return
            changelog = _filter_overlapping_sessions(
                table.stored().filter(F.col("batch_id") < batch_id),
                start_micros,
                end_micros,
            )
            existing = table.served(changelog).join(
                slots.select("till_id").distinct(), "till_id", "left_semi"
            )
            merged = _as_sessions(
                merge_sessions(
                    _as_spans(existing).unionByName(slots),
                    ["till_id"],
                    gap_micros,
                    measures,
                )
            )
            change = (F.col("left_copies") - F.col("right_copies")).alias("change")
            table.append(
                count_copies(merged, existing)
                .select(*merged.columns, change)
                .filter("change != 0"),
                batch_id,
            )

    table.declare(
        _as_sessions(build_slots(forms))
        .withColumn("change", F.lit(0).cast("bigint"))
        .schema
    )
    return for_each_batch(forms, table, merge_batch, interval)


def _filter_overlapping_sessions(
    sessions: DataFrame, start_micros: int, end_micros: int
) -> DataFrame:
    start = F.timestamp_micros(F.lit(start_micros))
    end = F.timestamp_micros(F.lit(end_micros))
    overlaps = (F.col("last_at") >= start) & (F.col("first_at") <= end)
    return sessions.filter((F.col("last_day") >= to_utc_date(start)) & overlaps)


def _as_spans(sessions: DataFrame) -> DataFrame:
    first = F.unix_micros("first_at").alias("first")
    last = F.unix_micros("last_at").alias("last")
    return sessions.select("till_id", first, last, "drafts", "guests")


def _as_sessions(spans: DataFrame) -> DataFrame:
    first_at = F.timestamp_micros("first")
    last_at = F.timestamp_micros("last")
    return spans.select(
        "till_id",
        first_at.alias("first_at"),
        last_at.alias("last_at"),
        "drafts",
        "guests",
        to_utc_date(last_at).alias("last_day"),
    )
