"""Exactly-once streaming table sinks and helpers for awaiting query termination.

Every streaming job takes an `interval`: a trigger interval such as "10 seconds" keeps it running, and
None makes it process the available input and stop. Its checkpoint is stored alongside the target table.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillflow.operators.expectations import RuleCounts
from tillflow.session import session_settings
from tillflow.sources.storage import Folder
from tillflow.sources.warehouse import Table

log = logging.getLogger(__name__)

# Spark retains progress for only a query's last 100 batches; poll often enough not to miss any.
_POLL_SECONDS = 2

BatchWriter = Callable[[DataFrame, int], None]


class TableStream(NamedTuple):
    """A running streaming query and its target table."""

    query: StreamingQuery
    table: Table


def append_stream(
    rows: DataFrame,
    table: Table,
    interval: str | None = None,
    writer: str | None = None,
) -> TableStream:
    """Append a stream to a table using Spark's file sink, whose metadata log makes each batch atomic."""
    data_dir = table.files_of(writer)
    # The checkpoint must match the sink's metadata log, so a rebuilt table gets a new checkpoint.
    checkpoint_dir = table.folder / f"progress-{data_dir.name}"
    if any(data_dir.names()) and not checkpoint_dir.exists():
        raise ValueError(
            f"{table.name} is written by batch jobs; the sink's log would hide their files"
        )
    table.declare(rows.schema)
    stream_writer = _build_stream_writer(
        table.spec.clustered(rows),
        ".".join(filter(None, (table.name, writer))),
        checkpoint_dir,
        interval,
    )
    return TableStream(
        stream_writer.start(
            data_dir.path, table.format, partitionBy=table.spec.partition_columns
        ),
        table,
    )


def for_each_batch(
    rows: DataFrame,
    table: Table,
    write_batch: BatchWriter,
    interval: str | None = None,
    output_mode: str = "append",
) -> TableStream:
    """Call `write_batch` with each batch and its ID. After a failure, the last batch is replayed with the same ID."""
    stream_writer = _build_stream_writer(
        rows, table.name, table.home / "progress", interval
    ).outputMode(output_mode)
    return TableStream(stream_writer.foreachBatch(write_batch).start(), table)


def has_batch_writer(table: Table) -> bool:
    """Return whether a `for_each_batch` checkpoint exists for the table."""
    return (table.home / "progress").exists()


def for_each_aggregate_batch(
    aggregate: DataFrame,
    table: Table,
    write_batch: BatchWriter,
    output_mode: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> TableStream:
    """Run `for_each_batch` on a streaming aggregate.

    Each batch commits one state store per shuffle partition, so a low `state_partitions` speeds up
    low-cardinality aggregates. The partition count is fixed in the checkpoint when the query first starts.
    """
    settings = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    with session_settings(aggregate.sparkSession, settings):
        return for_each_batch(aggregate, table, write_batch, interval, output_mode)


def upsert_stream(
    aggregate: DataFrame,
    table: Table,
    keys: Sequence[str],
    interval: str | None = None,
    state_partitions: int | None = None,
) -> TableStream:
    """Upsert a low-cardinality streaming aggregate into a table with one row per key.

    Each batch contains the full new totals for its updated keys, so the upsert is idempotent.
    """
    values = F.struct(*(name for name in aggregate.columns if name not in keys))

    def upsert_batch(updates: DataFrame, _batch_id: int) -> None:
        combined = (
            table.read()
            .withColumn("_age", F.lit(1))
            .unionByName(updates.withColumn("_age", F.lit(0)))
        )
        table.replace(
            combined.groupBy(*keys)
            .agg(F.min_by(values, "_age").alias("row"))
            .select(*keys, "row.*")
        )

    table.declare(aggregate.schema)
    return for_each_aggregate_batch(
        aggregate, table, upsert_batch, "update", interval, state_partitions
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a `with` block. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def await_streams(*streams: TableStream) -> dict[str, RuleCounts]:
    """Wait for the streams to terminate, log their data quality metrics and return this run's totals by rule.

    Each table is registered in the catalog as soon as it has files. If any stream fails or the wait is
    interrupted, all streams are stopped.
    """
    totals: dict[str, RuleCounts] = defaultdict(RuleCounts)
    last_batch_ids = {query.runId: -1 for query, _ in streams}
    active_streams = list(streams)
    try:
        while active_streams:
            query, table = stream = active_streams.pop(0)
            if not query.awaitTermination(_POLL_SECONDS):
                active_streams.append(stream)
            if table.exists():
                table.attach()
            for progress in query.recentProgress:
                if (
                    progress.observedMetrics
                    and progress.batchId > last_batch_ids[query.runId]
                ):
                    last_batch_ids[query.runId] = progress.batchId
                    for rule, counts in progress.observedMetrics.items():
                        log.info(
                            "%s, batch %d: %d passed, %d dropped",
                            rule,
                            progress.batchId,
                            *counts,
                        )
                        totals[rule] += RuleCounts(*counts)
    finally:
        for query, _ in streams:
            query.stop()
    return dict(totals)


def _build_stream_writer(
    rows: DataFrame, query_name: str, checkpoint_dir: Folder, interval: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        rows.writeStream.queryName(query_name)
        .option("checkpointLocation", checkpoint_dir.path)
        .trigger(**trigger)
    )
