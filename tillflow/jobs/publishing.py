"""Publish order forms and stored orders to a topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.menu import Menu
from tillflow.operators.outcomes import update_form_outcomes
from tillflow.operators.parsing import encode_orders
from tillflow.rules import DEFAULT_RULES, FormRules
from tillflow.schemas import DRAFT_LINE, DRAFT_ORDER
from tillflow.sources.pruning import build_range_filter
from tillflow.sources.topics import Topic
from tillflow.sources.warehouse import Table
from tillflow.streaming.sinks import TableStream, cached, for_each_batch

# Bucket outcomes in ranges of about a million consecutive draft IDs, so each batch lists few partition directories.
_DRAFT_BUCKET_EXPR = "int(pmod(shiftright(draft_id, 20), 256))"


def publish_orders(orders: DataFrame, topic: Topic, label: str | None = None) -> None:
    """Publish each order as one JSON record with no key."""
    topic.publish(encode_orders(orders), label)


def publish_forms(
    headers: DataFrame,
    lines: DataFrame,
    menu: Menu,
    topic: Topic,
    outcomes: Table,
    interval: str | None = None,
    rules: FormRules = DEFAULT_RULES,
    by_entry_time: bool = False,
) -> TableStream:
    """Validate streamed forms with `update_form_outcomes`, write their outcomes and publish the accepted ones.

    Each micro-batch looks up only the forms it has a header or lines for, and never rereads earlier lines.
    Outcomes are written before publishing, and a failed batch is retried. Delivery is exactly-once for a file
    topic and at-least-once for Kafka, where duplicates have the same order IDs.
    """
    is_header = F.col("is_header")
    form_events = headers.withColumn("is_header", F.lit(True)).unionByName(
        lines.withColumn("is_header", F.lit(False)), allowMissingColumns=True
    )

    def write_outcomes(
        batch: DataFrame, batch_id: int, prior_outcomes: DataFrame | None
    ) -> None:
        headers_and_lines = batch.filter(is_header).select(*DRAFT_ORDER), batch.filter(
            ~is_header
        ).select(*DRAFT_LINE)
        updated = update_form_outcomes(
            *headers_and_lines, prior_outcomes, menu, rules, by_entry_time
        )
        bucketed = updated.withColumns(
            {
                "revision": F.lit(batch_id).cast("bigint"),
                "shelf": F.expr(_DRAFT_BUCKET_EXPR),
            }
        )
        outcomes.append(bucketed, batch_id)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            if outcomes.exists():
                buckets = [
                    row[0]
                    for row in batch.selectExpr(_DRAFT_BUCKET_EXPR).distinct().collect()
                ]
                candidates = outcomes.stored(buckets).filter(
                    build_range_filter(batch, "draft_id")
                )
                matched = candidates.filter(F.col("batch_id") < batch_id).join(
                    batch, "draft_id", "left_semi"
                )
                with cached(outcomes.served(matched)) as prior_outcomes:
                    write_outcomes(batch, batch_id, prior_outcomes)
            else:
                buckets = None
                write_outcomes(batch, batch_id, None)
        to_publish = outcomes.stored(buckets).filter(
            (F.col("batch_id") == batch_id) & F.col("is_due")
        )
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        publish_orders(to_publish, topic, f"{query_id}-{batch_id}")

    return for_each_batch(form_events, outcomes, publish_batch, interval)
