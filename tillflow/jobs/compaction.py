"""Compact the small per-batch directories that accumulate in streaming output tables."""

from pyspark.sql import functions as F

from tillflow import tables
from tillflow.sources.warehouse import Table

# Tables that grow with each micro-batch and are not streaming sources, so no checkpoint references their files.
COMPACTABLE = (
    tables.FORM_OUTCOMES,
    tables.SILVER_DISTINCT,
    tables.KITCHEN_WAITING,
    tables.KITCHEN_TICKETS,
    tables.TILL_SESSIONS,
    tables.PRICE_ALERTS,
)


def compact(table: Table) -> bool:
    """Compact a stopped job's table to at most two batches per partition. Return False if there is nothing to do.

    Readers see the same rows throughout. The latest batch is kept separate because the job may have failed
    before committing it, and must be able to detect it on retry.
    """
    if table.spec not in COMPACTABLE:
        raise ValueError(f"{table.name} cannot be compacted")
    batch_ids = _get_latest_batch_ids(table) if table.exists() else []
    if len(batch_ids) < 3:
        return False
    latest_id, previous_id, _ = batch_ids
    stored = table.stored()
    is_latest_batch = F.col("batch_id") == latest_id
    with table.rebuilding() as staging:
        staging.append(stored.filter(~is_latest_batch).drop("batch_id"), previous_id)
        staging.append(stored.filter(is_latest_batch).drop("batch_id"), latest_id)
        if _get_latest_batch_ids(table) != batch_ids:
            raise ValueError(f"{table.name} is still being written; stop its job first")
    return True


def _get_latest_batch_ids(table: Table) -> list[int]:
    return [
        row.batch_id
        for row in table.stored()
        .select("batch_id")
        .distinct()
        .orderBy(F.desc("batch_id"))
        .take(3)
    ]
