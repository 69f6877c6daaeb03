"""Test that long-running streaming plans stay correct across micro-batches without a restart."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import generate_edge_case_datasets
from tests.comparing import assert_matches_sql
from tillflow.plans import live, live_sql

DATA = generate_edge_case_datasets()

# One plan per table update strategy, mapped to its streaming input datasets.
STREAMING_INPUTS = {
    "live_dashboard": ["topic_records"],
    "live_table_status": ["topic_records"],
    "live_daily_summary_upsert": ["topic_records"],
    "live_duplicate_removal": ["topic_records"],
    "live_till_sessions": ["draft_orders"],
    "live_kitchen_tickets": ["draft_lines", "draft_orders"],
    "price_history_merge": ["price_changes"],
}


@pytest.mark.parametrize("name", STREAMING_INPUTS)
def test_running_plan_processes_successive_micro_batches(
    spark, inbox, warehouse, awkward_dir, name
):
    inbox.deliver("menu", DATA["menu"])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            getattr(live, name), spark, str(inbox.path), warehouse, "100 milliseconds"
        )
        try:
            while not spark.streams.active and not future.done():
                time.sleep(0.1)
            for batch_index in range(4):
                for dataset in STREAMING_INPUTS[name]:
                    inbox.deliver(dataset, DATA[dataset][batch_index::4])
                process_all_available(spark)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert_matches_sql(
            future.result(timeout=60), getattr(live_sql, name.upper()), awkward_dir
        )


def process_all_available(spark) -> None:
    # Wait twice: the first call may return on a trigger that listed the directory just before the new file landed.
    for query in spark.streams.active * 2:
        query.processAllAvailable()
