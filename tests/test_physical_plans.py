"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.rows import (
    MONDAY_EPOCH_SECONDS,
    entry,
    reopen_with_new_catalog,
    order,
    make_orders_df,
)
from tests.work import SLOW_OPERATORS, ExecutionMetrics
from tillflow.cli import PLANS
from tillflow.menu import DEFAULT_MENU, MAX_MENU_ITEMS, Menu
from tillflow.models.clusters import compute_order_mixes
from tillflow.operators.baskets import count_dish_pairs
from tillflow.operators.copies import find_missing_orders
from tillflow.operators.dashboard import daily_sales
from tillflow.operators.drafts import get_priced_order_lines
from tillflow.operators.entries import build_revenue_bridge
from tillflow.operators.gold import widen_orders
from tillflow.operators.parsing import parse_orders
from tillflow.operators.prices import with_effective_price
from tillflow.operators.skew import find_hot_keys
from tillflow.operators.trends import running_revenue
from tillflow.session import session_settings
from tillflow.sources.datasets import read_orders, read_price_changes, read_records
from tillflow.streaming.kitchen import build_ticket_lines

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


@pytest.mark.parametrize("name", PLANS)
def test_plan_runs_on_empty_input_without_python_udfs_or_cross_joins(
    spark, inbox, name
):
    inbox.deliver("menu", map(vars, DEFAULT_MENU))
    metrics = ExecutionMetrics(spark)
    PLANS[name](spark, str(inbox.path)).collect()
    assert not re.search(SLOW_OPERATORS, metrics.plans())


def test_record_to_gold_has_no_shuffle_and_one_full_parse(spark, small_dir):
    plan = get_final_plan(widen_orders(parse_orders(read_records(spark, small_dir))))
    assert "Exchange" not in plan
    assert plan.count("from_json(StructField(order_id") == 1
    assert "ReadSchema: struct<record_value:binary>" in plan


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("revenue_by_day", "ReadSchema: struct<amount:int,timestamp:bigint>"),
        ("topic_silences", "ReadSchema: struct<topic:string,record_time:timestamp>"),
        ("revenue_trend", "GreaterThanOrEqual(timestamp,0)"),
        ("latest_orders", "TakeOrderedAndProject"),
        ("top_baskets", "10, Partial"),
        ("audit_sample", "5, Partial"),
    ],
)
def test_scans_are_pruned_and_limits_apply_before_shuffle(
    spark, small_dir, name, expected
):
    assert expected in get_final_plan(PLANS[name](spark, small_dir))


def test_day_filter_prunes_streamed_gold_partitions(spark, small_dir, warehouse):
    for catalog in (warehouse, reopen_with_new_catalog(warehouse)):
        single_day_df = PLANS["gold_incremental_refresh"](
            spark, small_dir, catalog
        ).filter("day = '2024-03-04'")
        assert re.search(
            r"PartitionFilters: \[[^]]*2024-03-04", get_final_plan(single_day_df)
        )


def test_form_validation_shuffles_each_table_once_and_broadcasts_only_menu(
    spark, small_dir
):
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        plan = get_final_plan(PLANS["draft_validation"](spark, small_dir))
    assert (
        plan.count("Exchange hashpartitioning"),
        plan.count("BroadcastExchange"),
    ) == (2, 1)


def test_price_changes_are_broadcast_only_within_size_threshold(spark, small_dir):
    line_items_df = read_orders(spark, small_dir).select("timestamp", F.inline("items"))
    changes_df = read_price_changes(spark, small_dir)
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        assert "BroadcastHashJoin" in get_final_plan(
            with_effective_price(line_items_df, changes_df)
        )
        assert "Broadcast" not in get_final_plan(
            with_effective_price(line_items_df, changes_df, max_broadcast_bytes=100)
        )


def test_backfill_shuffles_orders_once(spark, small_dir):
    orders_df = read_orders(spark, small_dir)
    duplicates_df = (
        orders_df.limit(1)
        .withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(100_005))))
        .drop("n")
    )
    plan = get_final_plan(
        find_missing_orders(orders_df, orders_df.union(duplicates_df)).select(
            "order_id"
        )
    )
    assert "ReusedExchange" in plan
    assert plan.count("- Exchange hashpartitioning(order_id") == 1


def test_skewed_joins_are_split_across_tasks_without_aqe(spark):
    # A third of the rows share the same key.
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    base_df = spark.range(0, 60_000, numPartitions=8)
    event_time = F.timestamp_seconds(F.lit(MONDAY_EPOCH_SECONDS))
    orders_df = base_df.withColumns(
        {
            "order_id": F.lit(1),
            "timestamp": key + MONDAY_EPOCH_SECONDS,
            "amount": F.lit(5),
        }
    )
    headers_df = base_df.withColumns(
        {"draft_id": F.col("id"), "table_id": F.lit("T1"), "submitted_at": event_time}
    )
    line_columns = {
        "draft_id": key,
        "name": F.lit("Tea"),
        "quantity": F.lit("1"),
        "entered_at": event_time,
    }
    lines_df = base_df.withColumns(line_columns)
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "40",
    }
    with session_settings(spark, NO_AUTOMATIC_BROADCAST | no_aqe_conf):
        for joined_df in (
            running_revenue(orders_df),
            get_priced_order_lines(headers_df, lines_df, DEFAULT_MENU),
            build_ticket_lines(
                headers_df, lines_df, 60, find_hot_keys(lines_df, ["draft_id"])
            ),
        ):
            rows_per_task = [
                row["count"]
                for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
            ]
            assert sum(rows_per_task) == 60_000 and max(rows_per_task) < 10_000


def test_skewed_dish_pairs_are_split_across_tasks(spark):
    names = F.array(
        F.concat(F.lit("Special "), "id"),
        F.when(F.col("id") % 3 == 0, "Tea").otherwise(F.hex("id")),
    )
    items = F.transform(
        names, lambda name: F.struct(name.alias("name"), F.lit(1).alias("quantity"))
    )
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "20",
    }
    with session_settings(spark, NO_AUTOMATIC_BROADCAST | no_aqe_conf):
        pairs_df = count_dish_pairs(spark.range(60_000).select(items.alias("items")))
        rows_per_task = [
            row["count"]
            for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(rows_per_task) == 60_000 and max(rows_per_task) < 10_000


def test_item_aggregations_support_max_menu_size(spark):
    menu = Menu.of({f"Dish {n}": 2 for n in range(MAX_MENU_ITEMS)})
    orders_df = make_orders_df(
        spark, [order(items=[entry("Dish 0", 1, 2), entry("Dish 499", 3, 2)], amount=8)]
    )
    gold_df = widen_orders(orders_df, menu, with_day=True)
    assert build_revenue_bridge(orders_df, menu).first().list_value == 8
    assert daily_sales(gold_df, menu).first().units == 4
    assert compute_order_mixes(gold_df, menu).first().mix[-1] == 0.75
