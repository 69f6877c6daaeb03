"""Plans that ingest the order topic into bronze, silver and gold, and maintain those layers."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import tables
from tillflow.jobs import archive
from tillflow.jobs.backfill import backfill_flow, backfill_silver
from tillflow.jobs.polling import poll_dashboard
from tillflow.jobs.repairs import recover_dropped, run_repair_stages
from tillflow.menu import DEFAULT_MENU, Menu
from tillflow.operators.parsing import with_arrival_day
from tillflow.schemas import EXTENDED_EVENT_SCHEMA, RECORD_POSITION
from tillflow.sources.datasets import (
    DataSource,
    dataset_path,
    read_menu,
    read_orders,
    read_records,
    stream_records,
)
from tillflow.sources.topics import RecordFiles, Topic
from tillflow.sources.warehouse import Warehouse, resolve_warehouse
from tillflow.streaming.flow import (
    OrderFlow,
    get_bronze_table,
    write_bronze,
    write_silver,
)
from tillflow.streaming.quarantine import land_quarantine
from tillflow.streaming.sinks import await_streams, has_batch_writer
from tillflow.streaming.summaries import track_quality

log = logging.getLogger(__name__)


def order_flow_end_to_end(
    spark: SparkSession,
    data: DataSource,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
    topic: Topic | None = None,
    menu: Menu = DEFAULT_MENU,
    time_zone: str = "UTC",
) -> DataFrame:
    """Ingest the order topic through bronze and silver, and return the gold table that the dashboard reads."""
    flow = OrderFlow(
        topic or _get_file_topic(data),
        resolve_warehouse(spark, warehouse),
        menu,
        time_zone,
    )
    flow.run(interval)
    return flow.gold.read()


def bronze_landing(
    spark: SparkSession,
    data: DataSource,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Write every raw record from the order topic to bronze so that downstream layers can be replayed."""
    records_df = (topic or _get_file_topic(data)).stream(spark)
    bronze = get_bronze_table(resolve_warehouse(spark, warehouse))
    await_streams(write_bronze(records_df, bronze, interval))
    return bronze.read()


def silver_parsing(
    spark: SparkSession,
    data: DataSource,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Parse stored bronze records into typed, nested orders, dropping those without an order id."""
    warehouse = resolve_warehouse(spark, warehouse)
    silver = warehouse.table(tables.SILVER)
    await_streams(write_silver(_read_bronze_stream(warehouse, data), silver, interval))
    return silver.read()


def silver_replay_new_fields(
    spark: SparkSession,
    data: DataSource,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Replay bronze into a new silver table whose schema adds the tip, channel and note sent by newer tills."""
    silver = resolve_warehouse(spark, warehouse).table(tables.SILVER_EXTENDED)
    records_df = stream_records(spark, data)
    await_streams(
        write_silver(
            records_df,
            silver,
            interval,
            fields=EXTENDED_EVENT_SCHEMA,
            keep=RECORD_POSITION,
        )
    )
    return silver.read()


def silver_backfill_merge(
    spark: SparkSession, data: DataSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge a topic replay into a stored copy of silver; `origin` distinguishes existing from backfilled rows."""
    warehouse = resolve_warehouse(spark, warehouse)
    silver = warehouse.table(tables.SILVER_BACKFILLED)
    if not silver.exists():
        silver.replace(read_orders(spark, data).withColumn("origin", F.lit("stored")))
    backfill_silver(read_records(spark, data), silver)
    if warehouse.table(tables.SILVER).exists():
        backfill_flow(silver.read(), warehouse)
    return silver.read()


def expectation_metrics(
    spark: SparkSession,
    data: DataSource,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count the records that passed and failed each of the pipeline's two data quality rules, per arrival day."""
    quality_log = resolve_warehouse(spark, warehouse).table(tables.QUALITY_LOG)
    await_streams(track_quality(stream_records(spark, data), quality_log, interval))
    failed_count = F.col("checked") - F.col("passed")
    failure_metrics = {
        "failed": failed_count,
        "fail_rate": F.try_divide(failed_count, "checked"),
    }
    return quality_log.read().withColumns(failure_metrics)


def payload_quarantine(
    spark: SparkSession,
    data: DataSource,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Route each record to silver or quarantine, and return the quarantined records with their rejection reasons."""
    warehouse = resolve_warehouse(spark, warehouse)
    records_df = _read_bronze_stream(warehouse, data)
    silver = warehouse.table(tables.SILVER)
    quarantine = warehouse.table(tables.QUARANTINE)
    await_streams(
        write_silver(records_df, silver, interval),
        land_quarantine(records_df, quarantine, interval),
    )
    return quarantine.read()


def quarantine_repair(
    spark: SparkSession, data: DataSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Recover orders that were dropped only because of a wrapped payload or a malformed order id."""
    warehouse = resolve_warehouse(spark, warehouse)
    return recover_dropped(_read_bronze_stream(warehouse, data), warehouse).read()


def repairs_to_gold(
    spark: SparkSession,
    data: DataSource,
    warehouse: Warehouse | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Run the pipeline, add recovered and backfilled orders to silver, and return the complete gold table."""
    flow = OrderFlow(
        topic or _get_file_topic(data), resolve_warehouse(spark, warehouse)
    )
    for stage in run_repair_stages(flow, read_orders(spark, data)):
        log.info("%s is complete after stage %d", flow.gold.name, stage)
    return flow.gold.read()


def gold_dashboard_polling(spark: SparkSession, data: DataSource) -> DataFrame:
    """Poll the three panels after each stage of `repairs_to_gold`, as a long-running dashboard would."""
    warehouse = Warehouse.scratch(spark)
    menu = read_menu(spark, data)
    # The reader uses a separate catalog namespace and shares only the files with the writers.
    gold = Warehouse(
        spark, warehouse.root.path, f"{warehouse.namespace}_dashboard"
    ).table(tables.GOLD)
    stages = run_repair_stages(
        OrderFlow(_get_file_topic(data), warehouse, menu), read_orders(spark, data)
    )
    poll_dfs = [
        poll_dashboard(gold, menu).select(F.lit(stage).alias("poll_no"), "*")
        for stage in stages
    ]
    return reduce(DataFrame.unionByName, poll_dfs)


def bronze_archive(
    spark: SparkSession,
    data: DataSource,
    warehouse: Warehouse | None = None,
    keep_days: int = 30,
) -> DataFrame:
    """Archive expired daily partitions from a stored copy of bronze, and return a manifest of both stores."""
    warehouse = resolve_warehouse(spark, warehouse)
    stores = archive.RecordStores.of(warehouse)
    if not stores.bronze.exists():
        stores.bronze.replace(with_arrival_day(read_records(spark, data)))
    if has_batch_writer(stores.bronze) or warehouse.table(tables.SILVER).exists():
        archive.archive_flow(warehouse, keep_days)
    else:
        archive.archive_old_records(stores.bronze, stores.archive, keep_days)
    return archive.build_manifest(stores)


def rebuild_from_archive(
    spark: SparkSession,
    data: DataSource,
    warehouse: Warehouse | None = None,
    keep_days: int = 30,
) -> DataFrame:
    """Run the pipeline, archive bronze, rebuild silver and gold from both stores, and return a replay report."""
    warehouse = resolve_warehouse(spark, warehouse)
    flow = OrderFlow(_get_file_topic(data), warehouse, archivable=True)
    flow.run()
    archive.archive_flow(warehouse, keep_days)
    archive.rebuild_layers(warehouse)
    return archive.build_replay_report(
        archive.RecordStores.of(warehouse), flow.gold.read()
    )


def _read_bronze_stream(warehouse: Warehouse, data: DataSource) -> DataFrame:
    """Stream raw records, preferring the warehouse's bronze table because downstream checkpoints track its files."""
    bronze = get_bronze_table(warehouse)
    return bronze.stream() if bronze.exists() else stream_records(warehouse.spark, data)


def _get_file_topic(data: DataSource) -> Topic:
    return RecordFiles(dataset_path(data, "topic_records"))
