"""CLI for running the order flow and its maintenance jobs on a persistent warehouse, or any single plan."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillflow import tables
from tillflow.jobs.archive import RecordStores, archive_flow, rebuild_layers
from tillflow.jobs.backfill import backfill_flow
from tillflow.jobs.compaction import COMPACTABLE, compact
from tillflow.jobs.publishing import publish_forms, publish_orders
from tillflow.jobs.repairs import recover_dropped
from tillflow.menu import DEFAULT_MENU, MAX_MENU_ITEMS, Menu
from tillflow.plans import (
    audits,
    baskets,
    forms,
    gold,
    ingestion,
    learning,
    live,
    sales,
    topic,
)
from tillflow.session import build_session
from tillflow.sources.datasets import (
    Datasets,
    dataset_path,
    read_menu,
    read_orders,
    stream_drafts,
)
from tillflow.sources.storage import Folder
from tillflow.sources.topics import (
    MAX_BATCH_RECORDS,
    KafkaTopic,
    MutualTls,
    RecordFiles,
    Topic,
)
from tillflow.sources.warehouse import DEFAULT_NAMESPACE, Warehouse
from tillflow.streaming.flow import OrderFlow, get_bronze_table, rebuild_streamed_gold
from tillflow.streaming.sinks import await_streams

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingestion,
        gold,
        forms,
        sales,
        audits,
        topic,
        live,
        baskets,
        learning,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Parsers for plan settings passed on the command line, keyed by type annotation.
_SETTING_PARSERS = {
    int: int,
    int | None: int,
    float: float,
    str: str,
    str | None: str,
    date: date.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "plans":
        for name, plan in PLANS.items():
            print(f"{name:30}{plan.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillflow").setLevel(logging.INFO)
    try:
        options.run(build_session(options.local), options)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"tillflow: {error}\n")


def _run_flow(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _warehouse(spark, options)
    flow = OrderFlow(
        _topic(options),
        warehouse,
        _menu(options),
        options.time_zone,
        options.archivable,
    )
    for rule, counts in flow.run(options.interval).items():
        print(f"{rule}: {counts.passed} passed, {counts.dropped} dropped")


def _run_publish(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _warehouse(spark, options)
    datasets = _resolve_datasets(spark, options, warehouse)
    outcomes = warehouse.table(tables.FORM_OUTCOMES)
    menu = read_menu(spark, datasets)
    await_streams(
        publish_forms(
            *stream_drafts(spark, datasets),
            menu,
            _topic(options),
            outcomes,
            options.interval,
        )
    )
    print(f"{outcomes.name} tells which forms were sent, and why the others were not")


def _run_replay(spark: SparkSession, options: argparse.Namespace) -> None:
    publish_orders(
        _warehouse(spark, options).table(tables.SILVER).read(), _topic(options)
    )


def _run_rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _warehouse(spark, options)
    layers = warehouse.table(tables.SILVER), warehouse.table(tables.GOLD)
    rebuild_streamed_gold(*layers, _menu(options), options.time_zone)


def _run_repair(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _warehouse(spark, options)
    recover_dropped(get_bronze_table(warehouse).stream(), warehouse)
    if options.data:
        backfill_flow(read_orders(spark, options.data), warehouse)


def _run_archive(spark: SparkSession, options: argparse.Namespace) -> None:
    print(
        f"{archive_flow(_warehouse(spark, options), options.keep_days)} records archived"
    )


def _run_restore(spark: SparkSession, options: argparse.Namespace) -> None:
    rebuild_layers(_warehouse(spark, options), _menu(options), options.time_zone)


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _warehouse(spark, options)
    for spec in COMPACTABLE:
        if options.table in (None, spec.name) and compact(warehouse.table(spec)):
            print(f"{spec.name} compacted")


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _warehouse(spark, options)
    for spec in tables.ALL_TABLES:
        if (
            table := (
                get_bronze_table(warehouse)
                if spec is tables.BRONZE
                else warehouse.table(spec)
            )
        ).exists():
            table.attach()
    _write_or_show(spark.sql(options.statement), options)


def _run_plan(spark: SparkSession, options: argparse.Namespace) -> None:
    plan = PLANS[options.plan]
    parameters = inspect.signature(plan).parameters
    warehouse = _warehouse(spark, options) if options.warehouse else None
    optional_settings = {
        "warehouse": warehouse,
        "menu": _menu(options) if options.menu else None,
    }
    settings = {
        name: value
        for name, value in optional_settings.items()
        if value is not None and name in parameters
    }
    raw_settings = dict(options.set) | (
        {"interval": options.interval} if options.interval else {}
    )
    for name, raw_value in raw_settings.items():
        if (
            name not in parameters
            or parameters[name].annotation not in _SETTING_PARSERS
        ):
            raise ValueError(f"{options.plan} has no setting {name!r}")
        settings[name] = _SETTING_PARSERS[parameters[name].annotation](raw_value)
    _write_or_show(
        plan(spark, _resolve_datasets(spark, options, warehouse), **settings), options
    )


def _resolve_datasets(
    spark: SparkSession, options: argparse.Namespace, warehouse: Warehouse | None
) -> Datasets:
    """Resolve datasets from the data folder, falling back to the warehouse tables and the default menu."""

    def is_missing(name: str) -> bool:
        return (
            not options.data
            or not Folder(spark, dataset_path(options.data, name)).exists()
        )

    layers = {}
    if warehouse:
        layers = {
            "topic_records": RecordStores.of(warehouse),
            "order_events": warehouse.table(tables.SILVER),
        }
    fallbacks = {name: source for name, source in layers.items() if is_missing(name)}
    menu = _menu(options) if options.menu or is_missing("menu") else None
    return Datasets(options.data, fallbacks, menu, options.max_menu_items)


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.namespace)


def _menu(options: argparse.Namespace) -> Menu:
    if not options.menu:
        return DEFAULT_MENU
    return Menu.of(json.loads(Path(options.menu).read_text()), options.max_menu_items)


def _topic(options: argparse.Namespace) -> Topic:
    if options.topic_folder:
        return RecordFiles(
            options.topic_folder, options.topic, options.fail_on_data_loss
        )
    tls = (
        MutualTls(*options.tls, verify_hostname=not options.skip_hostname_check)
        if options.tls
        else None
    )
    read_options = (
        options.starting_offsets,
        options.fail_on_data_loss,
        options.max_records_per_batch,
    )
    return KafkaTopic(options.servers, options.topic, tls, *read_options)


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillflow", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine and not on a cluster",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, help_text: str, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--warehouse",
            required=handler is not _run_plan,
            metavar="DIR",
            help="folder of tables and progress",
        )
        subparser.add_argument("--namespace", default=DEFAULT_NAMESPACE)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    help_text = "ingest the topic into bronze, silver and gold"
    flow = add_command(
        "flow",
        _run_flow,
        help_text,
        _topic_options,
        _menu_options,
        _zone_options,
        _stream_options,
    )
    flow.add_argument(
        "--archivable", action="store_true", help="store bronze by arrival day"
    )

    help_text = "validate new order forms and send the accepted ones"
    publish = add_command(
        "publish",
        _run_publish,
        help_text,
        _topic_options,
        _menu_options,
        _stream_options,
    )
    publish.add_argument(
        "--data", required=True, metavar="DIR", help="folder that holds the forms"
    )

    add_command(
        "replay",
        _run_replay,
        "send all of silver to another consumer's topic",
        _topic_options,
    )

    help_text = "rebuild a stopped flow's gold under a new menu or time zone"
    add_command("rebuild-gold", _run_rebuild, help_text, _menu_options, _zone_options)

    archive = add_command(
        "archive",
        _run_archive,
        "move old days out of a stopped flow's archivable bronze",
    )
    archive.add_argument("--keep-days", type=int, default=30)

    help_text = "rebuild a stopped flow's silver and gold from its archive and bronze"
    add_command("restore", _run_restore, help_text, _menu_options, _zone_options)

    repair = add_command(
        "repair",
        _run_repair,
        "add recoverable and missing orders to a stopped flow's silver",
    )
    repair.add_argument(
        "--data", metavar="DIR", help="folder whose order_events are to be backfilled"
    )

    compaction = add_command(
        "compact", _run_compact, "merge the small batches of stopped live jobs' tables"
    )
    compaction.add_argument(
        "--table", choices=[spec.name for spec in COMPACTABLE], help="only this one"
    )

    sql = add_command("sql", _run_sql, "query the warehouse's tables", _output_options)
    sql.add_argument("statement")

    help_text = "run one plan on a data folder or on the warehouse's bronze and silver"
    run = add_command(
        "run", _run_plan, help_text, _menu_options, _stream_options, _output_options
    )
    run.add_argument("plan", choices=PLANS, metavar="PLAN")
    run.add_argument("--data", metavar="DIR", help="folder of input datasets")
    run.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a setting of the plan",
    )
    commands.add_parser("plans", help="list the plans")
    return parser


def _topic_options(parser: argparse.ArgumentParser) -> None:
    transport = parser.add_mutually_exclusive_group(required=True)
    transport.add_argument(
        "--servers", metavar="HOST:PORT", help="Kafka bootstrap servers"
    )
    transport.add_argument(
        "--topic-folder", metavar="DIR", help="record files in place of a broker"
    )
    parser.add_argument("--topic", default="orders")
    parser.add_argument(
        "--tls", nargs=3, metavar=("CA", "CERT", "KEY"), help="PEM files for mutual TLS"
    )
    parser.add_argument("--skip-hostname-check", action="store_true")
    parser.add_argument(
        "--starting-offsets",
        default="earliest",
        help="where a first run starts on a broker",
    )
    parser.add_argument(
        "--max-records-per-batch", type=int, default=MAX_BATCH_RECORDS, metavar="N"
    )
    parser.add_argument(
        "--fail-on-data-loss",
        action="store_true",
        help="stop if unread input has expired",
    )


def _menu_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--menu", metavar="FILE", help="JSON object of dishes and prices, in menu order"
    )
    parser.add_argument(
        "--max-menu-items", type=int, default=MAX_MENU_ITEMS, metavar="N"
    )


def _zone_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--time-zone", default="UTC", help="the zone in which gold shows times"
    )


def _stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--interval",
        help="keep running, such as every '10 seconds'; else drain and stop",
    )


def _output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        metavar="DIR",
        help="write the whole result to this new Parquet folder",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show without --output"
    )
