"""Readers for input datasets, each stored as a `<name>.parquet` file or directory under a data directory."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillflow import schemas
from tillflow.menu import MAX_MENU_ITEMS, Menu
from tillflow.sources.storage import UNLIMITED_FILE_AGE, MAX_BATCH_BYTES, Folder

DATASETS = {
    "topic_records": schemas.RECORD_SCHEMA,
    "order_events": schemas.EVENT_SCHEMA,
    "draft_orders": schemas.DRAFT_ORDER,
    "draft_lines": schemas.DRAFT_LINE,
    "menu": schemas.MENU,
    "price_changes": schemas.PRICE_CHANGE,
}


class StreamableTable(Protocol):
    def read(self) -> DataFrame: ...

    def stream(self) -> DataFrame: ...


@dataclass(frozen=True)
class Datasets:
    """A data directory whose files can be overridden by `tables` (e.g. a flow's silver table) and a `menu`."""

    folder: str | None = None
    tables: Mapping[str, StreamableTable] = field(default_factory=dict)
    menu: Menu | None = None
    max_menu_items: int = MAX_MENU_ITEMS


# The location of the datasets: either a data directory path or a Datasets.
DataSource = str | Datasets


def dataset_path(data: DataSource, name: str) -> str:
    folder = _as_dataset_source(data).folder
    if folder is None:
        raise ValueError(f"reading {name} needs a data folder")
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data: DataSource, name: str) -> DataFrame:
    """Read a snapshot of a dataset using its declared schema."""
    if table := _as_dataset_source(data).tables.get(name):
        return table.read().select(*DATASETS[name])
    return spark.read.schema(schemas.to_ddl(DATASETS[name])).parquet(
        dataset_path(data, name)
    )


def read_records(spark: SparkSession, data: DataSource) -> DataFrame:
    """Read the order topic's records, which are also the rows of the bronze table."""
    return read_dataset(spark, data, "topic_records")


def read_orders(spark: SparkSession, data: DataSource) -> DataFrame:
    """Read the stored silver orders."""
    return read_dataset(spark, data, "order_events")


def read_drafts(spark: SparkSession, data: DataSource) -> tuple[DataFrame, DataFrame]:
    """Read the headers and lines of submitted draft orders."""
    return read_dataset(spark, data, "draft_orders"), read_dataset(
        spark, data, "draft_lines"
    )


def read_price_changes(spark: SparkSession, data: DataSource) -> DataFrame:
    return read_dataset(spark, data, "price_changes")


def read_menu(spark: SparkSession, data: DataSource) -> Menu:
    source = _as_dataset_source(data)
    return source.menu or Menu.from_table(
        read_dataset(spark, data, "menu"), source.max_menu_items
    )


def stream_dataset(spark: SparkSession, data: DataSource, name: str) -> DataFrame:
    """Read a dataset as a file stream."""
    if table := _as_dataset_source(data).tables.get(name):
        return table.stream()
    return stream_files(spark, dataset_path(data, name), DATASETS[name])


def stream_records(spark: SparkSession, data: DataSource) -> DataFrame:
    return stream_dataset(spark, data, "topic_records")


def stream_drafts(spark: SparkSession, data: DataSource) -> tuple[DataFrame, DataFrame]:
    """Stream draft headers and lines. Batch size is unlimited, since a limit could split a draft across batches."""
    headers, lines = (
        stream_files(
            spark, dataset_path(data, name), DATASETS[name], max_batch_bytes=None
        )
        for name in ("draft_orders", "draft_lines")
    )
    return headers, lines


def stream_files(
    spark: SparkSession,
    path: str,
    fields: schemas.Fields,
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
    **options: str | bool,
) -> DataFrame:
    """Stream a Parquet file, or the files arriving in a directory, using the given schema."""
    if Folder(spark, path).is_file():
        # The file source requires a directory or glob, so wrap the file name in a glob that matches only it.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    if max_batch_bytes and "maxFilesPerTrigger" not in options:
        options["maxBytesPerTrigger"] = str(max_batch_bytes)
    reader = spark.readStream.schema(schemas.to_ddl(fields)).options(
        maxFileAge=UNLIMITED_FILE_AGE, **options
    )
    return reader.parquet(path)


def _as_dataset_source(data: DataSource) -> Datasets:
    return data if isinstance(data, Datasets) else Datasets(str(data))
