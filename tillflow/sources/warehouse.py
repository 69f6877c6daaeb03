"""Tables written by Spark as plain directories and registered as views, with comments, in one namespace.

    <root>/<table>/current                  pointer to the current directory; absent until the first replacement
    <root>/<table>/<folder>/<writer>/...    Parquet files, from a streaming file sink or partitioned by `batch_id=N`

Each view lists its files on every query and fails if they are missing. Plain files cannot be overwritten
atomically, so a replacement writes to a new directory and switches to it with a single ALTER VIEW.
"""

from __future__ import annotations

import re
import threading
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.sources.scratch import scratch_folder
from tillflow.sources.storage import (
    UNLIMITED_FILE_AGE,
    MAX_BATCH_BYTES,
    Folder,
    OwnFolder,
)

DEFAULT_NAMESPACE = "restaurant_sales"

# The directory name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A write task handles the output of at most this many read tasks, regardless of partition size.
_READERS_PER_WRITER = 8

# Small Parquet pages let a filter on the sort column skip most of a file.
_SORTED_FILE_OPTIONS = {"parquet.page.row.count.limit": "2000"}


@dataclass(frozen=True)
class TableSpec:
    """A table's name, comment and layout.

    For tables where each batch stores only changes, `query` derives the view from the stored `{rows}`.
    Each job that appends to the table has its own directory, listed in `writers`.
    """

    name: str
    comment: str = ""
    partition_by: str | None = None
    sort_by: str | None = None
    query: str | None = None
    writers: tuple[str, ...] = ("data",)
    partition_type: str = "date"

    @property
    def partition_columns(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    def clustered(self, df: DataFrame) -> DataFrame:
        """Cluster rows by partition before a write, salting to spread large partitions across tasks."""
        if self.partition_by:
            salt = F.floor(F.spark_partition_id() / _READERS_PER_WRITER)
            df = (
                df.withColumn("_share", salt)
                .hint("rebalance", self.partition_by, "_share")
                .drop("_share")
            )
        return (
            df.sortWithinPartitions(*self.partition_columns, self.sort_by)
            if self.sort_by
            else df
        )


class Warehouse:
    """A catalog namespace and the directory that holds its tables, in a file format such as Parquet or ORC.

    A run deletes the table versions it wrote once they have been superseded for `grace_seconds`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = DEFAULT_NAMESPACE,
        table_format: str = "parquet",
        grace_seconds: float = 3_600,
    ):
        self.spark = spark
        self.root = Folder(spark, root).absolute()
        self.namespace = _validate_identifier(namespace)
        self.table_format = _validate_identifier(table_format)
        self.grace_seconds = grace_seconds
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION :path",
            {"path": self.root.path},
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint directory, for a run with no prior state."""
        namespace = f"{DEFAULT_NAMESPACE}_{uuid.uuid4().hex[:12]}"
        return cls(spark, scratch_folder(spark, "warehouse").path, namespace)

    def table(self, spec: TableSpec) -> Table:
        return Table(self, spec)


def resolve_warehouse(spark: SparkSession, warehouse: Warehouse | None) -> Warehouse:
    """Return the given warehouse, or create a scratch warehouse if it is None."""
    return warehouse or Warehouse.scratch(spark)


class Table:
    """A file-backed table. Every read resolves the current directory, so it sees all completed writes."""

    def __init__(
        self,
        warehouse: Warehouse,
        spec: TableSpec,
        unpublished_dir: Folder | None = None,
    ):
        self.spark = warehouse.spark
        self.spec = spec
        self.name = f"{warehouse.namespace}.{_validate_identifier(spec.name)}"
        self.format = warehouse.table_format
        self.home = warehouse.root / spec.name
        self._warehouse = warehouse
        self._unpublished = unpublished_dir
        self._known_columns: dict[str, StructType] = {}
        self._filled_sinks: set[str] = set()
        self._view: str | None = None
        # Both a stream's micro-batches and the thread awaiting the stream call `attach`.
        self._attaching = threading.Lock()
        self._own_folders: list[tuple[float, OwnFolder]] = []

    @property
    def folder(self) -> Folder:
        return self._current()[0]

    def files_of(self, writer: str | None = None) -> Folder:
        return self.folder / (writer or self.spec.writers[0])

    def exists(self) -> bool:
        return bool(self._filled(self.folder))

    def declare(self, schema: StructType) -> None:
        """Declare the write schema. Raise ValueError if it differs from the stored schema."""
        folder = self.folder
        declared_schema = self._without_layout(schema.toNullable())
        if not self._filled(folder):
            self._view = None
            folder.create()
        elif changed_columns := _diff_schemas(self._columns(folder), declared_schema):
            raise ValueError(
                f"{self.name} needs a rebuild, since these changed: {', '.join(changed_columns)}"
            )
        self._known_columns = {folder.path: declared_schema}

    def attach(self) -> None:
        """Create or update the table's view in the session catalog to point at its current files."""
        with self._attaching:
            view_sql = None if self._unpublished else self._current_view()
            if self._view and not view_sql:
                raise FileNotFoundError(
                    f"the files of {self.name} are gone from {self.folder.path}"
                )
            if view_sql != self._view:
                clauses = f"COMMENT {self.spec.comment!r} TBLPROPERTIES ('home' = {self.home.path!r})"
                create_sql = f"CREATE VIEW IF NOT EXISTS {self.name} {clauses}"
                self.spark.sql(
                    f"{f'ALTER VIEW {self.name}' if self._is_in_catalog() else create_sql} AS {view_sql}"
                )
                self._view = view_sql

    def read(self) -> DataFrame:
        """Read a snapshot of the whole table."""
        self.attach()
        return self.served(self.stored())

    def stored(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the raw stored rows, including `batch_id`. File listing is limited to `partitions` if given."""
        folder, condition = self._current()
        schema, dfs = self._schema(folder), []
        for data_dir in self._filled(folder):
            scan_dirs = (
                [data_dir]
                if partitions is None
                else (self._partition(data_dir, value) for value in partitions)
            )
            if paths := [scan_dir.path for scan_dir in scan_dirs if scan_dir.exists()]:
                dfs.append(
                    self.spark.read.load(
                        paths, self.format, schema, basePath=data_dir.path
                    )
                )
        dfs = dfs or [self.spark.read.load([], self.format, schema).limit(0)]
        return reduce(DataFrame.unionByName, dfs).filter(condition)

    def served(self, stored_df: DataFrame) -> DataFrame:
        """Return stored rows as readers see them: drop `batch_id` and apply the spec's query, if any."""
        df = stored_df.drop("batch_id")
        return self.spark.sql(self.spec.query, rows=df) if self.spec.query else df

    def stream(self) -> DataFrame:
        """Stream the rows appended to the table, excluding the partition column."""
        folder, condition = self._current()
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=MAX_BATCH_BYTES, maxFileAge=UNLIMITED_FILE_AGE
        )
        schema, dfs = self._schema(folder), []
        for writer in self.spec.writers:
            (folder / writer).create()
            dfs.append(reader.load((folder / writer).path, self.format, schema))
        return (
            reduce(DataFrame.unionByName, dfs)
            .filter(condition)
            .drop("batch_id", *self.spec.partition_columns)
        )

    def append(
        self, df: DataFrame, batch_id: int | None = None, writer: str | None = None
    ) -> None:
        """Append rows as one batch, atomically per partition.

        Existing data for the same `batch_id` is kept, so replaying a micro-batch is idempotent.
        """
        self.declare(df.schema)
        data_dir = self.files_of(writer)
        batch_id = time.time_ns() if batch_id is None else batch_id
        if _sink_metadata_folder(data_dir).exists():
            raise ValueError(
                f"{self.name} is written by a stream, whose log would hide other files"
            )
        batch_name = f"batch_id={batch_id}"
        partition_col = self.spec.partition_by
        # Skip partitions already committed for this batch: a stream would read rewritten files as new rows.
        if partition_col and (
            committed := [
                unquote(name.partition("=")[2])
                for name in data_dir.names_holding(batch_name)
            ]
        ):
            df = df.filter(
                ~F.coalesce(
                    F.col(partition_col).cast("string"), F.lit(_NULL_PARTITION)
                ).isin(committed)
            )
        if not _has_files(data_dir / batch_name):
            options = _SORTED_FILE_OPTIONS if self.spec.sort_by else {}
            df_writer = (
                self.spec.clustered(df).withColumn("batch_id", F.lit(batch_id)).write
            )
            partition_by = [*self.spec.partition_columns, "batch_id"]
            df_writer.save(
                data_dir.path,
                self.format,
                "overwrite",
                partition_by,
                partitionOverwriteMode="dynamic",
                **options,
            )
        if not self.exists():
            # An empty batch creates no partitions, so write an empty file to record the schema.
            empty_df = self.stored().drop("batch_id", *self.spec.partition_columns)
            partition_dir = (
                self._partition(data_dir, None) if partition_col else data_dir
            )
            empty_df.write.save(
                (partition_dir / batch_name).path, self.format, "append"
            )
        self.attach()

    def replace(self, df: DataFrame, batch_id: int = -1) -> None:
        """Replace the table's data and schema. `df` may read from this table."""
        with self.rebuilding() as staging_table:
            staging_table.append(df, batch_id)

    @contextmanager
    def rebuilding(self) -> Iterator[Table]:
        """Yield an empty staging table, which becomes the current version only if the block succeeds."""
        self._is_in_catalog()
        folder = self.home.fresh("rows")
        staging_table = Table(self._warehouse, self.spec, folder)
        try:
            yield staging_table
        except Exception:
            folder.remove()
            raise
        (self.home / "current").write_text(folder.name)
        self._known_columns = staging_table._known_columns
        self.attach()
        self._own_folders.append((time.monotonic(), folder))
        while (
            self._own_folders[1:]
            and time.monotonic() - self._own_folders[1][0]
            >= self._warehouse.grace_seconds
        ):
            self._own_folders.pop(0)[1].remove()

    def restrict(self, condition: str) -> None:
        """Persist a SQL row filter that applies to all subsequent batch and streaming reads."""
        (self.home / "current").write_text(f"{self.folder.name} WHERE {condition}")

    def _current(self) -> tuple[Folder, str]:
        if self._unpublished:
            return self._unpublished, "true"
        pointer = self.home / "current"
        name, _, condition = (
            pointer.read_text() if pointer.exists() else "rows"
        ).partition(" WHERE ")
        return self.home / name, condition or "true"

    def _current_view(self) -> str | None:
        folder, condition = self._current()
        columns = ", ".join(
            f"`{name.replace('`', '``')}`" for name in self._columns(folder).names
        )
        for name in self.spec.partition_columns:
            columns += f", CAST({name} AS {self.spec.partition_type}) AS {name}"
        sources = (
            f"{self.format}.`{data_dir.path}`" for data_dir in self._filled(folder)
        )
        union_sql = " UNION ALL ".join(
            f"SELECT {columns} FROM {source} WHERE {condition}" for source in sources
        )
        return (
            self.spec.query.format(rows=f"({union_sql})")
            if union_sql and self.spec.query
            else union_sql or None
        )

    def _filled(self, folder: Folder) -> list[Folder]:
        return [
            data_dir
            for data_dir in (folder / writer for writer in self.spec.writers)
            if self._is_filled(data_dir)
        ]

    def _is_filled(self, data_dir: Folder) -> bool:
        """Return whether the directory contains any files visible to readers.

        Checking a streaming sink makes Spark list all its files, so a positive result is cached.
        """
        if not _has_files(data_dir):
            return False
        if (
            data_dir.path not in self._filled_sinks
            and _sink_metadata_folder(data_dir).exists()
        ):
            if not self.spark.read.load(
                data_dir.path, self.format, "unread int"
            ).inputFiles():
                return False
            self._filled_sinks.add(data_dir.path)
        return True

    def _columns(self, folder: Folder) -> StructType:
        """Return the declared schema of the data files, or infer it if none was declared."""
        if (
            schema := self._known_columns.get(folder.path)
        ) is None or not folder.exists():
            if not (data_dirs := self._filled(folder)):
                raise FileNotFoundError(f"{self.name} has no files in {folder.path}")
            schema = self._without_layout(
                self.spark.read.load(data_dirs[0].path, self.format).schema
            )
            self._known_columns = {folder.path: schema}
        return schema

    def _schema(self, folder: Folder) -> StructType:
        schema = StructType(list(self._columns(folder)))
        for name in self.spec.partition_columns:
            schema.add(name, self.spec.partition_type)
        return schema.add("batch_id", "long")

    def _without_layout(self, schema: StructType) -> StructType:
        return StructType(
            [
                field
                for field in schema
                if field.name not in ("batch_id", self.spec.partition_by)
            ]
        )

    def _partition(self, data_dir: Folder, value: object) -> Folder:
        return (
            data_dir
            / f"{self.spec.partition_by}={_NULL_PARTITION if value is None else value}"
        )

    def _is_in_catalog(self) -> bool:
        """Return whether the table name is in the catalog. Raise ValueError if it refers to a different table."""
        if not self.spark.catalog.tableExists(self.name):
            return False
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        if properties.get("home") != self.home.path:
            raise ValueError(
                f"the catalog's {self.name} is not stored in {self.home.path}; use another namespace"
            )
        return True


def _sink_metadata_folder(data_dir: Folder) -> Folder:
    """Return the streaming file sink's metadata log directory. If it exists, readers see only the files it lists."""
    return data_dir / "_spark_metadata"


def _has_files(folder: Folder) -> bool:
    """Check recursively for files, since an in-progress or interrupted commit can leave empty partition directories."""
    return any("=" not in name or _has_files(folder / name) for name in folder.names())


def _diff_schemas(stored_schema: StructType, declared_schema: StructType) -> list[str]:
    """Return the columns whose name, type or comment differs.

    Comments are compared only if the stored schema has any, since not every file format preserves them.
    """
    has_comments = any("comment" in field.metadata for field in stored_schema)

    def get_field_signatures(schema: StructType) -> set[tuple]:
        return {
            (field.name, field.dataType, has_comments and field.metadata.get("comment"))
            for field in schema
        }

    return sorted(
        {
            name
            for name, *_ in get_field_signatures(stored_schema)
            ^ get_field_signatures(declared_schema)
        }
    )


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"{name!r} may hold only letters, digits and underscores")
    return name
