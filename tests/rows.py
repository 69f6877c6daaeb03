"""Builders for small test inputs. All orders, forms and payloads in the tests are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.schemas import EVENT_SCHEMA, RECORD_SCHEMA, Fields, to_ddl
from tillflow.sources.datasets import DATASETS, stream_dataset
from tillflow.sources.warehouse import Table, Warehouse

INT_MAX = 2**31 - 1

# Monday 2024-03-04 00:00 UTC.
MONDAY_EPOCH_SECONDS = 1_709_510_400


def make_timestamp(seconds: int, micros: int = 0) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(
        seconds=seconds, microseconds=micros
    )


def entry(name: str | None, quantity=1, price=10) -> dict:
    return {"name": name, "quantity": quantity, "price": price}


def order(**changes) -> dict:
    defaults = {
        "order_id": 100_001,
        "table_id": "T3",
        "customer_per_order": 2,
        "payment_mode": "UPI",
        "items": [entry("Masala Dosa", 2, 70), entry("Coffee", 3, 15)],
        "amount": 185,
        "timestamp": MONDAY_EPOCH_SECONDS,
    }
    return defaults | changes


def record(
    payload: dict | str | bytes | None,
    offset: int,
    at: datetime | None = None,
    **changes,
) -> dict:
    serialized = json.dumps(payload) if isinstance(payload, dict) else payload
    defaults = {
        "topic": "orders",
        "record_partition": 0,
        "record_offset": offset,
        "record_key": None,
        "record_value": (
            serialized.encode() if isinstance(serialized, str) else serialized
        ),
        "record_time": at or make_timestamp(MONDAY_EPOCH_SECONDS + 5),
        "record_time_type": 0,
    }
    return defaults | changes


def make_header(draft_id: int, at: datetime | None = None, **changes) -> dict:
    defaults = {
        "till_id": 1,
        "table_id": "T2",
        "customer_per_order": 2,
        "payment_mode": "CARD",
    }
    return {
        "draft_id": draft_id,
        **defaults,
        "submitted_at": at or make_timestamp(MONDAY_EPOCH_SECONDS),
        **changes,
    }


def make_line(draft_id: int, name: str | None, quantity: str | None, **changes) -> dict:
    return {
        "draft_id": draft_id,
        "name": name,
        "quantity": quantity,
        "entered_at": make_timestamp(MONDAY_EPOCH_SECONDS),
    } | changes


def change(change_id: int, name: str, price: int | None, at: datetime) -> dict:
    return {"change_id": change_id, "name": name, "price": price, "effective_at": at}


def make_arrow_table(rows: Iterable[Mapping], schema: Fields) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def make_df(spark: SparkSession, rows: Iterable[Mapping], schema: Fields) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_orders_df(spark: SparkSession, orders: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, orders, EVENT_SCHEMA)


def make_records_df(spark: SparkSession, payloads: Iterable) -> DataFrame:
    """Build a DataFrame with one record per payload and offsets starting at 0."""
    return make_df(
        spark,
        (record(payload, offset) for offset, payload in enumerate(payloads)),
        RECORD_SCHEMA,
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


class LandingZone:
    """An input directory where each delivery appends one Parquet file to a dataset."""

    def __init__(self, spark: SparkSession, path: Path):
        self.path = path
        self._spark = spark
        self._deliveries = 0
        for name in DATASETS:
            self.folder(name).mkdir(parents=True)
            self.deliver(name, [])

    def folder(self, name: str) -> Path:
        return self.path / f"{name}.parquet"

    def deliver(self, name: str, rows: Iterable[Mapping]) -> Path:
        self._deliveries += 1
        target_path = self.folder(name) / f"delivery-{self._deliveries}.parquet"
        temp_path = target_path.with_name(".unfinished")
        pq.write_table(make_arrow_table(rows, DATASETS[name]), temp_path)
        return temp_path.rename(target_path)

    def stream(self, name: str) -> DataFrame:
        return stream_dataset(self._spark, str(self.path), name)


def reopen_with_new_catalog(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse under a new namespace to simulate a new session without a persistent catalog."""
    return Warehouse(
        warehouse.spark, warehouse.root.path, f"{warehouse.namespace}_again"
    )


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def delete_last_commit(table: Table) -> None:
    """Simulate a stream crashing after writing its last batch but before committing it to the checkpoint."""
    sink_checkpoint = table.folder / f"progress-{table.files_of().name}"
    commits_dir = (
        local_path(
            (
                sink_checkpoint if sink_checkpoint.exists() else table.home / "progress"
            ).path
        )
        / "commits"
    )
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in commits_dir.iterdir():
        if file.name.strip(".").split(".")[0] == str(last_batch_id):
            file.unlink()


def write_uncommitted_files(df: DataFrame, output_dir: str) -> None:
    """Simulate a job killed after its tasks wrote `df` to `output_dir` but before the job committed."""
    df.write.parquet(f"{output_dir}/_temporary/0/task_202403040000_0000_m_000000")
