"""The order topic, backed by Kafka or by a directory of record files with the same schema."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from pathlib import Path
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.schemas import RECORD_SCHEMA, to_ddl
from tillflow.sources.datasets import stream_files
from tillflow.sources.storage import Folder

# Maps each record column to its name in the Kafka source.
_KAFKA_COLUMNS = {
    "topic": "topic",
    "record_partition": "partition",
    "record_offset": "offset",
    "record_key": "key",
    "record_value": "value",
    "record_time": "timestamp",
    "record_time_type": "timestampType",
}

# Kafka's timestamp type for a timestamp set by the producer.
_CREATE_TIME = 0

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1

# Cap the micro-batch size so that a failure while processing a Kafka backlog loses at most one batch of work.
MAX_BATCH_RECORDS = 100_000_000


class Topic(Protocol):
    """Interface for publishing payloads and streaming records."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the records as a streaming DataFrame with `RECORD_SCHEMA`."""

    def publish(self, payloads: DataFrame, idempotency_key: str | None = None) -> None:
        """Publish each row's `value` as a record with no key. Retries reuse the same `idempotency_key`."""


@dataclass(frozen=True)
class MutualTls:
    """Paths to PEM files on the submitting machine. Their contents are passed as options, so executors need no copy."""

    ca_file: str
    certificate_file: str
    key_file: str
    verify_hostname: bool = True

    def options(self) -> dict[str, str]:
        """Return Kafka client options, which include the private key. Raise FileNotFoundError for a missing file."""
        return {
            "kafka.security.protocol": "SSL",
            "kafka.ssl.truststore.type": "PEM",
            "kafka.ssl.truststore.certificates": Path(self.ca_file).read_text(),
            "kafka.ssl.keystore.type": "PEM",
            "kafka.ssl.keystore.certificate.chain": Path(
                self.certificate_file
            ).read_text(),
            "kafka.ssl.keystore.key": Path(self.key_file).read_text(),
            "kafka.ssl.endpoint.identification.algorithm": (
                "https" if self.verify_hostname else ""
            ),
        }


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's `spark-sql-kafka-0-10` connector."""

    servers: str
    name: str
    tls: MutualTls | None = None
    starting_offsets: str = "earliest"
    fail_on_data_loss: bool = False
    max_records_per_batch: int | None = MAX_BATCH_RECORDS
    # Splits the backlog of a hot partition across several tasks.
    max_records_per_task: int = 1_000_000

    def read_options(self) -> dict[str, str]:
        options = self._client_options() | {
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            "maxRecordsPerPartition": str(self.max_records_per_task),
        }
        if self.max_records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_records_per_batch)
        return options

    def write_options(self) -> dict[str, str]:
        return self._client_options() | {"topic": self.name}

    def stream(self, spark: SparkSession) -> DataFrame:
        options = self.read_options()
        redact_private_key(spark)
        return rename_kafka_columns(spark.readStream.load(format="kafka", **options))

    def publish(self, payloads: DataFrame, idempotency_key: str | None = None) -> None:
        """Publish with at-least-once delivery: `idempotency_key` is ignored and a retried task resends its records."""
        options = self.write_options()
        redact_private_key(payloads.sparkSession)
        payloads.select("value").write.save(format="kafka", **options)

    def _client_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers} | (
            self.tls.options() if self.tls else {}
        )


def rename_kafka_columns(df: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to match `RECORD_SCHEMA`."""
    return df.select(
        *(
            F.col(kafka_name).alias(record_name)
            for record_name, kafka_name in _KAFKA_COLUMNS.items()
        )
    )


def redact_private_key(spark: SparkSession) -> None:
    """Redact the private key option in query plans and event logs, since Spark's default patterns do not match it."""
    config_key = "spark.sql.redaction.options.regex"
    pattern = r"ssl\.keystore\.key"
    current_regex = spark.conf.get(config_key)
    if pattern not in current_regex:
        spark.conf.set(config_key, f"{current_regex}|{pattern}")


@dataclass(frozen=True)
class RecordFiles:
    """A topic backed by Parquet files, for Kafka topic exports or sites without a broker."""

    path: str
    name: str = "orders"
    fail_on_data_loss: bool = False
    max_files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        rate_limit = (
            {"maxFilesPerTrigger": str(self.max_files_per_batch)}
            if self.max_files_per_batch
            else {}
        )
        options = {
            "ignoreMissingFiles": not self.fail_on_data_loss,
            "recursiveFileLookup": True,
        }
        return stream_files(spark, self.path, RECORD_SCHEMA, **options, **rate_limit)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records published so far."""
        return spark.read.schema(to_ddl(RECORD_SCHEMA)).parquet(
            self.path, recursiveFileLookup=True
        )

    def publish(self, payloads: DataFrame, idempotency_key: str | None = None) -> None:
        """Publish the records atomically as one delivery, unless one with this `idempotency_key` already exists.

        Concurrent publishers to one directory are not supported. Each task writes a new topic partition with
        offsets starting at 0, which gives unique (partition, offset) pairs and contiguous offsets without a shuffle.
        """
        topic_dir, idempotency_key = (
            Folder(payloads.sparkSession, self.path),
            idempotency_key or uuid.uuid4().hex,
        )
        deliveries = [
            name for name in topic_dir.names() if name.startswith("delivery=")
        ]
        if any(name.partition("-")[2] == idempotency_key for name in deliveries):
            return
        first_partition = _next_partition(topic_dir, max(deliveries, default=None))
        partition = F.spark_partition_id() + first_partition
        records = payloads.select(
            F.lit(self.name).alias("topic"),
            partition.alias("record_partition"),
            F.monotonically_increasing_id()
            .bitwiseAND(_ROW_INDEX_MASK)
            .alias("record_offset"),
            F.lit(None).cast("binary").alias("record_key"),
            F.col("value").alias("record_value"),
            F.current_timestamp().alias("record_time"),
            F.lit(_CREATE_TIME).alias("record_time_type"),
        )
        with topic_dir.staging() as staging_dir:
            records.write.parquet(staging_dir.path)
            staging_dir.move_to(
                topic_dir / f"delivery={first_partition:010}-{idempotency_key}"
            )


def _next_partition(topic_dir: Folder, last_delivery: str | None) -> int:
    """Return the next unused partition ID.

    A delivery's directory name contains its first partition ID, and Spark numbers the part files by task.
    """
    if last_delivery:
        task_ids = (
            int(file_name.split("-")[1])
            for file_name in (topic_dir / last_delivery).names()
        )
        return (
            int(last_delivery.removeprefix("delivery=").partition("-")[0])
            + max(task_ids, default=0)
            + 1
        )
    if not topic_dir.exists():
        return 0
    return (
        RecordFiles(topic_dir.path)
        .read(topic_dir.spark)
        .agg(F.max("record_partition") + 1)
        .first()[0]
        or 0
    )
