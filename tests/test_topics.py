import pytest

from tests.rows import (
    make_df,
    make_timestamp,
    write_uncommitted_files,
    order,
    make_orders_df,
)
from tillflow.jobs.publishing import publish_orders
from tillflow.operators.topic_health import find_offset_gaps
from tillflow.schemas import RECORD_SCHEMA, RECORD_POSITION
from tillflow.sources.topics import (
    KafkaTopic,
    MutualTls,
    RecordFiles,
    redact_private_key,
    rename_kafka_columns,
)
from tillflow.streaming.flow import OrderFlow


@pytest.fixture
def pem_files(tmp_path) -> list[str]:
    # Dummy PEM files for testing, not real certificates or keys.
    for name in ("ca", "certificate", "key"):
        (tmp_path / name).write_text(f"made-up {name}")
    return [str(tmp_path / name) for name in ("ca", "certificate", "key")]


def test_kafka_read_options_use_mutual_tls_and_tolerate_data_loss(pem_files):
    assert KafkaTopic(
        "broker.invalid:9093", "orders", MutualTls(*pem_files)
    ).read_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9093",
        "kafka.security.protocol": "SSL",
        "kafka.ssl.truststore.type": "PEM",
        "kafka.ssl.truststore.certificates": "made-up ca",
        "kafka.ssl.keystore.type": "PEM",
        "kafka.ssl.keystore.certificate.chain": "made-up certificate",
        "kafka.ssl.keystore.key": "made-up key",
        "kafka.ssl.endpoint.identification.algorithm": "https",
        "subscribe": "orders",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "100000000",
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": "1000000",
    }


def test_tls_and_hostname_verification_are_configurable(pem_files):
    plaintext_topic = KafkaTopic("broker.invalid:9092", "orders")
    assert plaintext_topic.write_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "topic": "orders",
    }
    tls = MutualTls(*pem_files, verify_hostname=False)
    assert tls.options()["kafka.ssl.endpoint.identification.algorithm"] == ""


def test_missing_pem_file_fails_flow_before_reading(warehouse, pem_files):
    tls = MutualTls(*pem_files[:2], key_file=pem_files[2] + ".absent")
    flow = OrderFlow(KafkaTopic("broker.invalid:9093", "orders", tls), warehouse)
    with pytest.raises(FileNotFoundError):
        flow.run()
    assert not flow.bronze.exists()


def test_private_key_is_redacted_from_plans(spark, pem_files):
    redact_private_key(spark)
    options = ", ".join(
        f"'{key}' = '{value}'" for key, value in MutualTls(*pem_files).options().items()
    )
    plan = spark.sql(
        f"EXPLAIN EXTENDED CREATE TEMPORARY VIEW v USING rate OPTIONS ({options})"
    ).first()[0]
    assert "made-up ca" in plan and "made-up key" not in plan


def test_kafka_columns_map_to_record_schema(spark):
    fields = {
        "key": "binary",
        "value": "binary",
        "topic": "string",
        "partition": "int",
        "offset": "bigint",
    }
    fields |= {"timestamp": "timestamp", "timestampType": "int"}
    kafka_df = make_df(
        spark,
        [dict(zip(fields, (None, b"{}", "orders", 3, 9, make_timestamp(5), 0)))],
        fields,
    )
    records_df = rename_kafka_columns(kafka_df)
    assert records_df.dtypes == list(RECORD_SCHEMA.items())
    assert tuple(records_df.drop("record_time").first()) == (
        "orders",
        3,
        9,
        None,
        b"{}",
        0,
    )


def test_file_topic_records_have_null_keys_and_unique_contiguous_offsets(
    spark, tmp_path
):
    topic = RecordFiles(str(tmp_path / "topic"))
    orders_df = make_orders_df(spark, [order()] * 30).repartition(3)
    publish_orders(orders_df, topic)
    write_uncommitted_files(topic.read(spark), topic.path)
    publish_orders(orders_df, topic)
    records_df = topic.read(spark)
    assert (
        records_df.count()
        == records_df.select(*RECORD_POSITION).distinct().count()
        == 60
    )
    assert records_df.filter("record_key IS NOT NULL").isEmpty()
    assert find_offset_gaps(records_df).isEmpty()


def test_file_topic_publish_is_idempotent_per_label_even_after_empty_batch(
    spark, tmp_path
):
    topic = RecordFiles(str(tmp_path / "topic"))
    for label, num_orders in (
        ("a-0", 2),
        ("a-1", 0),
        ("a-2", 3),
        ("a-2", 3),
        ("a-10", 1),
    ):
        publish_orders(make_orders_df(spark, [order()] * num_orders), topic, label)
    assert (
        topic.read(spark).count()
        == topic.read(spark).select(*RECORD_POSITION).distinct().count()
        == 6
    )
