import shutil
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tests.comparing import to_multiset
from tests.rows import (
    make_df,
    reopen_with_new_catalog,
    write_uncommitted_files,
    local_path,
    order,
)
from tillflow.session import session_settings
from tillflow.sources.scratch import Steps, scratch_folder
from tillflow.sources.warehouse import TableSpec, Warehouse
from tillflow.streaming.sinks import append_stream, await_streams

UNPARTITIONED_SPEC = TableSpec("plain", "It's a test.")
DAY_PARTITIONED_SPEC = TableSpec("by_day", "By day.", "day")


def make_daily_df(spark, *rows):
    return make_df(
        spark, [{"day": day, "n": n} for day, n in rows], {"day": "date", "n": "int"}
    )


def test_replace_preserves_name_and_comment_and_allows_schema_changes(spark, warehouse):
    table = warehouse.table(UNPARTITIONED_SPEC)
    for df in (
        spark.range(3),
        spark.range(5),
        spark.range(2).withColumn("more", F.lit("x")),
    ):
        table.replace(df)
        assert to_multiset(
            spark.sql(f"SELECT * FROM {warehouse.namespace}.plain")
        ) == to_multiset(df)
        assert spark.catalog.getTable(table.name).description == "It's a test."


def test_failed_replace_preserves_published_rows(spark, warehouse):
    warehouse.table(UNPARTITIONED_SPEC).replace(spark.range(3))
    with pytest.raises(PySparkException):
        warehouse.table(UNPARTITIONED_SPEC).replace(
            spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull())
        )
    assert (
        warehouse.table(UNPARTITIONED_SPEC).read().count()
        == reopen_with_new_catalog(warehouse).table(UNPARTITIONED_SPEC).read().count()
        == 3
    )


def test_append_does_not_commit_files_staged_by_killed_run(spark, warehouse):
    table = warehouse.table(UNPARTITIONED_SPEC)
    table.append(spark.range(1))
    write_uncommitted_files(spark.range(1, 4), table.files_of().path)
    table.append(spark.range(1, 4))
    assert to_multiset(table.read()) == to_multiset(spark.range(4))


def test_cleanup_removes_only_superseded_versions_of_current_run_after_grace_period(
    spark, warehouse
):
    def list_version_dirs() -> set[str]:
        return set((warehouse.root / "plain").names()) - {"current"}

    default_grace_table = warehouse.table(UNPARTITIONED_SPEC)
    for _ in range(3):
        default_grace_table.replace(spark.range(1))
    previous_run_dirs = list_version_dirs()
    zero_grace_table = Warehouse(
        spark, warehouse.root.path, warehouse.namespace, grace_seconds=0
    ).table(UNPARTITIONED_SPEC)
    for _ in range(3):
        zero_grace_table.replace(zero_grace_table.read().union(spark.range(1)))
    assert zero_grace_table.read().count() == 4
    assert len(previous_run_dirs) == 3 and list_version_dirs() == previous_run_dirs | {
        zero_grace_table.folder.name
    }


@pytest.mark.parametrize(
    "spec", [UNPARTITIONED_SPEC, DAY_PARTITIONED_SPEC], ids=lambda spec: spec.name
)
def test_reader_with_separate_catalog_sees_every_replace_and_append(
    spark, warehouse, spec
):
    writer = Warehouse(
        spark, warehouse.root.path, warehouse.namespace, grace_seconds=0
    ).table(spec)
    reader = reopen_with_new_catalog(warehouse).table(spec)
    for n in range(6):
        writer.replace(make_daily_df(spark, (date(2024, 3, n + 1), n)))
        assert [row.n for row in reader.read().collect()] == [n]
    assert spark.table(reader.name).count() == 1
    writer.append(make_daily_df(spark, (None, 7)))
    assert sorted(row.n for row in spark.table(reader.name).collect()) == [5, 7]
    writer.replace(make_daily_df(spark))
    assert reader.read().isEmpty() and spark.table(reader.name).isEmpty()


def test_read_raises_when_table_files_are_missing(spark, warehouse):
    table = warehouse.table(UNPARTITIONED_SPEC)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    shutil.rmtree(local_path(table.files_of().path))
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(AnalysisException):
        spark.table(table.name).count()


def test_replace_with_schema_change_is_atomic_for_concurrent_readers(spark, warehouse):
    table = warehouse.table(UNPARTITIONED_SPEC)
    observed_counts = set()

    def rebuild() -> None:
        for n in range(2, 6):
            table.replace(spark.range(n).withColumn(f"column_{n}", F.lit(n)))

    table.replace(spark.range(1))
    with ThreadPoolExecutor() as pool:
        rebuild_future = pool.submit(rebuild)
        while not rebuild_future.done():
            observed_counts.add(spark.table(table.name).count())
        rebuild_future.result()
    assert observed_counts <= {1, 2, 3, 4, 5} and spark.table(table.name).columns == [
        "id",
        "column_5",
    ]


def test_retry_completes_partial_batch_without_duplicates(spark, warehouse):
    table = warehouse.table(DAY_PARTITIONED_SPEC)
    rows = [(date(2024, 3, 1), 1), (None, 2), (date(2024, 3, 3), 3)]
    for batch_id, num_rows in ((0, 1), (1, 2), (1, 3), (1, 3)):
        table.append(make_daily_df(spark, *rows[:num_rows]), batch_id)
    reopened_table = reopen_with_new_catalog(warehouse).table(DAY_PARTITIONED_SPEC)
    assert to_multiset(reopened_table.read().select("day", "n")) == to_multiset(
        make_daily_df(spark, rows[0], *rows)
    )
    assert spark.catalog.getTable(reopened_table.name).description == "By day."
    assert [row.n for row in table.stored([None, date(2024, 3, 2)]).collect()] == [2]


def test_interrupted_commit_creates_no_table_and_retry_preserves_existing_files(
    spark, warehouse
):
    table = warehouse.table(DAY_PARTITIONED_SPEC)
    rows = [(date(2024, 3, 1), 1), (None, 2), (date(2024, 3, 3), 3)]
    spark.range(9).toDF("n").write.parquet(
        (table.files_of() / ".spark-staging-0/day=2024-03-01/batch_id=0").path
    )
    (table.files_of() / "day=2024-03-01").create()
    assert not table.exists()
    table.append(make_daily_df(spark, *rows[:2]), 0)
    existing_files = set(table.read().inputFiles())
    table.append(make_daily_df(spark, *rows), 0)
    assert existing_files < set(table.read().inputFiles())
    assert to_multiset(table.read().select("day", "n")) == to_multiset(
        make_daily_df(spark, *rows)
    )


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_appended_files_are_sorted(spark, warehouse, partition_by):
    table = warehouse.table(TableSpec("sorted", partition_by=partition_by, sort_by="n"))
    table.append(
        make_daily_df(
            spark, *((date(2024, 3, 1 + n % 2), n * 37 % 100) for n in range(100))
        ).coalesce(1)
    )
    for file in table.read().inputFiles():
        values = [row.n for row in spark.read.parquet(file).collect()]
        assert values == sorted(values)


def test_exists_ignores_files_not_in_sink_metadata_log(spark, warehouse):
    table = warehouse.table(UNPARTITIONED_SPEC)
    spark.range(1).write.parquet(table.files_of().path)
    # Fake a sink metadata log with one empty batch and a temp file that is not a batch.
    (table.files_of() / "_spark_metadata/0").write_text("v1")
    (table.files_of() / "_spark_metadata/1.tmp").write_text("v1\nunfinished")
    assert not table.exists()


def test_skewed_day_partition_is_written_by_multiple_tasks(spark):
    day = F.date_from_unix_date(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500).cast("int")
    )
    skewed_df = spark.range(0, 60_000, numPartitions=64).withColumn("day", day)
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "40",
    }
    with session_settings(spark, no_coalesce_conf):
        partition_ids = (
            DAY_PARTITIONED_SPEC.clustered(skewed_df)
            .select(F.spark_partition_id().alias("task"))
            .toArrow()["task"]
        )
    assert (
        len(partition_ids) == 60_000
        and max(Counter(partition_ids.to_pylist()).values()) < 10_000
    )


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    table = warehouse.table(UNPARTITIONED_SPEC)
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(spark.range(7))
    assert (snapshot_df.count(), table.read().count()) == (3, 7)


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.table(UNPARTITIONED_SPEC).append(spark.range(1))
    for catalog in (warehouse, reopen_with_new_catalog(warehouse)):
        with pytest.raises(ValueError, match="rebuild"):
            catalog.table(UNPARTITIONED_SPEC).append(
                spark.range(1).withColumn("more", F.lit(1))
            )


def test_replace_does_not_overwrite_same_named_table_at_different_location(
    spark, warehouse, tmp_path
):
    spark.range(2).write.saveAsTable(f"{warehouse.namespace}.managed")
    warehouse.table(UNPARTITIONED_SPEC).replace(spark.range(3))
    other_warehouse = Warehouse(spark, str(tmp_path), warehouse.namespace)
    for target_warehouse, spec in (
        (warehouse, TableSpec("managed")),
        (other_warehouse, UNPARTITIONED_SPEC),
    ):
        with pytest.raises(ValueError, match="another namespace"):
            target_warehouse.table(spec).replace(spark.range(9))
    assert spark.read.table(f"{warehouse.namespace}.managed").count() == 2
    assert warehouse.table(UNPARTITIONED_SPEC).read().count() == 3


def test_streams_and_batch_jobs_cannot_append_to_same_table(warehouse, inbox):
    inbox.deliver("order_events", [order()])
    streaming_table = warehouse.table(UNPARTITIONED_SPEC)
    batch_table = warehouse.table(TableSpec("batched"))
    await_streams(append_stream(inbox.stream("order_events"), streaming_table))
    batch_table.append(streaming_table.read())
    with pytest.raises(ValueError, match="by a stream"):
        streaming_table.append(batch_table.read())
    with pytest.raises(ValueError, match="by batch jobs"):
        append_stream(inbox.stream("order_events"), batch_table)


def test_scratch_folders_are_under_session_checkpoint_dir(spark):
    checkpoint_dir = local_path(spark.conf.get("spark.checkpoint.dir"))
    assert local_path(scratch_folder(spark, "x").path).parent == checkpoint_dir


def test_intermediate_files_are_removed_on_context_exit(spark):
    with Steps(spark) as steps:
        files = [local_path(file) for file in steps.keep(spark.range(3)).inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_namespace_must_be_valid_identifier(spark, tmp_path):
    with pytest.raises(ValueError):
        Warehouse(spark, str(tmp_path), "two words")
