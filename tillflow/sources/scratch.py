"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from tillflow.session import session_settings
from tillflow.sources.storage import Folder, OwnFolder

_MATERIALIZE_SETTINGS = {
    # Delete shuffle files when a query ends, instead of waiting for the JVM to garbage-collect its plan.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches sent to Python use off-heap buffers that executors never release.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """A new path below the shared folder that `spark.checkpoint.dir` names.

    Only a session that runs on a single machine may leave the setting out.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir).fresh(prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back. The files are kept because the result depends on them."""
    return _write_and_read_back(df, scratch_folder(df.sparkSession, "result"))


class Steps:
    """Context manager that materializes intermediate DataFrames and deletes their files on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = scratch_folder(spark, "steps")

    def __enter__(self) -> "Steps":
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        return _write_and_read_back(df, self._folder.fresh("step"))


def _write_and_read_back(df: DataFrame, folder: Folder) -> DataFrame:
    spark = df.sparkSession
    with session_settings(spark, _MATERIALIZE_SETTINGS):
        df.write.parquet(folder.path, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder.path)
