"""Read corpus tables stored as `<name>.parquet` in a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.sources.storage import Folder

# A file up to this size may contain a single row group, which only one task can read.
_SMALL_FILE_BYTES = 128 << 20
_TASK_BYTES = 1 << 19


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(_get_table_location(spark, folder, name).path)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `documents` table, repartitioning for parallelism if it is a single small file."""
    docs = read_table(spark, folder, "documents")
    location = _get_table_location(spark, folder, "documents")
    if location.is_file() and (size := location.file_bytes()) <= _SMALL_FILE_BYTES:
        return docs.repartition(
            min(spark.sparkContext.defaultParallelism, size // _TASK_BYTES + 1),
            "doc_id",
        )
    return docs


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for rows in the given fold, assigned by the CRC-32 of `doc_id` as a string."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def _get_table_location(spark: SparkSession, folder: str, name: str) -> Folder:
    return Folder(spark, str(folder)) / f"{name}.parquet"
