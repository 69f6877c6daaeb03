"""Multiset operations for tables with no primary key and any number of duplicates. Comparisons are null-safe."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of copies of a row that a task generates at once.
_COPIES_PER_CHUNK = 100_000


def count_copies(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each distinct row, using the left side's columns, with its `left_copies` and `right_copies`."""
    is_left = F.col("_is_left")
    combined = left.withColumn("_is_left", F.lit(True)).union(
        right.select(*left.columns, F.lit(False))
    )
    return combined.groupBy(*left.columns).agg(
        F.count_if(is_left).alias("left_copies"),
        F.count_if(~is_left).alias("right_copies"),
    )


def except_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Like `left.exceptAll(right)`, but avoids generating all copies of a heavily duplicated row in one task."""
    count_diff = F.col("left_copies") - F.col("right_copies")
    return repeat_rows(count_copies(left, right), count_diff).select(*left.columns)


def repeat_rows(
    df: DataFrame, repeat_count: Column, chunk: int = _COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row `repeat_count` times, or drop it if that is not positive. Large counts span multiple tasks."""
    counted = df.withColumn("_times", repeat_count)
    remaining = F.col("_times") - F.col("_done")
    chunks = (
        counted.filter(F.col("_times") > chunk)
        .withColumn(
            "_done", F.explode(F.sequence(F.lit(0), F.col("_times") - 1, F.lit(chunk)))
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "_done")
        .select(*df.columns, F.least(remaining, F.lit(chunk)).alias("_times"))
    )
    all_chunks = counted.filter(F.col("_times").between(1, chunk)).unionByName(chunks)
    repeat_expr = F.explode(F.array_repeat(F.lit(True), F.col("_times").cast("int")))
    return all_chunks.withColumn("_copy", repeat_expr).select(*df.columns)
