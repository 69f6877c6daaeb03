"""Hot key detection and salted joins, to avoid straggler tasks on skewed data.

Adaptive query execution also splits skewed joins, but it detects skew by compressed size. Rows from a stuck
producer are nearly identical and compress so well that the skew goes undetected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Limits the number of hot keys collected to the driver.
_MAX_HOT_KEYS = 1_000

# Keys with fewer rows are not worth salting, regardless of their share of the data.
MIN_HOT_ROWS = 10_000


def find_frequent_values(
    df: DataFrame, value: Column, min_share: float, num_shards: int = 64
) -> DataFrame:
    """Find approximate heavy hitters, returning `value`, `estimated_rows` and the total count `all_rows`.

    The result includes every value in at least `min_share` of the rows, and none below half that share.
    Each task builds a frequent-items sketch whose error is under a quarter of that share. The sketches
    are first merged into `num_shards` groups so that no task receives a sketch from every other task.
    """
    max_items_tracked = F.lit(int(16 / min_share))
    sketches = df.groupBy((F.spark_partition_id() % num_shards).alias("shard")).agg(
        F.count("*").alias("rows"),
        F.call_function("approx_top_k_accumulate", value, max_items_tracked).alias(
            "sketch"
        ),
    )
    # Group by a constant so that empty input produces no rows instead of an empty sketch.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("all_rows"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
    )
    estimates = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), max_items_tracked
    )
    candidates = merged.select(
        F.inline(estimates).alias("value", "estimated_rows"), "all_rows"
    )
    return candidates.filter(
        F.col("estimated_rows") >= 0.75 * min_share * F.col("all_rows")
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the keys that `join_salted` should salt, using one pass over the key columns."""
    frequent_hashes = find_frequent_values(df, F.xxhash64(*keys), 1 / _MAX_HOT_KEYS)
    return _collect_hot_key_hashes(
        frequent_hashes, F.col("value"), "estimated_rows", MIN_HOT_ROWS
    )


def find_hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], count_col: str, min_rows: int | None = None
) -> list[int]:
    """Return hot key hashes like `find_hot_keys`, using precomputed row counts per key."""
    return _collect_hot_key_hashes(
        counts, F.xxhash64(*keys), count_col, min_rows or MIN_HOT_ROWS
    )


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_key_hashes: Sequence[int],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join with hot keys salted across tasks. Equivalent to `df.join(lookup, keys, how)` for inner and left joins.

    The join keys must have the same types on both sides. Hot key rows are salted by the `spread_by` columns
    if given, or else by input partition id, which distributes even identical rows. The matching lookup row
    is replicated for each salt.
    """
    if not hot_key_hashes:
        return df.join(lookup, list(keys), how)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Build a single SQL expression; `isin` would make one JVM call per key.
    columns_sql = ", ".join(f"`{key}`" for key in keys)
    hashes_sql = ", ".join(f"{key}L" for key in hot_key_hashes)
    num_salts = F.when(
        F.expr(f"xxhash64({columns_sql}) IN ({hashes_sql})"), num_partitions
    ).otherwise(1)
    salt_source = F.xxhash64(*spread_by) if spread_by else F.spark_partition_id()
    salted = df.withColumn("_salt", F.pmod(salt_source, num_salts).cast("int"))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _collect_hot_key_hashes(
    counts: DataFrame, key_hash: Column, count_col: str, min_rows: int
) -> list[int]:
    hot_key_counts = counts.filter(F.col(count_col) >= min_rows).orderBy(
        F.desc(count_col)
    )
    return [row[0] for row in hot_key_counts.select(key_hash).take(_MAX_HOT_KEYS)]
