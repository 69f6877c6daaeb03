"""Order amount distributions and audit sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.times import floor_div
from tillflow.operators.joins import join_null_safe
from tillflow.operators.ordering import with_running_aggregates

# Splits the 32-bit amounts into at most 65,536 blocks of at most 65,536 distinct values.
_AMOUNT_BLOCK_BITS = 16

# Number of random bits that a double can represent exactly.
_DOUBLE_BITS = 53


def exact_percentiles(
    orders: DataFrame, by: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute nearest-rank percentiles, min and max of the non-null amounts per group.

    Spark's `percentile` holds a group's distinct values in one task's memory; this ranks them in blocks.
    """
    scaled_rank = 100 * (F.col("orders_before") + F.col("orders"))

    def compute_percentile(percent: int) -> Column:
        return F.min(
            F.when(scaled_rank >= percent * F.col("orders_overall"), F.col("amount"))
        )

    return (
        _rank_amounts(orders, by, F.col("amount"))
        .groupBy(*by)
        .agg(
            F.sum("orders").alias("orders"),
            F.min("amount").alias("lowest"),
            *(compute_percentile(percent).alias(f"p{percent}") for percent in percents),
            F.max("amount").alias("highest"),
        )
    )


def approximate_percentiles(
    orders: DataFrame, by: Sequence[str], percents: Sequence[int], accuracy: int = 1_000
) -> DataFrame:
    """Estimate percentiles of non-null amounts per group in one pass, with relative rank error up to 1/accuracy."""
    estimates = F.percentile_approx(
        "amount", [percent / 100 for percent in percents], accuracy
    )
    return (
        orders.filter(F.col("amount").isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("orders"),
            *(
                estimates[index].alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ),
        )
    )


def revenue_deciles(orders: DataFrame) -> DataFrame:
    """Compute revenue and cumulative revenue share per order decile, largest amounts first.

    `ntile` would sort every order in one task. Instead, each distinct amount covers a range of ranks,
    which is split across the deciles it overlaps.
    """
    total_orders = F.col("orders_overall")
    decile = F.col("decile")
    start = F.col("orders_before")
    end = start + F.col("orders")

    def get_decile(rank: Column) -> Column:
        return F.call_function("div", 10 * rank, total_orders).cast("int") + 1

    def get_end_rank(decile_number: Column) -> Column:
        return floor_div(decile_number * total_orders + 9, 10)

    overlap = F.least(end, get_end_rank(decile)) - F.greatest(
        start, get_end_rank(decile - 1)
    )
    deciles = (
        _rank_amounts(orders, [], -F.col("amount").cast("bigint"))
        .withColumn(
            "decile", F.explode(F.sequence(get_decile(start), get_decile(end - 1)))
        )
        .filter(overlap > 0)
        .groupBy("decile")
        .agg(
            F.sum(overlap).alias("orders"),
            F.min("amount").alias("lowest"),
            F.max("amount").alias("highest"),
            F.sum(overlap * F.col("amount")).alias("revenue"),
        )
    )
    cumulative_window = Window.orderBy("decile")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.try_divide(
        F.sum("revenue").over(cumulative_window), F.sum("revenue").over(total_window)
    )
    return deciles.withColumn("cumulative_share", share)


def _rank_amounts(orders: DataFrame, by: Sequence[str], sort_key: Column) -> DataFrame:
    """Return each distinct amount per group with its `orders`, `orders_before` and `orders_overall` counts."""
    amount_counts = (
        orders.filter(F.col("amount").isNotNull())
        .groupBy(*by, "amount")
        .agg(F.count("*").alias("orders"))
        .withColumn("block", F.shiftright(sort_key, _AMOUNT_BLOCK_BITS))
    )
    ranked = with_running_aggregates(
        amount_counts, by, "block", sort_key, {"orders": F.sum("orders")}
    )
    return ranked.fillna({"orders_before": 0})


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample `size` rows per stratum without replacement, adding `draw_no` and `stratum_orders`.

    Each row gets an exponentially distributed arrival time and the earliest are selected. The times are
    derived from row hashes, so the sample is independent of row order and partitioning. Duplicate rows
    still need independent draws: with n copies remaining, the next interarrival time is exponential with
    rate n, which gives the earliest arrivals without materializing every copy.
    """
    copies = F.col("_copies")
    fingerprint = F.col("_fingerprint")

    def draw_interarrival_time(copy_index: Column) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(fingerprint, copy_index), 64 - _DOUBLE_BITS
        )
        return -F.log((bits + 1) / 2**_DOUBLE_BITS) / (copies - copy_index)

    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(F.lit(seed), *df.columns, *map(F.isnull, df.columns))
    arrival = sum(
        F.when(F.col("_copy") >= n, draw_interarrival_time(F.lit(n))).otherwise(0.0)
        for n in range(size)
    )
    arrival_window = Window.partitionBy(*strata).orderBy("_arrival")
    sampled = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_fingerprint", row_hash)
        .withColumn(
            "_copy", F.explode(F.sequence(F.lit(0), F.least(copies, F.lit(size)) - 1))
        )
        .select(*df.columns, arrival.alias("_arrival"))
        .withColumn("draw_no", F.row_number().over(arrival_window))
        .filter(F.col("draw_no") <= size)
        .drop("_arrival")
    )
    stratum_counts = df.groupBy(*strata).agg(F.count("*").alias("stratum_orders"))
    return join_null_safe(sampled, stratum_counts, strata)
