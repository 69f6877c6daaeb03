"""Order segmentation using k-means on each order's mix of menu items."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.aggregates import total
from tillflow.functions.items import sum_columns
from tillflow.menu import Menu
from tillflow.sources.scratch import materialize


def compute_order_mixes(gold: DataFrame, menu: Menu) -> DataFrame:
    """Return the `mix` (each item's share of total units) and `orders` count for each combination of units.

    Negative units count as 0, and the mix of an order without units is null.
    """
    units = [
        F.greatest(item.units, F.lit(0)).alias(item.quantity_column) for item in menu
    ]
    counts = gold.groupBy(*units).agg(F.count("*").alias("orders"))
    total_units = F.col("size")
    return counts.withColumn(
        "size", sum_columns(item.units.cast("bigint") for item in menu)
    ).select(
        F.when(
            total_units > 0, F.array(*(item.units / total_units for item in menu))
        ).alias("mix"),
        "orders",
    )


def cluster_baskets(
    gold: DataFrame, menu: Menu, num_clusters: int, num_runs: int = 3
) -> DataFrame:
    """Return the `centre` and the cluster's `orders` per cluster and menu item. Clusters are numbered by size.

    K-means runs on the distinct mixes, weighted by order count. This has the same optimum as running on
    all orders, but scans them once rather than on every iteration. K-means can converge to a poor local
    optimum, so the best of `num_runs` fits is used.
    """
    all_mixes = materialize(compute_order_mixes(gold, menu))
    mixes = all_mixes.filter(F.col("mix").isNotNull()).withColumn(
        "features", array_to_vector("mix")
    )
    # MLlib's k-means needs at least two distinct points.
    centres = [row.mix for row in mixes.select("mix").distinct().take(2)] or [
        [0.0] * len(menu)
    ]
    if len(centres) == 1:
        predictions = mixes.withColumn("prediction", F.lit(0))
    else:
        k_means = KMeans(k=num_clusters, weightCol="orders", maxIter=200, tol=1e-5)
        models = (k_means.setSeed(seed).fit(mixes) for seed in range(num_runs))
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centres, predictions = [
            centre.tolist() for centre in best_model.clusterCenters()
        ], best_model.transform(mixes)
    # With fewer distinct mixes than clusters, pad with empty clusters that repeat the last centre.
    centres += [centres[-1]] * (num_clusters - len(centres))

    cluster_summaries = (
        F.struct(
            F.map_from_arrays(F.lit(menu.names), F.lit(centre)).alias("coordinates"),
            total(F.when(F.col("prediction") == index, F.col("orders"))).alias(
                "orders"
            ),
        )
        for index, centre in enumerate(centres)
    )
    return (
        predictions.agg(
            F.array(*cluster_summaries).alias("clusters"),
            total("orders").alias("all_orders"),
        )
        .select(F.inline("clusters"), "all_orders")
        .withColumn("cluster_no", F.row_number().over(Window.orderBy(F.desc("orders"))))
        .select(
            "cluster_no",
            F.explode("coordinates").alias("name", "centre"),
            "orders",
            "all_orders",
        )
    )
