"""Models trained on the stored orders. Predictive models train only on orders before a cutoff date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import tables
from tillflow.functions.forms import party_size
from tillflow.models.add_ons import evaluate_add_ons
from tillflow.models.clusters import cluster_baskets
from tillflow.models.demand import forecast_demand, price_elasticities
from tillflow.models.features import is_before, save_weights
from tillflow.models.party import PartyModel
from tillflow.models.payment import PaymentModel
from tillflow.models.unusual import OrderAnomalyModel
from tillflow.operators.baskets import count_baskets
from tillflow.operators.gold import widen_orders, with_units
from tillflow.rules import DEFAULT_RULES, LOCAL_TIME_ZONE
from tillflow.sources.datasets import (
    DataSource,
    read_menu,
    read_orders,
    read_price_changes,
)
from tillflow.sources.warehouse import Warehouse

# The first UTC day that is held out from training.
CUTOFF = date(2024, 2, 26)


def payment_mode_model(
    spark: SparkSession,
    data: DataSource,
    warehouse: Warehouse | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict payment mode probabilities for held-out orders and those with a missing or invalid mode."""
    orders = read_orders(spark, data)
    is_training = is_before(cutoff) & F.col("payment_mode").isin(
        *DEFAULT_RULES.payment_modes
    ).eqNullSafe(True)
    model = PaymentModel.fit(orders.filter(is_training), LOCAL_TIME_ZONE)
    if warehouse:
        save_weights(model.weights, warehouse.table(tables.PAYMENT_WEIGHTS))
    scored = model.predict(orders.filter(~is_training))
    return scored.select(
        "order_id", "timestamp", "amount", "payment_mode", "p_cash", "p_card", "p_upi"
    )


def party_size_model(
    spark: SparkSession,
    data: DataSource,
    warehouse: Warehouse | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict the number of guests for held-out orders and those with a missing or invalid party size."""
    orders = read_orders(spark, data)
    is_training = (
        is_before(cutoff) & party_size(F.col("customer_per_order")).isNotNull()
    )
    model = PartyModel.fit(orders.filter(is_training), LOCAL_TIME_ZONE)
    if warehouse:
        save_weights(model.weights, warehouse.table(tables.PARTY_WEIGHTS))
    scored = model.predict(orders.filter(~is_training))
    return scored.select(
        "order_id", "timestamp", "table_id", "customer_per_order", "predicted_party"
    )


def item_demand_forecast(
    spark: SparkSession, data: DataSource, cutoff: date = CUTOFF, days: int = 14
) -> DataFrame:
    """Return forecast and actual daily units per menu item from the cutoff onward, for purchasing."""
    menu = read_menu(spark, data)
    gold = widen_orders(read_orders(spark, data), menu, with_day=True)
    return forecast_demand(gold, menu, cutoff, days)


def add_on_recommendations(
    spark: SparkSession, data: DataSource, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend an add-on item for each partial basket and evaluate it on held-out orders."""
    orders = read_orders(spark, data)
    menu = read_menu(spark, data)
    flagged_orders = with_units(orders, menu).withColumn(
        "is_history", is_before(cutoff)
    )
    baskets = count_baskets(flagged_orders, menu, by=["is_history"])
    is_history = F.col("is_history")
    return evaluate_add_ons(
        baskets.filter(is_history), baskets.filter(~is_history), menu
    )


def basket_clusters(
    spark: SparkSession, data: DataSource, clusters: int = 4
) -> DataFrame:
    """Cluster orders and describe each cluster by its mix of menu items."""
    menu = read_menu(spark, data)
    return cluster_baskets(widen_orders(read_orders(spark, data), menu), menu, clusters)


def price_elasticity(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate the price elasticity of demand for each menu item."""
    menu = read_menu(spark, data)
    gold = widen_orders(read_orders(spark, data), menu, with_day=True)
    return price_elasticities(gold, menu, read_price_changes(spark, data))


def unusual_order_scores(spark: SparkSession, data: DataSource) -> DataFrame:
    """Score each order for anomalies in items, amount, party size and time, and report the main reason."""
    orders = read_orders(spark, data)
    model = OrderAnomalyModel.fit(orders, read_menu(spark, data), LOCAL_TIME_ZONE)
    return model.score(orders).drop("items")
