"""Order anomaly detection based on the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012).

Each order is described by a few coarsely binned features, and the model counts how often each value occurs.
A value's surprise is log(count of the feature's most frequent value / count of this value), and an order's
score is the sum over its features. Counts are robust to the extreme values that the score is meant to detect.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.forms import party_size
from tillflow.functions.items import sum_columns, menu_lookup
from tillflow.functions.times import event_day
from tillflow.menu import Menu
from tillflow.models.features import CategoricalFeature
from tillflow.operators.gold import with_units
from tillflow.operators.skew import find_hot_keys_from_counts, join_salted
from tillflow.sources.scratch import materialize

# Broadcast threshold for a feature's lookup table. The itemsets of a large menu can far exceed it.
_MAX_BROADCAST_BYTES = 8 << 20
_ROW_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class OrderAnomalyModel:
    """A histogram-based anomaly model. `surprises` has one row per feature (`trait`) and value."""

    surprises: DataFrame
    menu: Menu
    traits: dict[str, Column]

    @classmethod
    def fit(cls, orders: DataFrame, menu: Menu, time_zone: str) -> OrderAnomalyModel:
        features = _build_features(menu, time_zone)
        features_df = with_units(orders, menu).select(
            *(value.alias(name) for name, value in features.items())
        )
        counts = (
            features_df.unpivot([], None, "trait", "value")
            .groupBy("trait", "value")
            .count()
        )
        max_count = F.max("count").over(Window.partitionBy("trait"))
        return cls(
            materialize(
                counts.withColumn("surprise", F.ln(max_count / F.col("count")))
            ),
            menu,
            features,
        )

    def score(self, orders: DataFrame) -> DataFrame:
        """Add a `<trait>_surprise` per feature, their sum as `score`, and the top contributor as `main_reason`."""
        size_bytes = F.sum(F.octet_length("value") + _ROW_OVERHEAD_BYTES).alias("bytes")
        feature_stats = (
            self.surprises.groupBy("trait")
            .agg(size_bytes, F.max("count").alias("commonest"))
            .collect()
        )
        large_features = {
            row.trait for row in feature_stats if row.bytes > _MAX_BROADCAST_BYTES
        }
        # Values not seen in training get a pseudo-count of 0.5.
        unseen_score = math.log(
            max((2 * row.commonest for row in feature_stats), default=1)
        )
        score_cols = {name: f"{name}_surprise" for name in self.traits}
        feature_cols = {f"_{name}": value for name, value in self.traits.items()}
        scored = with_units(orders, self.menu).withColumns(feature_cols)
        for name, score_col in score_cols.items():
            join_keys = [f"_{name}"]
            lookup_df = (
                self.surprises.filter(F.col("trait") == name)
                .drop("trait")
                .toDF(*join_keys, "_count", score_col)
            )
            if name in large_features:
                hot_keys = find_hot_keys_from_counts(lookup_df, join_keys, "_count")
                scored = join_salted(
                    scored, lookup_df.drop("_count"), join_keys, hot_keys, "left"
                )
            else:
                scored = scored.join(
                    F.broadcast(lookup_df.drop("_count")), join_keys, "left"
                )
        reasons = (
            F.struct(F.col(score_cols[name]).alias("size"), F.lit(name).alias("trait"))
            for name in score_cols
        )
        return scored.fillna(unseen_score, list(score_cols.values())).select(
            *orders.columns,
            *score_cols.values(),
            sum(map(F.col, score_cols.values())).alias("score"),
            F.greatest(*reasons)["trait"].alias("main_reason"),
        )


def _build_features(menu: Menu, time_zone: str) -> dict[str, Column]:
    """Return each feature as a short, non-null string column, keyed by name."""
    item_flags = [(item.units > 0).cast("int") for item in menu]
    units = sum_columns(
        F.greatest(item.units, F.lit(0)).cast("double") for item in menu
    )
    list_value = sum_columns(item.units.cast("double") * item.price for item in menu)
    num_guests = party_size(F.col("customer_per_order"))
    other_entries = F.array_size("items") - sum_columns(item_flags)

    def abs_log_price_ratio(entry: Column) -> Column:
        list_price = menu_lookup(entry["name"], menu, lambda item: item.price)
        charged_price = F.when(entry["price"] < 1, 0.5).otherwise(entry["price"])
        return F.abs(F.log2(F.try_divide(charged_price, list_price)))

    features = {
        "items": F.concat_ws("", *item_flags),
        "price": F.zeroifnull(
            F.bround(F.array_max(F.transform("items", abs_log_price_ratio)))
        ),
        "entries": F.ceil(F.log2(other_entries + 1)),
        "portions": F.bround(F.log2(units / F.coalesce(num_guests, F.lit(1)))),
        "amount": F.bround(2 * F.log2(F.try_divide("amount", list_value))),
        "party": num_guests,
        "time": CategoricalFeature.local_hour(F.col("timestamp"), time_zone).index,
        "date": F.trunc(event_day(F.col("timestamp")), "quarter"),
    }
    return {
        name: F.coalesce(value.cast("string"), F.lit("none"))
        for name, value in features.items()
    }
