"""Features for linear models that scan the orders once, regardless of the number of training iterations.

All features have low cardinality. Orders with the same features and label are aggregated into one weighted
row (a cell), and MLlib iterates over those rows. A fitted model is one weight per named feature. It can be
stored as a table, and scoring is a simple projection that also works on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import day_start, epoch_to_hour, to_local_seconds
from tillflow.sources.scratch import materialize
from tillflow.sources.warehouse import Table

# L2 regularisation strength, as a pseudo-count of orders.
_PRIOR_ORDERS = 50

# Maps each model target to its weights by feature name, including the `intercept`.
Weights = Mapping[str, Mapping[str, float]]


@dataclass(frozen=True)
class CategoricalFeature:
    """A categorical feature encoded as a non-null `index` into `labels`."""

    index: Column
    labels: Sequence[str]

    @classmethod
    def one_of(cls, value: Column, choices: Sequence[str]) -> CategoricalFeature:
        position = F.array_position(F.lit(list(choices)), value).cast("int")
        return cls(F.zeroifnull(position), ["other", *choices])

    @classmethod
    def local_hour(cls, epoch_seconds: Column, time_zone: str) -> CategoricalFeature:
        hour = epoch_to_hour(to_local_seconds(epoch_seconds, time_zone))
        return cls(F.zeroifnull(hour + 1), ["undated", *map(str, range(24))])


@dataclass(frozen=True)
class Features:
    """Numeric and categorical features by name. Numeric features are coarsely rounded and never null."""

    numbers: Mapping[str, Column]
    categories: Mapping[str, CategoricalFeature]

    @property
    def names(self) -> list[str]:
        """The name of each element of the feature vector, such as `table=T3`."""
        one_hot_names = (
            f"{name}={label}"
            for name, category in self.categories.items()
            for label in category.labels
        )
        return [*self.numbers, *one_hot_names]

    def training_cells(
        self, orders: DataFrame, label: Column, prior_labels: Sequence[int]
    ) -> DataFrame:
        """Aggregate orders into materialized training rows of `features`, `label` and `weight`.

        Each prior label adds one row with all-zero features, so the model can be fitted even without training data.
        """
        numeric_cols = [
            column.cast("double").alias(name) for name, column in self.numbers.items()
        ]
        index_cols = [
            category.index.alias(name) for name, category in self.categories.items()
        ]
        one_hot = (
            _one_hot(F.col(name), len(category.labels))
            for name, category in self.categories.items()
        )
        feature_array = F.concat(F.array(*self.numbers), *one_hot)
        counts = orders.groupBy(
            label.alias("label"), *numeric_cols, *index_cols
        ).count()
        training_df = counts.select(
            "label", F.col("count").alias("weight"), feature_array.alias("features")
        )
        priors = orders.sparkSession.tvf.explode(F.lit(list(prior_labels))).select(
            "col", F.lit(1), F.array_repeat(F.lit(0.0), len(self.names))
        )
        return materialize(training_df.union(priors)).withColumn(
            "features", array_to_vector("features")
        )

    def name_weights(
        self, coefficients: Iterable[float], intercept: float
    ) -> dict[str, float]:
        return dict(
            zip(
                [*self.names, "intercept"],
                map(float, [*coefficients, intercept]),
                strict=True,
            )
        )

    def linear_score(self, weights: Mapping[str, float]) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        score = F.lit(weights["intercept"])
        for name, column in self.numbers.items():
            score += column * weights[name]
        for name, category in self.categories.items():
            score += F.get(
                F.lit([weights[f"{name}={label}"] for label in category.labels]),
                category.index,
            )
        return score


def dampen_outliers(value: Column, threshold: int) -> Column:
    """Log-scale values above `threshold`, so that outliers still contribute but cannot dominate a fit."""
    return F.when(value > threshold, threshold + F.ln(value / threshold)).otherwise(
        value
    )


def get_fit_params(training_df: DataFrame) -> dict:
    """Return MLlib parameters that apply sample weights and regularise rare categories more strongly.

    Standardisation is disabled because rare features would barely be regularised. The few undated orders old
    enough to train on would then determine the predictions for all orders without a timestamp.
    """
    total_weight = training_df.agg(F.sum("weight")).first()[0]
    return {
        "weightCol": "weight",
        "standardization": False,
        "regParam": _PRIOR_ORDERS / total_weight,
    }


def save_weights(weights: Weights, table: Table) -> None:
    """Overwrite the table with one row per `target` and `feature`."""
    rows = (
        F.struct(F.lit(target), F.lit(feature), F.lit(weight))
        for target, feature_weights in weights.items()
        for feature, weight in feature_weights.items()
    )
    table.replace(
        table.spark.tvf.inline(F.array(*rows)).toDF("target", "feature", "weight")
    )


def load_weights(table: Table) -> Weights:
    weights: dict[str, dict[str, float]] = {}
    for target, feature, weight in table.read().collect():
        weights.setdefault(target, {})[feature] = weight
    return weights


def is_before(cutoff: date) -> Column:
    """Return whether an order predates the start of the UTC day `cutoff`. A null timestamp gives false, not null."""
    return F.col("timestamp").isNotNull() & (F.col("timestamp") < day_start(cutoff))


def _one_hot(index: Column, size: int) -> Column:
    return F.transform(
        F.sequence(F.lit(0), F.lit(size - 1)),
        lambda position: (position == index).cast("double"),
    )
