"""Party size prediction using linear regression on an order's portions, table and local hour."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.models.features import (
    CategoricalFeature,
    Features,
    Weights,
    dampen_outliers,
    get_fit_params,
)
from tillflow.rules import DEFAULT_RULES, FormRules


@dataclass(frozen=True)
class PartyModel:
    """A linear model of party size with a single target, `guests`."""

    weights: Weights
    time_zone: str
    rules: FormRules = DEFAULT_RULES

    @classmethod
    def fit(
        cls, orders: DataFrame, time_zone: str, rules: FormRules = DEFAULT_RULES
    ) -> PartyModel:
        """Train on the orders whose party size is within the form's allowed range."""
        min_size, max_size = rules.party_range
        label = F.col("customer_per_order")
        features = _build_features(time_zone, rules)
        labelled = _with_portions(orders.filter(label.between(min_size, max_size)))
        training_df = features.training_cells(labelled, label, prior_labels=[min_size])
        model = LinearRegression(solver="normal", **get_fit_params(training_df)).fit(
            training_df
        )
        weights = features.name_weights(model.coefficients.toArray(), model.intercept)
        return cls({"guests": weights}, time_zone, rules)

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add `predicted_party`, a non-null and possibly fractional estimate clamped to the form's allowed range."""
        min_size, max_size = self.rules.party_range
        score = _build_features(self.time_zone, self.rules).linear_score(
            self.weights["guests"]
        )
        estimate = F.least(F.greatest(score, F.lit(min_size)), F.lit(max_size)).alias(
            "predicted_party"
        )
        return _with_portions(orders).select(*orders.columns, estimate)


def _with_portions(orders: DataFrame) -> DataFrame:
    portions = F.filter("items.quantity", lambda quantity: quantity > 0)
    return orders.withColumn("_portions", F.coalesce(portions, F.array()))


def _build_features(time_zone: str, rules: FormRules) -> Features:
    """Build the features, dampening quantities above the maximum party size (bulk orders or data entry errors)."""
    num_dishes = F.size("_portions")
    max_party_size = rules.party_range[1]
    portions = F.transform(
        "_portions", lambda quantity: F.rint(dampen_outliers(quantity, max_party_size))
    )
    mean = F.try_divide(F.aggregate(portions, F.lit(0.0), F.try_add), num_dishes)
    return Features(
        numbers={
            "fewest_portions": F.zeroifnull(F.array_min(portions)),
            "mean_portions": F.zeroifnull(F.rint(2 * mean) / 2),
            "most_portions": F.zeroifnull(F.array_max(portions)),
            "is_bulk": (F.zeroifnull(F.array_max("_portions")) > max_party_size).cast(
                "int"
            ),
        },
        categories={
            "dishes": CategoricalFeature(
                F.least(num_dishes, F.lit(4)), ["0", "1", "2", "3", "4 or more"]
            ),
            "table": CategoricalFeature.one_of(F.col("table_id"), rules.tables),
            "hour": CategoricalFeature.local_hour(F.col("timestamp"), time_zone),
        },
    )
