"""Payment mode prediction using multinomial logistic regression on the amount, table and local hour."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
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

# Amounts are encoded as log2(amount / typical amount) in steps of 0.25. Dampening stops outliers from dominating.
_TYPICAL_AMOUNT = 100
_AMOUNT_LOG2_LIMIT = 4


@dataclass(frozen=True)
class PaymentModel:
    """A classifier with one set of linear weights per payment mode."""

    weights: Weights
    time_zone: str
    rules: FormRules = DEFAULT_RULES

    @classmethod
    def fit(
        cls, orders: DataFrame, time_zone: str, rules: FormRules = DEFAULT_RULES
    ) -> PaymentModel:
        """Train on the orders whose payment mode is allowed by the form."""
        modes = rules.payment_modes
        features = _build_features(time_zone, rules)
        label = CategoricalFeature.one_of(F.col("payment_mode"), modes).index - 1
        labelled = orders.filter(F.col("payment_mode").isin(*modes))
        training_df = features.training_cells(
            labelled, label, prior_labels=range(len(modes))
        )
        model = LogisticRegression(
            family="multinomial", tol=1e-5, **get_fit_params(training_df)
        ).fit(training_df)
        mode_params = zip(
            modes, model.coefficientMatrix.toArray(), model.interceptVector.toArray()
        )
        return cls(
            {mode: features.name_weights(*params) for mode, *params in mode_params},
            time_zone,
            rules,
        )

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add one probability column per mode, such as `p_cash`. Probabilities are never null and sum to 1."""
        score = _build_features(self.time_zone, self.rules).linear_score
        odds = {
            f"p_{mode.lower()}": F.exp(score(self.weights[mode]))
            for mode in self.rules.payment_modes
        }
        total_odds = sum(map(F.col, odds))
        return orders.withColumns(odds).withColumns(
            {name: F.col(name) / total_odds for name in odds}
        )


def _build_features(time_zone: str, rules: FormRules) -> Features:
    log_ratio = F.log2(F.col("amount") / _TYPICAL_AMOUNT)
    dampened_log_ratio = F.signum(log_ratio) * dampen_outliers(
        F.abs(log_ratio), _AMOUNT_LOG2_LIMIT
    )
    return Features(
        numbers={
            "amount_doublings": F.zeroifnull(F.rint(4 * dampened_log_ratio) / 4),
            "lacks_amount": log_ratio.isNull().cast("int"),
        },
        categories={
            "table": CategoricalFeature.one_of(F.col("table_id"), rules.tables),
            "hour": CategoricalFeature.local_hour(F.col("timestamp"), time_zone),
        },
    )
