"""Predict the probability of a settlement issue, such as a real discrepancy or a missing invoice."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally.functions.columns import array_literal, total
from crosstally.models.pricing import PriceModel, level, log_weight, join_term_lookup
from crosstally.workspace import checkpoint, materialize

# Pseudo-count added to each feature value, which shrinks rare values toward the base rate.
_PRIOR_ROWS = 20.0

# Deviation from the expected price is binned. Bins start at this relative width and widen without bound.
_DEVIATION_STEP = 0.07
_STEPS_PER_WIDENING = 5

# The regression has converged when every weight changes by less than this.
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class OutcomeModel:
    """Logistic regression on a row's categories, weight band and deviation from the expected price.

    Features are target-encoded using the smoothed outcome rate of each value. The underlying counts are stored in
    a DataFrame with one row per value, so even high-cardinality features such as seller get a rate for every value.
    """

    categories: Sequence[str]
    prices: PriceModel
    counts: DataFrame
    base_rate: float
    intercept: float
    weights: Sequence[float]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        label_col: str,
        categories: Sequence[str],
        price_model: PriceModel,
    ) -> OutcomeModel:
        """Fit the boolean ``label_col`` on all rows, aggregating rows with identical features into one weighted row.

        Uses leave-one-out encoding to prevent target leakage through rare values.
        """
        features = _feature_columns(categories)
        label = F.col(label_col).cast("int").alias("label")
        examples_df = checkpoint(
            price_model.price(rows)
            .groupBy(F.array(*features).alias("traits"), label)
            .count()
        )
        count_aggs = total("count").alias("seen"), total(
            F.col("count") * F.col("label")
        ).alias("positive")
        exploded_df = examples_df.select(
            "count", "label", F.posexplode("traits").alias("term", "value")
        )
        counts_df = materialize(exploded_df.groupBy("term", "value").agg(*count_aggs))
        total_count, positive_count = examples_df.agg(*count_aggs).first()
        base_rate = (positive_count + 1) / (total_count + 2)
        if not 0 < positive_count < total_count:
            return cls(
                categories,
                price_model,
                counts_df,
                base_rate,
                math.log(base_rate / (1 - base_rate)),
                [],
            )
        joined_df = join_term_lookup(
            examples_df,
            [F.col("traits")[term] for term in range(len(features))],
            counts_df,
            "_counts",
        )
        lifts = (
            _log_odds_lift(term, base_rate, left_out=F.col("label"))
            for term in range(len(features))
        )
        training_df = checkpoint(
            joined_df.select(F.array(F.lit(1.0), *lifts).alias("x"), "label", "count")
        )
        intercept, *weights = _fit_logistic_regression(
            training_df, len(features) + 1
        ).tolist()
        return cls(categories, price_model, counts_df, base_rate, intercept, weights)

    def score(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the predicted probability as column ``name``. Uses the base rate if the training data had only one class."""
        joined_df = join_term_lookup(
            self.prices.price(rows),
            _feature_columns(self.categories),
            self.counts,
            "_counts",
        )
        lifts = (
            weight * _log_odds_lift(term, self.base_rate)
            for term, weight in enumerate(self.weights)
        )
        probability = 1 / (1 + F.exp(-sum(lifts, F.lit(self.intercept))))
        return joined_df.withColumn(name, probability).drop("_counts", "expected_cents")


def _fit_logistic_regression(training_df: DataFrame, num_features: int) -> np.ndarray:
    """Fit a ridge logistic regression of ``label`` on the array ``x`` by Newton's method. The intercept is not penalized."""
    weights = np.zeros(num_features)
    l2_penalty = _PRIOR_ROWS * (np.arange(num_features) > 0)
    x = [F.col("x")[i] for i in range(num_features)]
    while True:
        weights_col = array_literal(weights.tolist(), "double")
        probability = 1 / (
            1 + F.exp(-sum(weights_col[i] * x[i] for i in range(num_features)))
        )
        exploded_df = training_df.select("*", probability.alias("chance")).select(
            "*", F.posexplode("x").alias("at", "own")
        )
        hessian_aggs = (
            F.sum(F.expr("count * own * chance * (1 - chance)") * feature)
            for feature in x
        )
        gradient_agg = F.expr("sum(count * own * (label - chance))")
        derivatives = np.array(
            sorted(exploded_df.groupBy("at").agg(gradient_agg, *hessian_aggs).collect())
        )
        step = np.linalg.solve(
            derivatives[:, 2:] + np.diag(l2_penalty),
            derivatives[:, 1] - l2_penalty * weights,
        )
        weights += step
        if np.abs(step).max() < _TOLERANCE:
            return weights


def _feature_columns(categories: Sequence[str]) -> list[Column]:
    amount = F.col("amount_cents")
    scaled_deviation = (
        F.log(F.abs(amount.cast("double")) / F.col("expected_cents")) / _DEVIATION_STEP
    )
    deviation_bin = F.floor(
        _STEPS_PER_WIDENING * F.asinh(scaled_deviation / _STEPS_PER_WIDENING)
    )
    # The expected price is less reliable when the weight is missing, so the deviation is less informative.
    derived_features = [
        [F.floor(log_weight())],
        [amount < 0],
        [deviation_bin, log_weight().isNull()],
    ]
    return [
        *map(level, categories),
        *(F.concat_ws(":", *parts) for parts in derived_features),
    ]


def _log_odds_lift(
    term: int, base_rate: float, left_out: Column | None = None
) -> Column:
    """Return a feature value's smoothed log odds minus those of the base rate, or 0 for an unseen value."""
    total_count, positive_count = (
        F.zeroifnull(F.col("_counts")[term][name]) for name in ("seen", "positive")
    )
    if left_out is not None:
        total_count = total_count - 1
        positive_count = positive_count - left_out
    return F.log(
        (positive_count / base_rate + _PRIOR_ROWS)
        / ((total_count - positive_count) / (1 - base_rate) + _PRIOR_ROWS)
    )
