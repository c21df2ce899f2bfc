"""Estimate the expected price of a parcel."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally.functions.columns import array_literal, columns
from crosstally.workspace import checkpoint, materialize

_BANDS_PER_DOUBLING = 4

# Pseudo-count added to each category value, which shrinks rare values toward the average price.
_PRIOR_ROWS = 0.5

# The fit has converged when the RMS change in log prices over one pass through all terms is below this.
_TOLERANCE = 0.005


def level(name: str) -> Column:
    """Encode a categorical column as a string, treating null as a separate level."""
    return F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit("null"))


def log_weight() -> Column:
    """Return log2 of the weight, or null if the weight is missing or not positive."""
    return F.log2(F.col("weight_g"))


def join_term_lookup(
    df: DataFrame, join_keys: Sequence[Column], lookup_df: DataFrame, name: str
) -> DataFrame:
    """Add an array column with the matching ``lookup_df`` row, or null, for each join key. ``term`` is the key's index.

    The lookup table has one row per observed value. Spark broadcasts a term's rows only if they are small enough.
    """
    struct_cols = [f"{name}_{term}" for term in range(len(join_keys))]
    for term, (join_key, struct_col) in enumerate(zip(join_keys, struct_cols)):
        term_df = lookup_df.filter(F.col("term") == term).select(
            F.struct("*").alias(struct_col)
        )
        df = df.join(term_df, join_key == F.col(struct_col)["value"], "left")
    return df.withColumn(name, F.array(*struct_cols)).drop(*struct_cols)


@dataclass(frozen=True)
class PriceModel:
    """Multiplicative price model: a weight curve times a factor for each category value.

    The first category also interacts with the weight band, giving each of its values its own curve. Prices are
    fitted on a log scale, so errors are relative and a few tenfold overcharges have little effect on the fit.

    Attributes:
        curve: The log price at log2 weight steps of 0.25, starting at one gram. Constant outside the training range.
        effects: The log factor for each ``term`` and ``value``, with no limit on cardinality.
    """

    categories: Sequence[str]
    curve: list[float]
    weightless: float
    effects: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, categories: Sequence[str]) -> PriceModel:
        """Fit the model on all rows with a positive ``amount_cents``.

        Rows are first averaged by category values and narrow weight band, in one shuffle with partial aggregation.
        """
        band = F.floor(log_weight() * _BANDS_PER_DOUBLING).alias("band")
        aggregated_df = checkpoint(
            df.filter(F.col("amount_cents") > 0)
            .groupBy(*columns(categories), band)
            .agg(
                F.count("*").alias("n"),
                F.avg("weight_g").alias("weight_g"),
                F.expr("avg(ln(amount_cents)) AS label"),
            )
        )
        curve, default_log_price = _fit_weight_curve(aggregated_df)
        value_cols = (
            value.alias(f"value_{term}")
            for term, value in enumerate(_terms(categories))
        )
        residuals_df = aggregated_df.select(
            "n",
            (F.col("label") - _interpolate_curve(curve, default_log_price)).alias(
                "residual"
            ),
            *value_cols,
        )
        return cls(
            categories,
            curve,
            default_log_price,
            _backfit(residuals_df, len(categories) + 1),
        )

    def price(self, df: DataFrame) -> DataFrame:
        """Add the predicted price as ``expected_cents``. Unseen category values are priced at the average."""
        joined_df = join_term_lookup(
            df, _terms(self.categories), self.effects, "_effects"
        )
        effects = (
            F.zeroifnull(F.col("_effects")[term]["effect"])
            for term in range(len(self.categories) + 1)
        )
        expected_price = F.exp(
            sum(effects, _interpolate_curve(self.curve, self.weightless))
        )
        return joined_df.withColumn("expected_cents", expected_price).drop("_effects")


def _terms(categories: Sequence[str]) -> list[Column]:
    band = F.coalesce(F.floor(2 * log_weight()).cast("string"), F.lit("null"))
    return [*map(level, categories), F.concat_ws(":", band, level(categories[0]))]


def _fit_weight_curve(aggregated_df: DataFrame) -> tuple[list[float], float]:
    """Return the mean log price by weight and overall. Integer gram weights yield at most 253 bands to collect."""
    means = (
        (F.sum(F.col("n") * value) / F.sum("n"))
        for value in (log_weight(), F.col("label"))
    )
    bands = np.array(
        aggregated_df.groupBy("band").agg(F.sum("n"), *means).collect(), float
    ).reshape(-1, 4)
    _, counts, log_weights, log_prices = bands[np.argsort(bands[:, 0])].T
    overall_mean = float(counts @ log_prices / max(counts.sum(), 1))
    has_weight = ~np.isnan(log_weights)
    if not has_weight.any():
        return [overall_mean] * 2, overall_mean
    knots = np.arange(
        max(math.ceil(log_weights[has_weight].max() * _BANDS_PER_DOUBLING), 0) + 2
    )
    return (
        np.interp(
            knots / _BANDS_PER_DOUBLING, log_weights[has_weight], log_prices[has_weight]
        ).tolist(),
        overall_mean,
    )


def _interpolate_curve(curve: list[float], default_log_price: float) -> Column:
    position = F.least(
        F.greatest(log_weight() * _BANDS_PER_DOUBLING, F.lit(0)), F.lit(len(curve) - 2)
    )
    lower, upper = (
        F.get(array_literal(curve, "double"), position.cast("int") + offset)
        for offset in (0, 1)
    )
    return F.when(log_weight().isNull(), default_log_price).otherwise(
        lower + (upper - lower) * (position % 1)
    )


def _backfit(df: DataFrame, num_terms: int) -> DataFrame:
    """Fit a ridge regression of ``residual`` by backfitting each term to its partial residual until convergence."""
    df = df.withColumns({f"effect_{term}": F.lit(0.0) for term in range(num_terms)})
    n = F.col("n")
    mean_squared_change = math.inf
    while mean_squared_change > _TOLERANCE**2:
        df = df.withColumn("before", F.col("residual"))
        for value_col, effect_col in (
            (f"value_{term}", f"effect_{term}") for term in range(num_terms)
        ):
            partial_residual = F.col("residual") + F.col(effect_col)
            fitted_df = df.groupBy(value_col).agg(
                (F.sum(n * partial_residual) / (F.sum(n) + _PRIOR_ROWS)).alias("fitted")
            )
            # Wrapping the columns in a struct forces a new shuffle for the join, which lets Spark split skewed partitions.
            joined_df = df.join(
                fitted_df.select(F.struct("*").alias("new")),
                F.col(value_col) == F.col("new")[value_col],
            )
            updates = {
                "residual": partial_residual - F.col("new.fitted"),
                effect_col: F.col("new.fitted"),
            }
            df = checkpoint(joined_df.withColumns(updates).drop("new"))
        mean_squared_change = (
            df.agg(
                F.sum(n * (F.col("residual") - F.col("before")) ** 2) / F.sum(n)
            ).first()[0]
            or 0
        )
    effect_structs = (
        F.expr(
            f"struct({term} AS term, value_{term} AS value, effect_{term} AS effect)"
        )
        for term in range(num_terms)
    )
    return materialize(df.select(F.inline(F.array(*effect_structs))).distinct())


def flag_overpriced(
    df: DataFrame, price_model: PriceModel, factor: float = 3.0
) -> DataFrame:
    """Add ``expected_cents`` and an ``overpriced`` flag for amounts above ``factor`` times the expected price."""
    is_overpriced = F.col("amount_cents") > factor * F.col("expected_cents")
    return price_model.price(df).withColumn(
        "overpriced", F.coalesce(is_overpriced, F.lit(False))
    )
