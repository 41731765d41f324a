"""Linear models that are fitted with MLlib and applied as plain column expressions in batch or streaming queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hallwatch.functions.times import SECONDS_PER_DAY, period_index

# The L2 penalty has the weight of this many rows, so it stabilizes small training sets and matters less on large ones.
_REGULARIZATION_ROWS = 5
_MIN_REG_PARAM = 1e-3


@dataclass(frozen=True)
class LinearModel:
    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def value(self) -> Column:
        return sum(
            (weight * F.col(name) for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.value()))


def get_holdout_start(readings: DataFrame) -> int:
    """Return the start of the last UTC arrival day in epoch seconds. Models are trained only on earlier data."""
    (last_day,) = readings.agg(
        period_index(F.max("arrived_at"), SECONDS_PER_DAY)
    ).collect()[0]
    return (last_day or 0) * SECONDS_PER_DAY


def fit_regression(
    df: DataFrame, feature_cols: Sequence[str], target: Column
) -> LinearModel:
    """Fit a ridge regression in one pass over `df`. Empty input or a constant target gives a constant model."""
    train_df = _build_training_data(df, feature_cols, target)
    row_count, min_label, max_label = train_df.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).collect()[0]
    if min_label == max_label:
        return LinearModel(min_label or 0.0)
    model = LinearRegression(
        solver="normal", regParam=_compute_reg_param(row_count)
    ).fit(train_df)
    return LinearModel(
        model.intercept,
        dict(zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)),
    )


def fit_classifier(
    df: DataFrame, feature_cols: Sequence[str], label: Column, most_steps: int = 500
) -> LinearModel:
    """Fit a logistic regression, raising `RuntimeError` if it does not converge within `most_steps` iterations.

    If either class is missing, the model predicts the smoothed base rate.
    """
    train_df = _build_training_data(df, feature_cols, label)
    row_count, positive_count = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).collect()[0]
    if positive_count in (0, row_count):
        return LinearModel(log((positive_count + 1) / (row_count - positive_count + 1)))
    model = LogisticRegression(
        regParam=_compute_reg_param(row_count), maxIter=most_steps, tol=1e-4
    ).fit(train_df)
    if model.summary.totalIterations >= most_steps:
        raise RuntimeError(f"the classifier has not converged after {most_steps} steps")
    return LinearModel(
        model.intercept,
        dict(zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)),
    )


def _build_training_data(
    df: DataFrame, feature_cols: Sequence[str], label: Column
) -> DataFrame:
    feature_vector = array_to_vector(F.array(*feature_cols).cast("ARRAY<DOUBLE>"))
    return df.select(
        feature_vector.alias("features"), label.cast("double").alias("label")
    )


def _compute_reg_param(row_count: int) -> float:
    return max(_REGULARIZATION_ROWS / row_count, _MIN_REG_PARAM)
