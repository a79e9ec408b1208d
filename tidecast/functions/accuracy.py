"""Forecast error metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Denominator of the percentage error when the actual value is zero.
ZERO_ACTUAL_EPSILON = 1e-9


def percentage_error(actual: Column, prediction: Column) -> Column:
    """Return the absolute error as a percentage of the actual value."""
    return 100 * F.abs(
        (actual - prediction)
        / F.when(actual == 0, ZERO_ACTUAL_EPSILON).otherwise(actual)
    )


def error_metrics(
    actual_col: str = "y", prediction_col: str = "prediction"
) -> list[Column]:
    """Return ``mae``, ``rmse`` and ``mape`` aggregates over rows where both values are non-null."""
    error = F.col(actual_col) - F.col(prediction_col)
    return [
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(percentage_error(F.col(actual_col), F.col(prediction_col))).alias("mape"),
    ]


def accuracy_percent(mape: Column) -> Column:
    """Return ``100 - mape`` floored at 0, or null if ``mape`` is null or NaN."""
    return F.when(mape.isNotNull() & ~F.isnan(mape), F.greatest(F.lit(0.0), 100 - mape))
