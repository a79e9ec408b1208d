"""Recursive multi-step forecasting, where each prediction is fed back as the latest value.

Each series is a single input row holding its latest values, and all steps run in one pass.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.functions.times import add_periods
from tidecast.models.forests import (
    ForestBatch,
    apply_forests,
    to_float_array,
    input_array,
)
from tidecast.operators.features import (
    CALENDAR_FEATURES,
    FEATURES,
    LAGS,
    ROLLING_WINDOWS,
    WARM_UP,
    calendar_features,
)

# Predicts one step from a feature matrix and the ``scale`` of each row's series.
StepFn = Callable[[ForestBatch, np.ndarray, np.ndarray], np.ndarray]


def tree_sums(forests: ForestBatch, features: np.ndarray, *_: np.ndarray) -> np.ndarray:
    """Predict one step with forests that take unscaled features."""
    return forests.predict(
        features.ravel(), np.arange(len(features)) * features.shape[1]
    )


def forecast_recursive(
    series: DataFrame,
    forests: DataFrame,
    key: str,
    horizon: int,
    frequency: str = "day",
    step_fn: StepFn = tree_sums,
) -> DataFrame:
    """Forecast each series for ``step_no`` 1 to ``horizon``, adding ``ds``, ``lag_1``, ``prediction``.

    ``series`` contains ``last_ds``, ``latest_values``, the forest ``key`` and optionally ``scale``.
    """

    def step_timestamp(step_no: Column) -> Column:
        return add_periods(F.col("last_ds"), step_no, frequency)

    def build_calendar_inputs(step_no: Column) -> Column:
        return input_array(list(calendar_features(step_timestamp(step_no)).values()))

    scale = F.col("scale") if "scale" in series.columns else F.lit(1.0)
    calendar_inputs = F.flatten(
        F.transform(F.sequence(F.lit(1), F.lit(horizon)), build_calendar_inputs)
    )
    forecasts = apply_forests(
        series.withColumn(
            "inputs", F.concat(F.array(scale), "latest_values", calendar_inputs)
        ),
        forests.withColumn("input_names", F.lit(list(FEATURES))),
        key,
        evaluate=lambda batch, inputs: _predict_recursive(batch, inputs, step_fn),
        result="path array<double>",
    )
    step_no = F.col("offset") + 1
    previous_value = F.get(
        F.concat("latest_values", "path"), F.col("offset") + WARM_UP - 1
    )
    return (
        forecasts.select("*", F.posexplode("path").alias("offset", "prediction"))
        .withColumns(
            {"step_no": step_no, "ds": step_timestamp(step_no), "lag_1": previous_value}
        )
        .drop("offset", "path")
    )


def _predict_recursive(
    forests: ForestBatch, inputs: pa.ListArray, step_fn: StepFn
) -> pa.Array:
    """Predict all steps for each row from its latest values and each step's calendar features."""
    matrix = to_float_array(inputs.flatten()).reshape(len(inputs), -1)
    scale, history, calendar_inputs = np.hsplit(matrix, [1, 1 + WARM_UP])
    for calendar in np.hsplit(
        calendar_inputs, calendar_inputs.shape[1] // len(CALENDAR_FEATURES)
    ):
        latest = history[:, -1]
        features = [calendar, *(history[:, -lag] for lag in LAGS)]
        for size in ROLLING_WINDOWS:
            deltas = history[:, -size:] - latest[:, None]
            features += [latest + deltas.mean(axis=1), deltas.std(axis=1, ddof=1)]
        prediction = step_fn(forests, np.column_stack(features), scale[:, 0])
        history = np.column_stack(
            [history, np.where(np.isnan(latest), np.nan, prediction)]
        )
    return pa.array(list(history[:, WARM_UP:]), from_pandas=True)
