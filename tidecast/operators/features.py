"""Calendar, lag and rolling-window features for the tree models.

No feature uses its own row's target value, so a feature row can be scored before that value is
known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidecast.functions.cycles import CYCLES, wave_terms
from tidecast.functions.times import add_days, epoch_days
from tidecast.operators.points import (
    POINT_COLUMNS,
    resample_daily,
    order_by_series_time,
    collect_recent_points,
    with_row_id,
)
from tidecast.session import materialize

# Lag offsets and rolling window sizes, both measured in preceding points.
LAGS = (1, 2, 3, 7, 14, 28)
ROLLING_WINDOWS = (7, 14)

WARM_UP = max(*LAGS, *ROLLING_WINDOWS)
CALENDAR_FEATURES = ("day_of_week", "day_of_month", "month", "is_weekend")
HISTORY_FEATURES = (
    *(f"lag_{lag}" for lag in LAGS),
    *(f"roll_{stat}_{size}" for size in ROLLING_WINDOWS for stat in ("mean", "std")),
)
FEATURES = CALENDAR_FEATURES + HISTORY_FEATURES

_REQUIRED_LAGS = sorted({*LAGS, *range(1, max(ROLLING_WINDOWS) + 1)})


def feature_names(regressors: Sequence[str] = ()) -> list[str]:
    """Return the model input names in order: extra regressors, then the derived features."""
    return [*regressors, *FEATURES]


def calendar_features(ds: Column) -> dict[str, Column]:
    """Return the calendar feature columns for a timestamp. Monday is day 0."""
    day = ds.cast("date")
    values = (
        F.weekday(day),
        F.dayofmonth(day),
        F.month(day),
        (F.weekday(day) >= 5).cast("int"),
    )
    return dict(zip(CALENDAR_FEATURES, values, strict=True))


def build_features(
    points: DataFrame,
    regressors: Sequence[str] = (),
    passthrough_cols: Sequence[str] = (),
    source_df: DataFrame | None = None,
) -> DataFrame:
    """Build one feature row for each point with at least ``WARM_UP`` earlier points.

    Lags are measured in points, not days. Rows with a null in any of the ``regressors`` are dropped,
    but their values still feed the lags of later rows. ``passthrough_cols`` are kept unchanged. If
    ``points`` is expensive to compute, pass the scan it takes complete series from as ``source_df``.
    """
    lagged = order_by_series_time(points, source_df).look_back(
        WARM_UP, _build_lag_columns
    )
    complete = lagged.dropna(subset=[f"lag_{WARM_UP}", *regressors])
    return _build_features_from_lags(complete).select(
        *POINT_COLUMNS, *feature_names(regressors), *passthrough_cols
    )


def features_from_history(df: DataFrame, history_col: str) -> DataFrame:
    """Replace the ``history_col`` array (values before ``ds``, oldest first) with feature columns."""
    lags = {
        f"lag_{lag}": F.expr(f"try_element_at({history_col}, -{lag})")
        for lag in _REQUIRED_LAGS
    }
    return _build_features_from_lags(df.withColumns(lags)).select(
        *df.drop(history_col).columns, *FEATURES
    )


def latest_history(points: DataFrame) -> DataFrame:
    """Return ``last_ds`` and the ``latest_values`` features need, per series with a full warm-up."""
    return (
        collect_recent_points(points, WARM_UP)
        .filter(F.size("recent") == WARM_UP)
        .selectExpr(
            "series_id", "array_max(recent.ds) AS last_ds", "recent.y AS latest_values"
        )
    )


def next_step_features(points: DataFrame) -> DataFrame:
    """Build the feature row for the day after each series' last point."""
    next_day = latest_history(points).select(
        "series_id", add_days(F.col("last_ds"), 1).alias("ds"), "latest_values"
    )
    return features_from_history(next_day, "latest_values")


def following_day_features(points: DataFrame) -> DataFrame:
    """Build the next day's feature row for every point, using only data known as of that point."""
    lagged = order_by_series_time(points).look_back(
        WARM_UP, lambda window: _build_lag_columns(window, ahead=1)
    )
    next_day = lagged.dropna(subset=[f"lag_{WARM_UP}"]).withColumn(
        "ds", add_days(F.col("ds"), 1)
    )
    return _build_features_from_lags(next_day).select(
        *points.drop("y").columns, *FEATURES
    )


def total_series_features(points: DataFrame) -> DataFrame:
    """Build features for the aggregate series that sums all series at each timestamp."""
    totals = (
        points.groupBy("ds")
        .agg(F.sum("y").alias("y"))
        .withColumn("series_id", F.lit(0))
    )
    return build_features(materialize(with_row_id(totals))).drop("row_id", "series_id")


def calendar_lag_features(points: DataFrame) -> DataFrame:
    """Build lag and rolling features in calendar days, so gaps yield nulls instead of shifting lags."""
    # No feature looks back more than WARM_UP days, so filling longer gaps would have no effect.
    daily = resample_daily(points, longest_gap=WARM_UP)
    lagged = daily.withColumns(
        _build_lag_columns(Window.partitionBy("series_id").orderBy("ds"))
    )
    return _build_features_from_lags(lagged.dropna(subset=["y"])).select(
        "series_id", "ds", "y", *HISTORY_FEATURES
    )


def fourier_terms(points: DataFrame) -> DataFrame:
    """Return each point's time in epoch days and the Fourier terms of every seasonal cycle."""
    with_days = points.select(
        "row_id", "series_id", "ds", epoch_days(F.col("ds")).alias("t_days")
    )
    return with_days.withColumns(
        {
            f"{name}_terms": wave_terms(F.col("t_days"), cycle)
            for name, cycle in CYCLES.items()
        }
    )


def _build_lag_columns(window: WindowSpec, ahead: int = 0) -> dict[str, Column]:
    return {
        f"lag_{lag}": F.lag("y", lag - ahead).over(window) for lag in _REQUIRED_LAGS
    }


def _build_features_from_lags(df: DataFrame) -> DataFrame:
    """Add calendar and rolling features to rows that contain ``ds`` and the raw lags.

    Rolling statistics are plain arithmetic on the lags, which compiles to straight-line code, whereas
    a sliding window frame would be re-aggregated for every row. Means are computed relative to the
    latest value, so a constant window gives exactly that value and a standard deviation of exactly 0.
    """
    means, stddevs = {}, {}
    for size in ROLLING_WINDOWS:
        mean_col = f"roll_mean_{size}"
        lag_cols = [f"lag_{lag}" for lag in range(1, size + 1)]
        sum_deltas = " + ".join(f"({lag} - lag_1)" for lag in lag_cols[1:])
        sum_squares = " + ".join(f"pow({lag} - {mean_col}, 2)" for lag in lag_cols)
        means[mean_col] = F.expr(f"lag_1 + ({sum_deltas}) / {size}")
        stddevs[f"roll_std_{size}"] = F.expr(f"sqrt(({sum_squares}) / {size - 1})")
    return df.withColumns(calendar_features(F.col("ds")) | means).withColumns(stddevs)
