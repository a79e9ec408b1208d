"""Naive baseline forecasters, used as a fallback when no model exists and as a model benchmark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.functions.accuracy import error_metrics
from tidecast.functions.times import add_periods
from tidecast.operators.features import WARM_UP
from tidecast.operators.points import order_by_series_time, collect_recent_points
from tidecast.operators.selection import assign_roles
from tidecast.operators.splits import min_training_points
from tidecast.settings import HORIZON

BASELINES = ("last_value", "weekly_naive", "rolling_mean")
_DAYS_PER_WEEK = 7


def explode_horizon(
    series: DataFrame, horizon: int = HORIZON, frequency: str = "day"
) -> DataFrame:
    """Explode each row to ``step_no`` 1 to ``horizon``, with ``ds`` that many periods after ``last_ds``."""
    steps = series.withColumn(
        "step_no", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    )
    return steps.withColumn(
        "ds", add_periods(F.col("last_ds"), F.col("step_no"), frequency)
    )


def last_value_forecast(
    points: DataFrame, horizon: int = HORIZON, frequency: str = "day"
) -> DataFrame:
    """Carry each series' last value forward for the next ``horizon`` periods."""
    latest = points.groupBy("series_id").agg(
        F.max("ds").alias("last_ds"),
        F.max_by("y", F.struct("ds", "row_id")).alias("prediction"),
    )
    return explode_horizon(latest, horizon, frequency).select(
        "series_id", "step_no", "ds", "prediction"
    )


def naive_errors(points: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Compute ``naive_mae``, the one-step naive forecast MAE over each series' last ``horizon`` points."""
    previous, current = (F.slice("recent.y", start, horizon) for start in (1, 2))
    abs_errors = F.zip_with(previous, current, lambda prev, curr: F.abs(curr - prev))
    total_error = F.aggregate(abs_errors, F.lit(0.0), lambda acc, x: acc + x)
    recent = collect_recent_points(points, horizon + 1).filter(
        F.size("recent") > horizon
    )
    return recent.select("series_id", (total_error / horizon).alias("naive_mae"))


def rank_baselines(points: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Assign baseline roles by one-step-ahead error on each trainable series' holdout."""
    min_points = min_training_points(horizon)
    holdout = (
        collect_recent_points(points, min_points)
        .filter(F.size("recent") == min_points)
        .selectExpr("series_id", "recent.y AS ys")
        .withColumn(
            "at",
            F.explode(F.sequence(F.lit(min_points - horizon), F.lit(min_points - 1))),
        )
        .selectExpr(
            "series_id",
            "ys[at] AS y",
            f"slice(ys, at - {_DAYS_PER_WEEK} + 1, {_DAYS_PER_WEEK}) AS week",
        )
    )
    errors = _baseline_errors(holdout, ["series_id"], steps_ahead=F.lit(1))
    # Forecasts that differ only by floating-point noise should tie.
    return assign_roles(errors, BASELINES, F.round("rmse", 6)).drop(
        "champion_advantage"
    )


def backtest_baselines(points: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Compute baseline errors on every fold of ``horizon`` points after the warm-up.

    Folds are numbered from the end of the series, and each is forecast from earlier points only.
    """
    # A point belongs to its own fold and to any later fold whose one-week lookback includes it.
    own_fold = F.expr(f"(from_end - 1) DIV {horizon} + 1")
    latest_fold = F.expr(
        f"greatest(from_end - 1 - {_DAYS_PER_WEEK}, 0) DIV {horizon} + 1"
    )
    folds = (
        order_by_series_time(points)
        .numbered()
        .withColumn("fold_no", F.explode(F.sequence(latest_fold, own_fold)))
        .filter(F.col("fold_no") * horizon <= F.col("group_size") - WARM_UP)
        .groupBy("series_id", "fold_no")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "ds", "y"))).alias(
                "stretch"
            )
        )
    )
    holdout = folds.selectExpr(
        "series_id",
        "fold_no",
        f"stretch[{_DAYS_PER_WEEK - 1}].ds AS origin_ds",
        f"slice(stretch.y, 1, {_DAYS_PER_WEEK}) AS week",
        f"posexplode(slice(stretch.y, {_DAYS_PER_WEEK + 1}, {horizon})) AS (offset, y)",
    )
    errors = _baseline_errors(
        holdout, ["series_id", "fold_no", "origin_ds"], F.col("offset") + 1
    )
    return errors.select(
        "series_id", "fold_no", "model_name", "origin_ds", "mae", "rmse", "mape"
    )


def _baseline_errors(
    holdout: DataFrame, keys: list[str], steps_ahead: Column
) -> DataFrame:
    """Compute baseline errors, forecasting each ``y`` from the ``week`` ending ``steps_ahead`` earlier."""
    week_exprs = [f"week[{day}]" for day in range(_DAYS_PER_WEEK)]
    forecasts = {
        "last_value": F.expr(week_exprs[-1]),
        "weekly_naive": F.get("week", (steps_ahead - 1) % _DAYS_PER_WEEK),
        "rolling_mean": F.expr(f"({' + '.join(week_exprs)}) / {_DAYS_PER_WEEK}"),
    }
    errors = [
        F.struct(F.lit(name).alias("model_name"), *error_metrics("y", name))
        for name in BASELINES
    ]
    return (
        holdout.withColumns(forecasts)
        .groupBy(*keys)
        .agg(F.array(*errors).alias("errors"))
        .select(*keys, F.inline("errors"))
    )
