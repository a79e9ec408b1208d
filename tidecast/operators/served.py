"""Audits of served predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.functions.accuracy import error_metrics, percentage_error
from tidecast.functions.numbers import finite_or_null, is_finite
from tidecast.functions.times import within_time_range
from tidecast.operators.distributions import two_sample_ks_test
from tidecast.operators.ordering import OrderedGroups, max_as_of
from tidecast.operators.points import latest_values
from tidecast.operators.skew import salted_join
from tidecast.session import materialize

# How long a serving instance may cache a model before checking for a newer version.
REFRESH_SECONDS = 60


def with_actuals(logs: DataFrame, points: DataFrame) -> DataFrame:
    """Join logged predictions to actuals, adding ``actual``, ``residual`` and ``ape_percent``.

    Non-finite predictions are set to null.
    """
    # Logs span days while the history spans years, so filter the history before the shuffle.
    actuals = latest_values(
        points.filter(within_time_range("ds", logs))
    ).withColumnRenamed("y", "actual")
    actual = F.col("actual")
    prediction = F.col("prediction")
    return (
        salted_join(logs, actuals, ["series_id", "ds"], ["log_id"], "left")
        .withColumn("prediction", finite_or_null("prediction"))
        .withColumn("residual", actual - prediction)
        .withColumn("ape_percent", percentage_error(actual, prediction))
    )


def served_accuracy(scored_logs: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate the output of ``with_actuals`` into counts and error metrics by ``keys``."""
    return scored_logs.groupBy(*keys).agg(
        F.count("*").alias("n_predictions"),
        F.count("residual").alias("n_scored"),
        *error_metrics("actual"),
    )


def audit_stale_versions(
    logs: DataFrame, bundles: DataFrame, refresh_seconds: int = REFRESH_SECONDS
) -> DataFrame:
    """Count predictions per series and day served by an older model version than expected."""
    refresh_interval = F.make_dt_interval(secs=F.lit(refresh_seconds))
    releases = bundles.dropna(subset=["version"]).select(
        "series_id",
        (F.col("saved_at") + refresh_interval).alias("created_at"),
        F.col("version").alias("due"),
    )
    served = logs.select(
        "log_id", "series_id", "created_at", _version_number().alias("version")
    )
    version_lag = F.col("due").cast("bigint") - F.col("version")
    return (
        max_as_of(served, releases, ["series_id"], "created_at", "due", row_id="log_id")
        .groupBy("series_id", F.col("created_at").cast("date").alias("log_date"))
        .agg(
            F.count("*").alias("n_predictions"),
            F.count_if(F.col("version").isNull()).alias("n_unknown"),
            F.count_if(version_lag > 0).alias("n_stale"),
            F.greatest(F.max(version_lag), F.lit(0)).alias("max_versions_behind"),
        )
    )


def version_shift(logs: DataFrame, threshold: float) -> DataFrame:
    """Measure each series' prediction drift between consecutive model versions with a KS test."""
    keys = ["series_id", "version", "previous_version"]
    served = (
        logs.filter(is_finite("prediction"))
        .select(
            "log_id", "series_id", _version_number().alias("served_by"), "prediction"
        )
        .dropna(subset=["served_by"])
    )
    versions = materialize(
        served.selectExpr("series_id", "served_by AS version").distinct()
    )
    # Each version appears in at most two pairs: with the previous version and with the next.
    version_pairs = (
        OrderedGroups(versions, ["series_id"], ["version"])
        .look_back(
            1, lambda window: {"previous_version": F.lag("version").over(window)}
        )
        .dropna(subset=["previous_version"])
        .withColumn("served_by", F.explode(F.array("previous_version", "version")))
    )
    samples = salted_join(served, version_pairs, ["series_id", "served_by"], ["log_id"])
    is_current = F.col("served_by") == F.col("version")
    return two_sample_ks_test(samples, keys, "prediction", is_current, threshold).toDF(
        *keys, "n_previous", "n_current", "shift_score", "shift_detected"
    )


def _version_number() -> Column:
    """Parse the logged model version as an integer; labels such as ``unknown`` become null."""
    version = F.col("model_version")
    return F.when(version.rlike(r"\A[0-9]{1,9}\z"), version.try_cast("int"))
