"""Prediction service traffic and latency metrics, from request logs or scraped counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.functions.histograms import (
    LATENCY_BOUNDS,
    bucket_counts,
    histogram_quantile,
    latency_bounds,
)
from tidecast.functions.numbers import finite_or_null, is_finite
from tidecast.functions.times import HOUR, MINUTE, floor_time
from tidecast.operators.canary import TRACKS
from tidecast.operators.distributions import two_sample_ks_test
from tidecast.operators.ordering import OrderedGroups

# The dashboard's sliding latency window: (window duration, slide duration).
LATENCY_WINDOW = ("5 minutes", "1 minute")

_PERCENTILES = (50, 95, 99)
_SKETCH_ACCURACY = 1000


def request_rate_aggregates() -> list[Column]:
    """Return the per-minute aggregates ``n_requests``, ``predictions`` and ``per_second``."""
    predictions = F.sum(F.zeroifnull("n_predictions"))
    return [
        F.count("*").alias("n_requests"),
        predictions.alias("predictions"),
        (predictions / MINUTE).alias("per_second"),
    ]


def estimate_p95_from_histogram(histograms: DataFrame) -> DataFrame:
    """Replace the cumulative bucket ``counts`` with ``n_requests`` and ``p95_seconds``."""
    counts = F.col("counts")
    return histograms.withColumns(
        {
            "n_requests": F.element_at(counts, -1),
            "p95_seconds": histogram_quantile(counts, 0.95),
        }
    ).drop("counts")


def request_rate(events: DataFrame) -> DataFrame:
    """Count requests and predictions per clock minute and endpoint."""
    return (
        _deduplicate_requests(events, "ts", "endpoint", "n_predictions")
        .groupBy(floor_time(F.col("ts"), MINUTE).alias("minute_start"), "endpoint")
        .agg(*request_rate_aggregates())
    )


def latency_histogram(events: DataFrame) -> DataFrame:
    """Return one row per endpoint and latency bucket, with the endpoint's overall totals."""
    latency = finite_or_null("latency_s")
    totals = {
        "latency_sum": F.sum(F.zeroifnull(latency)),
        "predictions_total": F.sum(F.zeroifnull("n_predictions")),
    }
    return (
        _deduplicate_requests(events, "endpoint", "latency_s", "n_predictions")
        .groupBy("endpoint")
        .agg(
            bucket_counts(latency).alias("counts"),
            *[v.alias(name) for name, v in totals.items()],
        )
        .select("*", F.posexplode("counts").alias("bucket", "n_at_most"))
        .select(
            "endpoint",
            (F.col("bucket") + 1).alias("bucket_no"),
            F.get(latency_bounds(), "bucket").alias("upper_bound"),
            "n_at_most",
            *totals,
        )
    )


def daily_latency_p95(events: DataFrame) -> DataFrame:
    """Estimate the daily p95 latency of each series from histogram buckets."""
    return estimate_p95_from_histogram(
        _get_requests_with_latency(events, "series_id", "ts")
        .groupBy("series_id", F.col("ts").cast("date").alias("request_date"))
        .agg(bucket_counts(F.col("latency_s")).alias("counts"))
    )


def hourly_latency_quantiles(events: DataFrame) -> DataFrame:
    """Approximate p50, p95 and p99 latency per hour and endpoint (relative rank error 0.001)."""
    quantiles = F.percentile_approx(
        "latency_s", [p / 100 for p in _PERCENTILES], _SKETCH_ACCURACY
    )
    return (
        _get_requests_with_latency(events, "endpoint", "ts")
        .groupBy(floor_time(F.col("ts"), HOUR).alias("hour_start"), "endpoint")
        .agg(
            F.count("*").alias("n_requests"),
            *[quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(_PERCENTILES)],
        )
    )


def track_latency_shift(events: DataFrame, threshold: float) -> DataFrame:
    """Compare all stable and canary latencies per endpoint using the exact KS statistic."""
    requests = _get_requests_with_latency(
        events.filter(F.col("track").isin(*TRACKS)), "endpoint", "track"
    )
    is_canary = F.col("track") == "canary"
    return two_sample_ks_test(
        requests, ["endpoint"], "latency_s", is_canary, threshold
    ).toDF("endpoint", "n_stable", "n_canary", "shift_score", "shift_detected")


def scraped_prediction_rate(scrapes: DataFrame) -> DataFrame:
    """Count predictions per minute and endpoint, treating a counter decrease as a reset to zero."""
    increase = F.expr("if(counter < previous, counter, counter - previous)")
    minute = floor_time(F.col("scraped_at"), MINUTE).alias("minute_start")
    return (
        _with_previous_sample(
            scrapes.dropna(subset=["predictions_total"]), "predictions_total"
        )
        .groupBy(minute, "endpoint")
        .agg(
            F.sum(increase).alias("predictions"),
            (F.sum(increase) / MINUTE).alias("per_second"),
            F.count_distinct("instance_id").alias("n_instances"),
        )
    )


def scraped_latency_p95(scrapes: DataFrame) -> DataFrame:
    """Estimate p95 latency across all instances over sliding windows."""
    buckets = range(len(LATENCY_BOUNDS))
    is_complete = (F.size("latency_buckets") == len(buckets)) & F.forall(
        "latency_buckets", lambda count: count.isNotNull()
    )
    is_reset = F.expr(" OR ".join(f"counter[{b}] < previous[{b}]" for b in buckets))
    increases = [
        f"sum(counter[{b}] - if(restarted, 0, previous[{b}]))" for b in buckets
    ]
    # Pre-aggregate per minute so one row, rather than every sample, is copied into five windows.
    minute_counts = (
        _with_previous_sample(scrapes.filter(is_complete), "latency_buckets")
        .withColumn("restarted", is_reset)
        .groupBy(floor_time(F.col("scraped_at"), MINUTE).alias("minute_start"))
        .agg(F.array(*map(F.expr, increases)).alias("counts"))
    )
    window_counts = (
        minute_counts.groupBy(F.window("minute_start", *LATENCY_WINDOW))
        .agg(F.array(*[F.expr(f"sum(counts[{b}])") for b in buckets]).alias("counts"))
        .select(F.col("window.start").alias("window_start"), "counts")
    )
    return estimate_p95_from_histogram(window_counts).filter(F.col("n_requests") > 0)


def _deduplicate_requests(events: DataFrame, *columns: str) -> DataFrame:
    """Drop redelivered rows. They are exact duplicates, so a hash-based distinct is enough."""
    return events.select("request_id", *columns).distinct()


def _get_requests_with_latency(events: DataFrame, *columns: str) -> DataFrame:
    return _deduplicate_requests(
        events.filter(is_finite("latency_s")), "latency_s", *columns
    )


def _with_previous_sample(scrapes: DataFrame, counter_col: str) -> DataFrame:
    """Pair each ``counter`` with its ``previous`` value, dropping samples that have none."""
    keys = ["instance_id", "endpoint"]
    samples = scrapes.select(
        *keys, "scraped_at", F.col(counter_col).alias("counter")
    ).distinct()
    return (
        OrderedGroups(samples, keys, ["scraped_at"], like=scrapes)
        .look_back(1, lambda window: {"previous": F.lag("counter").over(window)})
        .filter(F.col("previous").isNotNull())
    )
