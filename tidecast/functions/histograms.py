"""Cumulative latency histograms in the format exposed by the serving instances."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds of the latency buckets, in seconds.
LATENCY_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
    math.inf,
)


def latency_bounds() -> Column:
    """Return the bucket upper bounds as an array literal."""
    return F.lit(list(LATENCY_BOUNDS))


def bucket_counts(latency: Column) -> Column:
    """Aggregate latencies into an array of cumulative counts, one per inclusive upper bound."""
    return F.array(*[F.count_if(latency <= bound) for bound in LATENCY_BOUNDS])


def histogram_quantile(counts: Column, quantile: float) -> Column:
    """Estimate a quantile from cumulative counts by linear interpolation within its bucket.

    A quantile in the unbounded last bucket is reported as the highest finite bound.
    """
    rank = quantile * F.element_at(counts, -1)
    bucket = (
        F.array_position(F.transform(counts, lambda n: n >= rank), True).cast("int") - 1
    )
    bounds = latency_bounds()
    lower_bound = F.coalesce(F.get(bounds, bucket - 1), F.lit(0.0))
    count_below = F.coalesce(F.get(counts, bucket - 1), F.lit(0))
    fraction = F.try_divide(rank - count_below, F.get(counts, bucket) - count_below)
    interpolated = lower_bound + (F.get(bounds, bucket) - lower_bound) * fraction
    return F.when(bucket == len(LATENCY_BOUNDS) - 1, lower_bound).otherwise(
        interpolated
    )
