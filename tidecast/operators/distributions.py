"""Exact quantiles and exact two-sample tests for groups of any size.

Values are pre-aggregated into counts before the shuffle and then cumulatively summed block by
block, so no group has to fit in a single task, as it would with Spark's ``percentile``.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.operators.ordering import OrderedGroups
from tidecast.operators.skew import salted_join
from tidecast.session import materialize

# Resolution of the coarse histogram in ``cumulative_quantile``: bins are about 6 percent wide.
_BINS_PER_LOG_UNIT = 16


def exact_quantile(
    df: DataFrame, keys: Sequence[str], value_col: str, quantile: float
) -> DataFrame:
    """Compute the linearly interpolated ``quantile`` of each group that has non-null values."""
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, F.col(value_col).alias("value"))
        .agg(F.count("*").alias("n"))
    )
    return _interpolate(counts, keys, position=quantile * (F.col("upto_total") - 1))


def cumulative_quantile(
    df: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_col: str,
    quantile: float,
) -> DataFrame:
    """Compute the exact expanding-window quantile for each key and period in ``periods``.

    A coarse histogram, accumulated over the periods, locates the narrow bin that contains each
    quantile. Only the values in that bin are then ranked, instead of the full history once per
    period. Periods must be calendar units such as days, to keep their cardinality per key low.
    """
    bin_idx = F.floor(F.asinh("value") * _BINS_PER_LOG_UNIT)
    counts = materialize(
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, period_col, F.col(value_col).alias("value"))
        .agg(F.count("*").alias("n"))
        .withColumn("band", bin_idx)
    )
    histogram = counts.groupBy(*keys, "band", period_col).agg(F.sum("n").alias("added"))
    cumulative_window = Window.partitionBy(*keys, "band").orderBy(period_col)
    period_window = Window.partitionBy(*keys, period_col)
    target_bins = (
        histogram.select(*keys, "band")
        .distinct()
        .join(periods, list(keys))
        .join(histogram, [*keys, "band", period_col], "left")
        .withColumn("n", F.sum("added").over(cumulative_window))
        .withColumn("upto", F.sum("n").over(period_window.orderBy("band")))
        .withColumn("position", quantile * (F.sum("n").over(period_window) - 1))
        .filter(_covers_position())
        .withColumn(
            "position",
            F.col("position") - F.min(F.expr("upto - n")).over(period_window),
        )
        .select(*keys, "band", period_col, "position")
    )
    candidates = (
        salted_join(
            counts.withColumnRenamed(period_col, "since"),
            target_bins,
            [*keys, "band"],
            ["value"],
        )
        .filter(F.col("since") <= F.col(period_col))
        .groupBy(*keys, period_col, "position", "value")
        .agg(F.sum("n").alias("n"))
    )
    return _interpolate(candidates, [*keys, period_col], position=F.col("position"))


def two_sample_ks_test(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    is_current: Column,
    threshold: float,
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov statistic between each group's current and other rows.

    Returns ``n_before``, ``n_current``, ``score`` and ``detected``. The last two are null if either
    sample is empty. The threshold comparison uses integer arithmetic, so a score equal to the
    threshold is never reported as exceeding it.
    """
    counts = materialize(
        df.groupBy(*keys, value_col).agg(
            F.count_if(~is_current).alias("in_before"),
            F.count_if(is_current).alias("in_current"),
        )
    )
    cumulative_counts = OrderedGroups(counts, keys, [value_col]).running_sum(
        before=F.col("in_before"), current=F.col("in_current")
    )
    scaled_cdf_diff = F.abs(
        _multiply_counts("before", "current_total")
        - _multiply_counts("current", "before_total")
    )
    n_pairs = F.nullif(_multiply_counts("n_before", "n_current"), F.lit(0))
    threshold_ratio = Fraction(threshold).limit_denominator(10**9)
    return (
        cumulative_counts.groupBy(*keys)
        .agg(
            F.max("before_total").alias("n_before"),
            F.max("current_total").alias("n_current"),
            F.max(scaled_cdf_diff).alias("gap"),
        )
        .withColumn("score", F.col("gap").cast("double") / n_pairs.cast("double"))
        .withColumn(
            "detected",
            F.col("gap") * threshold_ratio.denominator
            > n_pairs * threshold_ratio.numerator,
        )
        .drop("gap")
    )


def _multiply_counts(left_col: str, right_col: str) -> Column:
    """Multiply two row counts as decimals, since the product can overflow 64 bits."""
    return F.col(left_col).cast("decimal(18,0)") * F.col(right_col).cast(
        "decimal(18,0)"
    )


def _covers_position() -> Column:
    """Check if the ``n`` values ending at rank ``upto`` cover the 0-based position's floor or ceiling."""
    return F.expr("upto > floor(position) AND upto - n <= ceil(position)")


def _interpolate(counts: DataFrame, keys: Sequence[str], position: Column) -> DataFrame:
    """Linearly interpolate the value at a fractional ``position`` from each group's value counts."""
    interpolated = F.expr(
        "min(value) + (max(value) - min(value)) * max(position - floor(position))"
    )
    return (
        OrderedGroups(materialize(counts), keys, ["value"])
        .running_sum(upto=F.col("n"))
        .withColumn("position", position)
        .filter(_covers_position())
        .groupBy(*keys)
        .agg(interpolated.alias("quantile"))
    )
