"""Operators on series points: stored rows with a timestamp and a finite value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.numbers import is_finite
from tidecast.functions.times import period_start
from tidecast.operators.ordering import OrderedGroups
from tidecast.operators.skew import HotKeys, salted_join

POINT_COLUMNS = ("row_id", "series_id", "ds", "y")


def is_valid_point() -> Column:
    """Return a predicate for rows with a non-null timestamp and a finite value."""
    return F.col("ds").isNotNull() & is_finite("y")


def filter_valid_points(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid points. Duplicate timestamps are kept."""
    return df.filter(is_valid_point()).select(*POINT_COLUMNS, *extra_columns)


def order_by_series_time(
    points: DataFrame, sample_source: DataFrame | None = None
) -> OrderedGroups:
    """Group points by series and order them by timestamp, breaking ties by arrival order."""
    return OrderedGroups(points, ["series_id"], ["ds", "row_id"], sample_source)


def with_row_id(df: DataFrame) -> DataFrame:
    """Add the ``row_id`` that operators expect. Rows must be unique by series and timestamp."""
    return df.withColumn("row_id", F.xxhash64("series_id", "ds"))


def deduplicate_keep_first(df: DataFrame) -> DataFrame:
    """Deduplicate by series and timestamp, keeping the first row to arrive."""
    agg_exprs = [
        F.min_by(name, "row_id").alias(name)
        for name in df.drop("series_id", "ds").columns
    ]
    return df.groupBy("series_id", "ds").agg(*agg_exprs)


def deduplicate_and_sort_by_series(df: DataFrame) -> DataFrame:
    """Apply ``deduplicate_keep_first``, partition by series and sort within partitions.

    ``df`` should be cheap to scan. Readers that need only the latest points of each series in the
    written result can drop the rest before a shuffle. Only series too large for one task span
    multiple partitions.
    """
    hot_df, non_hot_df = HotKeys(df, ["series_id"]).split(df)
    points = deduplicate_keep_first(non_hot_df.repartition("series_id")).unionByName(
        deduplicate_keep_first(hot_df)
    )
    return points.sortWithinPartitions("series_id", "ds")


def latest_values(df: DataFrame) -> DataFrame:
    """Keep the last ``y`` to arrive per series and timestamp, so corrections take precedence."""
    return df.groupBy("series_id", "ds").agg(F.max_by("y", "row_id").alias("y"))


def join_series(df: DataFrame, series: DataFrame, how: str = "inner") -> DataFrame:
    """Join stored rows to a table with one row per series, salting the hot keys."""
    return salted_join(df, series, ["series_id"], ["row_id"], how)


def filter_by_series(df: DataFrame, series: DataFrame) -> DataFrame:
    """Return the stored rows whose ``series_id`` occurs in ``series``."""
    return join_series(df, series.select("series_id"), "left_semi")


def collect_recent_points(points: DataFrame, n: int) -> DataFrame:
    """Collect the last ``n`` points of each series into the array ``recent``, oldest first."""
    return (
        order_by_series_time(points)
        .last(n)
        .groupBy("series_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("ds", "row_id", "y"))).alias("recent")
        )
    )


def resample_mean(points: DataFrame, frequency: str) -> DataFrame:
    """Resample each series to the mean of each non-empty period, labeled by the period start."""
    grouped = points.groupBy(
        "series_id", period_start(F.col("ds"), frequency).alias("ds")
    )
    return with_row_id(grouped.agg(F.avg("y").alias("y")))


def resample_daily(points: DataFrame, longest_gap: int | None = None) -> DataFrame:
    """Resample each series to one row per day between its first and last point.

    ``y`` is the day's last value, or null on a day without data; ``y_filled`` is forward-filled.
    ``longest_gap`` caps the number of rows generated for each gap.
    """
    daily = points.groupBy("series_id", F.col("ds").cast("date").alias("day")).agg(
        F.count("*").alias("n_points"),
        F.max_by("y", F.struct("ds", "row_id")).alias("y_filled"),
    )
    # Skew is not a concern here: each series has at most one row per calendar day.
    next_day = F.lead("day").over(Window.partitionBy("series_id").orderBy("day"))
    gap_days = F.zeroifnull(F.datediff(next_day, "day") - 1)
    if longest_gap is not None:
        gap_days = F.least(gap_days, F.lit(longest_gap))
    has_value = F.col("offset") == 0
    return (
        daily.withColumn("empty_days", gap_days)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "empty_days")))
        .select(
            "series_id",
            F.date_add("day", "offset").cast("timestamp_ntz").alias("ds"),
            F.when(has_value, F.col("n_points")).otherwise(0).alias("n_points"),
            F.when(has_value, F.col("y_filled")).alias("y"),
            "y_filled",
        )
    )
