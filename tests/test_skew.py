"""Test that skew-aware operators match naive results and spread hot keys across partitions."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, reference_ks_statistic, get_physical_plan
from tidecast.operators.distributions import (
    cumulative_quantile,
    exact_quantile,
    two_sample_ks_test,
)
from tidecast.operators.ordering import OrderedGroups, max_as_of
from tidecast.operators.skew import HotKeys, salted_join
from tidecast.session import create_literal_df

N_ROWS = 3000


@pytest.fixture(scope="module")
def values():
    """Generate rows around a DST change: half share a key, and a third of those a timestamp."""
    rng = random.Random(7)
    records = []
    for row_id in range(N_ROWS):
        key = (
            "hot"
            if row_id % 2
            else rng.choice([f"key-{rng.randrange(90)}"] * 9 + ["warm"])
        )
        minutes = 0 if row_id % 3 == 0 else rng.randrange(240)
        value = rng.choice([0.0, 0.5, round(rng.gauss(0, 30), 1), rng.expovariate(1)])
        records.append(
            (row_id, key, datetime(2025, 3, 9, 1) + timedelta(minutes=minutes), value)
        )
    return records


@pytest.fixture
def rows(spark, values, tiny_blocks):
    return create_literal_df(
        spark, values, "id bigint, key string, time timestamp_ntz, value double"
    )


def unbucketed_window():
    return Window.partitionBy("key").orderBy("time", "id")


def max_partition_rows(df):
    """Return the row count of the largest partition, with AQE partition coalescing disabled."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    df.sparkSession.conf.set(conf_key, "false")
    try:
        counts_df = df.groupBy(F.spark_partition_id()).agg(
            F.count(df.columns[-1]).alias("n")
        )
        return counts_df.agg(F.max("n")).first()[0]
    finally:
        df.sparkSession.conf.unset(conf_key)


@pytest.mark.parametrize("depth", [1, 28, 100])
def test_look_back_crosses_bucket_boundaries(rows, depth):
    def lag_columns(window):
        return {
            "near": F.lag("id").over(window),
            "far": F.lag("id", depth).over(window),
        }

    actual = OrderedGroups(rows, ["key"], ["time", "id"]).look_back(depth, lag_columns)
    assert_same_rows(actual, rows.withColumns(lag_columns(unbucketed_window())))
    assert max_partition_rows(actual) < N_ROWS / 4


def test_look_back_with_boundaries_from_sparse_sample(spark, tiny_blocks):
    df = spark.range(60_000).selectExpr("id", "if(id % 2 = 0, -1, id % 1000) AS key")
    actual = OrderedGroups(df, ["key"], ["id"]).look_back(
        28, lambda window: {"earlier": F.lag("id", 28).over(window)}
    )
    distances_df = actual.filter("key = -1").groupBy(F.expr("id - earlier")).count()
    assert_same_rows(distances_df, [(None, 28), (56, 30_000 - 28)])
    assert max_partition_rows(actual) < 12_000


def test_row_numbers_continue_across_buckets(rows):
    expected = rows.withColumns(
        {
            "position": F.row_number().over(unbucketed_window()),
            "group_size": F.count("*").over(Window.partitionBy("key")),
        }
    ).withColumn("from_end", F.expr("group_size - position + 1"))
    actual = OrderedGroups(rows, ["key"], ["time", "id"]).numbered()
    assert_same_rows(actual, expected)
    assert max_partition_rows(actual) < N_ROWS / 4


@pytest.mark.parametrize("include_current", [True, False])
def test_running_max_propagates_across_all_null_buckets(rows, include_current):
    sparse_value = F.when(F.col("id") % 401 == 0, F.col("value"))
    window = unbucketed_window().rowsBetween(
        Window.unboundedPreceding, 0 if include_current else -1
    )
    actual = OrderedGroups(rows, ["key"], ["time", "id"]).running_max(
        "top", sparse_value, include_current
    )
    assert_same_rows(actual, rows.withColumn("top", F.max(sparse_value).over(window)))


@pytest.mark.parametrize("count", [3, 1200])
def test_last_rows(rows, values, count):
    actual = (
        OrderedGroups(rows, ["key"], ["time", "id"]).last(count).filter("key = 'hot'")
    )
    latest_first = sorted(
        ((time, row_id) for row_id, key, time, _ in values if key == "hot"),
        reverse=True,
    )
    expected = [
        (row_id, rank) for rank, (_, row_id) in enumerate(latest_first[:count], start=1)
    ]
    assert_same_rows(actual.select("id", "from_end"), expected)


def test_as_of_join_includes_rows_at_or_before_timestamp(rows, values):
    right_rows = [row for row in values if row[0] % 50 < 2]
    actual = max_as_of(
        rows.drop("value"), rows.filter("id % 50 < 2"), ["key"], "time", "value", "id"
    )
    expected = [
        (
            row_id,
            max(
                (v for _, k, t, v in right_rows if k == key and t <= time), default=None
            ),
        )
        for row_id, key, time, _ in values
    ]
    assert_same_rows(actual.select("id", "value"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(rows, how):
    right_df = (
        rows.filter("key <> 'warm'").groupBy("key").agg(F.max("id").alias("last_id"))
    )
    hot_keys = HotKeys(rows, ["key"])
    assert hot_keys
    assert_same_rows(
        hot_keys.join(rows, right_df, ["id"], how), rows.join(right_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", ["0L", "NULL"])
def test_salted_join_with_aggregate_spreads_hot_key_across_partitions(
    spark, tiny_blocks, hot_key
):
    df = spark.range(N_ROWS).selectExpr(f"if(id % 2 = 0, {hot_key}, id) AS key", "id")
    counts_df = df.groupBy("key").count().hint("merge")
    joined_df = salted_join(df, counts_df, ["key"], ["id"], "left").selectExpr(
        "zeroifnull(count) AS size"
    )
    assert joined_df.count() == N_ROWS
    assert max_partition_rows(joined_df) < N_ROWS / 4


def test_window_without_hot_keys_uses_one_shuffle_and_no_join(spark):
    df = spark.range(1000).selectExpr("id", "id % 10 AS key")
    plan = get_physical_plan(OrderedGroups(df, ["key"], ["id"]).numbered())
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


@pytest.mark.parametrize("quantile", [0.0, 0.5, 0.95, 1.0])
def test_exact_quantile(rows, values, quantile):
    groups = defaultdict(list)
    for _, key, _, value in values:
        groups[key].append(value)
    expected = [
        (key, float(np.quantile(group, quantile))) for key, group in groups.items()
    ]
    assert_same_rows(exact_quantile(rows, ["key"], "value", quantile), expected)


def test_cumulative_quantile(rows, values):
    hourly_df = rows.withColumn("hour", F.hour("time"))
    periods_df = hourly_df.select("key", "hour").distinct()
    expected = [
        (
            key,
            hour,
            float(
                np.quantile(
                    [v for _, k, t, v in values if k == key and t.hour <= hour], 0.95
                )
            ),
        )
        for key, hour in periods_df.collect()
    ]
    assert_same_rows(
        cumulative_quantile(hourly_df, periods_df, ["key"], "hour", "value", 0.95),
        expected,
    )


def test_two_sample_ks_test_matches_reference(rows, values):
    samples = defaultdict(lambda: ([], []))
    for row_id, key, _, value in values:
        samples[key][row_id % 11 == 0].append(value)
    expected = [
        (
            key,
            len(baseline),
            len(current),
            reference_ks_statistic(baseline, current) if current else None,
        )
        for key, (baseline, current) in samples.items()
    ]
    actual = two_sample_ks_test(rows, ["key"], "value", F.col("id") % 11 == 0, 0.15)
    assert_same_rows(actual.drop("detected"), expected)


def test_ks_statistic_equal_to_threshold_is_not_flagged(spark):
    records = [
        (shift, v + shift * is_current, bool(is_current))
        for shift in (3, 4)
        for v in range(20)
        for is_current in (0, 1)
    ]
    samples_df = create_literal_df(
        spark, records, "shift int, value int, is_current boolean"
    )
    actual = two_sample_ks_test(
        samples_df, ["shift"], "value", F.col("is_current"), 0.15
    )
    assert_same_rows(actual, [(3, 20, 20, 0.15, False), (4, 20, 20, 0.2, True)])
