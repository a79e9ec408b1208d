"""Tests for feature engineering, splits and incremental feature table refreshes."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    day,
    get_physical_plan,
    collect_dicts,
    make_series_rows,
)
from tidecast.operators.features import FEATURES, build_features, calendar_lag_features
from tidecast.operators.points import (
    collect_recent_points,
    filter_valid_points,
    with_row_id,
)
from tidecast.plans.feature_tables import IncrementalFeatureTable
from tidecast.queries.features import (
    create_features_exogenous,
    refresh_features_after_upsert,
)
from tidecast.sources.inputs import read_input
from tidecast.sources.series_store import SeriesStore


def linear_series(length):
    return [float(value) for value in range(length)]


def test_builds_expected_features_for_linear_series(make_input):
    points = filter_valid_points(
        make_input("series_points", make_series_rows({1: linear_series(60)}))
    )
    rows = collect_dicts(build_features(points).orderBy("ds"))
    assert [row["y"] for row in rows] == linear_series(60)[28:]
    for row in rows:
        y, ds = row["y"], row["ds"]
        calendar = [ds.weekday(), ds.day, ds.month, int(ds.weekday() >= 5)]
        lags = [y - lag for lag in (1, 2, 3, 7, 14, 28)]
        rolling = [y - 4, 2.160246899469287, y - 7.5, 4.183300132670378]
        assert [row[name] for name in FEATURES] == pytest.approx(
            calendar + lags + rolling
        )


def test_invalid_values_do_not_count_towards_warm_up(make_input):
    history = make_series_rows(
        {
            1: linear_series(28),
            2: linear_series(29),
            3: [None, NAN, INF, *linear_series(28)],
            4: linear_series(30),
        }
    )
    features = build_features(filter_valid_points(make_input("series_points", history)))
    assert_same_rows(features.groupBy("series_id").count(), [(2, 1), (4, 2)])


def test_constant_series_has_exactly_zero_rolling_std(make_input):
    points = filter_valid_points(
        make_input("series_points", make_series_rows({1: [0.1 + 1e6] * 29}))
    )
    row = build_features(points).first()
    assert (row.roll_mean_14, row.roll_std_7, row.roll_std_14) == (0.1 + 1e6, 0, 0)


def test_calendar_lags_span_short_gaps_but_not_long_gaps(make_input):
    history = make_series_rows(
        {1: [1.0, *[None] * 27, 2.0, *[None] * 28, 3.0, *[None] * 400, 4.0, 5.0]}
    )
    actual = calendar_lag_features(
        filter_valid_points(make_input("series_points", history))
    )
    expected = [
        (1, None, None),
        (2, None, 1),
        (3, None, None),
        (4, None, None),
        (5, 4, None),
    ]
    assert actual.orderBy("ds").select("y", "lag_1", "lag_28").collect() == expected


def test_lags_include_rows_with_missing_regressors(spark, make_data, workspace):
    history = [
        {**row, "price": 2.0, "promo": 0}
        for row in make_series_rows({1: linear_series(32)})
    ]
    history[28]["price"], history[29]["price"], history[30]["promo"] = None, NAN, None
    actual = create_features_exogenous(
        spark, make_data(series_points=history), workspace.root
    )
    assert_same_rows(actual.select("y", "lag_1", "lag_3"), [(31.0, 30.0, 28.0)])
    assert workspace.read_json("feature_list.json") == {
        "feature_cols": ["price", "promo", *FEATURES]
    }


def test_incremental_refresh_matches_full_rebuild(spark, make_data, workspace):
    history = make_series_rows(
        {
            1: linear_series(70),
            2: linear_series(40),
            3: linear_series(28),
            4: linear_series(35),
            5: linear_series(35),
        }
    )
    # Cases: a correction, an update to infinity, an insert that completes the warm-up, a no-op.
    changes = [(1, 60, "500"), (2, 3, "inf"), (3, 28, "1"), (4, 30, "30")]
    source_rows = [
        {
            "arrival_seq": series_id,
            "series_id": series_id,
            "ds": day(offset).isoformat(),
            "y": y,
        }
        for series_id, offset, y in changes
    ]
    data_dir = make_data(series_points=history, source_rows=source_rows)
    for _ in range(2):
        refreshed = refresh_features_after_upsert(
            spark, data_dir, workspace.root, "load"
        )
        assert_same_rows(
            refreshed.groupBy("series_id").count(), [(1, 10), (2, 11), (3, 1)]
        )
        store = SeriesStore(workspace)
        rebuilt = build_features(filter_valid_points(with_row_id(store.read()))).drop(
            "row_id"
        )
        assert_same_rows(IncrementalFeatureTable(workspace, store).read(), rebuilt)


def test_feature_plan_uses_one_shuffle_and_prunes_columns(spark, small_data):
    points = filter_valid_points(read_input(spark, small_data, "series_points"))
    plan = get_physical_plan(build_features(points))
    assert (plan.count("Exchange"), plan.count("Window ")) == (1, 1)
    assert "price" not in plan
    assert "PushedFilters: [IsNotNull" in plan


def test_recent_points_are_limited_before_shuffle(spark, small_data):
    points = filter_valid_points(read_input(spark, small_data, "series_points"))
    plan = get_physical_plan(
        collect_recent_points(points, 180).filter(F.size("recent") == 180)
    )
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan.split("Exchange")[1]
