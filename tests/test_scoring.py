"""Test scoring with saved model bundles against a pure-Python tree traversal."""

import json
import random
import statistics
from datetime import timedelta

import pytest

from tests.support import (
    assert_same_rows,
    day,
    run_reference_sql,
    collect_dicts,
    make_series_rows,
    make_stump_bundle,
)
from tidecast.operators.features import FEATURES
from tidecast.queries import serving, sql


def reference_features(values, ds):
    calendar = [ds.weekday(), ds.day, ds.month, int(ds.weekday() >= 5)]
    lags = [values[-lag] for lag in (1, 2, 3, 7, 14, 28)]
    rolling = [
        agg(values[-size:])
        for size in (7, 14)
        for agg in (statistics.mean, statistics.stdev)
    ]
    return dict(zip(FEATURES, calendar + lags + rolling, strict=True))


def reference_tree_prediction(bundle, features):
    if bundle["base_score"] is None or not bundle["nodes"]:
        return None
    total = bundle["base_score"]
    for tree_id in {node["tree"] for node in bundle["nodes"]}:
        node_id = 1
        while True:
            matches = [
                node
                for node in bundle["nodes"]
                if (node["tree"], node["node"]) == (tree_id, node_id)
            ]
            if len(matches) != 1:
                return None
            feature, threshold, leaf = (
                matches[0][name] for name in ("feature", "threshold", "leaf")
            )
            if feature is None and leaf is not None:
                total += leaf
                break
            if feature not in features or threshold is None:
                return None
            node_id = 2 * node_id + (features[feature] >= threshold)
    return total


def reference_recursive_forecasts(data_dir):
    history_sql = f"""
        SELECT series_id, bundle_id, base_score, nodes, ys, last_ds
        FROM ({sql.load_sql("champion_bundles")}) JOIN model_bundles USING (series_id, bundle_id)
        JOIN (SELECT series_id, list(y ORDER BY pos) AS ys, max(ds) AS last_ds
              FROM ({sql.load_sql("points")}) WHERE n >= 28 GROUP BY 1) USING (series_id)"""
    for series in collect_dicts(run_reference_sql(data_dir, history_sql)):
        values = series["ys"]
        for step in range(1, 15):
            ds = series["last_ds"] + timedelta(days=step)
            values.append(
                None
                if values[-1] is None
                else reference_tree_prediction(series, reference_features(values, ds))
            )
            yield series["series_id"], step, ds, series["bundle_id"], values[-1]


def random_nodes(rng, tree_id, node_id=1):
    """Generate a random tree with occasional missing, duplicate or incomplete nodes."""
    n_copies = rng.choices([0, 1, 2], [1, 70, 1])[0]
    value = rng.choices([None, float(rng.randrange(8))], [1, 70])[0]
    if node_id >= 8 or rng.random() < 0.2:
        return [(tree_id, node_id, None, None, value)] * n_copies
    feature = rng.choice(FEATURES * 5 + ("unheard_of",))
    children = random_nodes(rng, tree_id, 2 * node_id) + random_nodes(
        rng, tree_id, 2 * node_id + 1
    )
    return children + [(tree_id, node_id, feature, value, None)] * n_copies


@pytest.fixture
def damaged_fleet(spark, make_data):
    """Create random, partly corrupt bundles, with Arrow batches too small for one model's rows."""
    rng = random.Random(5)
    history = {
        series_id: [rng.uniform(0, 8) for _ in range(400 if series_id == 9 else 36)]
        for series_id in range(60)
    }
    bundles = [
        make_stump_bundle(series_id, series_id, 0, rng.random() - 6)
        | {
            "nodes": [
                node for tree_id in (7, -1, 0) for node in random_nodes(rng, tree_id)
            ]
        }
        for series_id in history
    ]
    bundles[0]["nodes"], bundles[1]["nodes"], bundles[2]["base_score"] = None, [], None
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    yield make_data(series_points=make_series_rows(history), model_bundles=bundles)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_corrupt_tree_nulls_only_predictions_that_reach_an_invalid_node(
    spark, damaged_fleet, tiny_blocks
):
    expected = run_reference_sql(damaged_fleet, sql.load_sql("score_stored_series"))
    assert 0 < expected["prediction"].null_count < expected.num_rows
    assert_same_rows(serving.score_stored_series(spark, damaged_fleet), expected)


@pytest.mark.parametrize("data", ["damaged_fleet", "medium_data"])
def test_recursive_forecast_matches_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    actual = serving.forecast_recursive_horizon(spark, data_dir)
    assert_same_rows(actual, list(reference_recursive_forecasts(data_dir)))


def test_request_features_are_validated_against_bundle_of_selected_stage(
    spark, make_data
):
    nodes = [
        (0, 1, "price", 2.0, None),
        (0, 2, None, None, 1.0),
        (0, 3, None, None, 2.0),
    ]
    staging_fields = {
        "stage": "staging",
        "feature_cols": ["price", "promo"],
        "nodes": nodes,
    }
    bundles = [
        make_stump_bundle(1, 1, 0, 10) | staging_fields,
        make_stump_bundle(2, 1, 0, 20) | {"stage": "Production"},
    ]
    bodies = [
        {"price": 2, "promo": 0, "x": "y"},
        {"price": 1},
        {"price": "1", "promo": 0},
        [],
    ]
    requests = [
        {
            "request_id": i,
            "series_id": 1,
            "endpoint": "registry",
            "body": json.dumps(body),
        }
        for i, body in enumerate(bodies)
    ]
    data_dir = make_data(predict_requests=requests, model_bundles=bundles)
    actual = serving.score_feature_requests(spark, data_dir, stage="Staging").drop(
        "series_id", "bundle_id"
    )
    expected = [(0, "ok", 12.0), (1, "bad_features", None), (2, "bad_features", None)]
    assert_same_rows(actual, [*expected, (3, "rejected", None)])
