"""Tests for strict request schema validation and upserts into the series store."""

import json
import random

import pytest

from tests.support import assert_same_rows, day, make_ingest_request, make_series_rows
from tidecast.queries.ingestion import (
    ingest_api_responses,
    upsert_merge,
    upsert_replace,
)

ROW = {"ds": "2025-01-01", "y": 1}


def collect_verdicts(validate, requests):
    return [
        row.verdict
        for row in validate(requests).orderBy("request_id").select("verdict").collect()
    ]


@pytest.fixture(scope="module")
def scenario():
    """Generate random requests with tied timestamps and duplicate rows.

    The expected results come from applying the requests sequentially.
    """
    rng = random.Random(3)
    history = make_series_rows({1: [1.0] * 6, 2: [2.0] * 6})
    store = {key: {day(i): (float(key), None) for i in range(6)} for key in (1, 2)}
    requests, row_counts = [], {}
    for request_id in range(150):
        series_id = rng.choice([1, 1, 1, 2, 3])
        mode = rng.choice(["merge"] * 12 + ["replace", "bad"])
        points = [(rng.randrange(25), rng.random()) for _ in range(rng.randint(1, 4))]
        requests.append(
            make_ingest_request(
                request_id, series_id, 30 + request_id // 4, points, mode
            )
        )
        if mode != "bad":
            existing = {} if mode == "replace" else store.get(series_id, {})
            store[series_id] = existing | {
                day(i): (y, request_id) for i, y in reversed(points)
            }
        row_counts[request_id] = None if mode == "bad" else len(store[series_id])
    final_rows = [
        (key, ds, *value)
        for key, points in store.items()
        for ds, value in points.items()
    ]
    return history, requests, final_rows, row_counts


def test_responses_report_row_count_after_each_request(
    spark, make_data, scenario, tiny_blocks
):
    history, requests, _, row_counts = scenario
    responses = ingest_api_responses(
        spark, make_data(series_points=history, ingest_requests=requests)
    )
    assert_same_rows(responses.select("request_id", "rows_written"), row_counts.items())


@pytest.mark.parametrize("load", [upsert_merge, upsert_replace])
def test_bulk_load_is_idempotent(spark, small_data, workspace, load):
    first_result = load(spark, small_data, workspace.root, "load").toArrow()
    assert_same_rows(load(spark, small_data, workspace.root, "load"), first_result)
    columns = ["series_id", "ds", "y"]
    assert_same_rows(
        load(spark, small_data, workspace.root).select(columns),
        first_result.select(columns),
    )
