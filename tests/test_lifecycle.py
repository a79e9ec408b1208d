"""End-to-end tests for ingestion, training, serving and telemetry. All payloads are synthetic."""

import json
import math
from dataclasses import replace
from datetime import datetime

import pytest

from tests.support import (
    day,
    make_realtime_request,
)
from tidecast.functions.times import add_periods, period_start, timestamp_literal
from tidecast.queries import ingestion, serving
from tidecast.settings import DEPTHWISE_TREES, TrainingSettings

SMALL_BOOSTING_SETTINGS = replace(DEPTHWISE_TREES, n_trees=20, learning_rate=0.3)
FAST_TRAINING_SETTINGS = TrainingSettings(
    ("depthwise_trees",), models={"depthwise_trees": SMALL_BOOSTING_SETTINGS}
)


def make_endpoint_request(endpoint, request_id, series_id, body, received_day=0):
    request = make_realtime_request(request_id, series_id, received_day)
    return request | {"endpoint": endpoint, "body": json.dumps(body)}


def make_csv_file(file_id, series_id, fetched_day, values):
    body = "ds,y\n" + "".join(
        f"{day(offset)},{value}\n" for offset, value in enumerate(values)
    )
    return {
        "file_id": file_id,
        "series_id": series_id,
        "fetched_at": day(fetched_day),
        "body": body,
    }


@pytest.mark.parametrize(
    ("frequency", "next_start"),
    [
        ("hour", datetime(2025, 3, 9, 2)),
        ("day", datetime(2025, 3, 10)),
        ("week", datetime(2025, 3, 10)),
        ("month", datetime(2025, 4, 1)),
    ],
)
def test_period_arithmetic_ignores_dst_transition(spark, frequency, next_start):
    start = period_start(timestamp_literal(datetime(2025, 3, 9, 1, 30)), frequency)
    assert (
        spark.range(1).select(add_periods(start, 1, frequency)).first()[0] == next_start
    )
