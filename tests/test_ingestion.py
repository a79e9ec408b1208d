"""Tests for source readers (against a pure-Python reference parser) and ingestion job outputs."""

import csv
import io
import json
import re
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import INF, assert_same_rows, day, run_reference_sql, collect_dicts
from tidecast.queries import ingestion, sql
from tidecast.session import create_literal_df
from tidecast.sources.series_store import csv_table, load_series

# All of these payloads, including the malformed ones, are synthetic test data.
CSV_BODIES = {
    "ds,y\n2025-01-02,2\n2025-01-01,n/a\n2025-01-01T02:00:00+02:00,1\n2025-01-01,9": None,
    '\ufeff\r\n"y",ds,y\r\n\r\ninf,2025-01-01,5\r\n7\r\n': None,
    'note,ds,y\n"a, ""b""\nc",2025-01-01,"3"\n5" nail,"2025-01-02", 4 \n,,\n': None,
    'ds,y,note\n2025-01-01,1,"cut off,\n2025-01-02,2': None,
    'ds,y,note\n2025-01-01,1,"' + 'long "" text, ' * 20_000 + '"\n2025-01-02,2,': None,
    "ds,y\n": None,
    "ds,y\n2025-01-01,1\n2025-01-02,2,\n": "too_many_fields",
    "ds,y\n2025-01-01,1\nsoon,\n": "bad_timestamp",
    "DS,y\n2025-01-01,1\n": "missing_column",
    "<html>down</html>": "missing_column",
    "\n\n": "no_header",
    "": "no_header",
    None: "no_header",
}
JSON_BODIES = {
    '[{"ds": "2025-01-01", "y": true}, {"ds": "2025-01-01", "y": " 2 "}, {"y": 1}]': None,
    '{"ok": 1, "data": [{"ds": " ", "y": 1}, {"ds": "2025-01-02", "y": 1e2, "x": {}}]}': None,
    '[{"ds": null, "y": null}]': None,
    '{"data": [], "data": [{"ds": "2025-01-01", "y": 1, "y": 2, "x": 0, "x": 0}]}': None,
    '[{"ds": "2025-01-01", "y": 1}]] x': "bad_json",
    '[{"ds": "2025-01-01", "y": 1}], [1]': "bad_json",
    '[{"ds": "2025-01-01", "y": 1}, {"ds": ': "bad_json",
    '[{"ds": "2025-01-01", "y": 1}, null]': "bad_json",
    "[{'ds': '2025-01-01', 'y': 1}]": "bad_json",
    '[{"ds": "2025-01-01", "y": 1}, {"ds": 20250102, "y": 1}]': "bad_timestamp",
    '[{"ds": "2025-01-01", "Y": 1}]': "missing_column",
    '{"data": []}': "missing_column",
    '[{"ds": "2025-01-01", "y": 1}, 7]': "bad_json",
    '[{"ds": "2025-01-01", "y": 1}] x': "bad_json",
    '{"rows": [{"ds": "2025-01-01", "y": 1}]}': "bad_json",
    '{"data": "[]"}': "bad_json",
    None: "bad_json",
}
FILE_QUERIES = {"csv": ingestion.ingest_csv_files, "http": ingestion.ingest_json_files}


def reference_raw_points(source):
    """Extract raw (timestamp, value) strings with the standard library; raise if malformed."""
    ts_field = source["ts_field"] or "ds"
    y_field = source["y_field"] or "y"
    if (source["source_type"] or "csv").lower() == "csv":
        csv.field_size_limit(10**7)
        text = io.StringIO(source["body"].removeprefix("\ufeff"), newline="")
        header, *lines = filter(None, csv.reader(text))
        ts_index = header.index(ts_field)
        y_index = header.index(y_field)
        if any(len(line) > len(header) for line in lines):
            raise ValueError("too many fields")
        return [
            (
                (line + [""] * len(header))[ts_index],
                (line + [""] * len(header))[y_index],
            )
            for line in lines
        ]
    document = json.loads(source["body"])
    rows = document["data"] if isinstance(document, dict) else document
    if not {ts_field, y_field} <= {key for row in rows for key in row.keys()}:
        raise ValueError("missing key")
    return [
        ("" if row.get(ts_field) is None else row[ts_field], str(row.get(y_field)))
        for row in rows
    ]


def reference_parsed_points(source):
    """Return a file's values keyed by timestamp, or None if parsing fails."""
    points = {}
    try:
        for ds_text, y_text in reference_raw_points(source):
            if ds_text.strip(" "):
                ts = datetime.fromisoformat(ds_text.strip(" "))
                ts = ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts
                if re.fullmatch(
                    r"(?ai) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity) *",
                    y_text,
                ):
                    points.setdefault(ts, float(y_text))
    except (AttributeError, KeyError, TypeError, ValueError):
        return None
    return points


def read_source_files(data_dir):
    return pq.read_table(f"{data_dir}/source_files.parquet").to_pylist()


def expected_file_points(data_dir, source_type):
    return [
        (source["file_id"], source["series_id"], ds, y)
        for source in read_source_files(data_dir)
        if (source["source_type"] or "csv").lower() == source_type
        for ds, y in (reference_parsed_points(source) or {}).items()
    ]


@pytest.mark.parametrize("source_type", FILE_QUERIES)
def test_file_ingestion_matches_reference_parser(spark, medium_data, source_type):
    expected = expected_file_points(medium_data, source_type)
    assert expected
    assert_same_rows(FILE_QUERIES[source_type](spark, medium_data), expected)


@pytest.mark.parametrize(
    ("source_type", "bodies"), [("csv", CSV_BODIES), ("http", JSON_BODIES)]
)
def test_edge_case_files_are_parsed_or_rejected_with_reason(
    spark, make_data, workspace, source_type, bodies
):
    files = [
        {
            "file_id": i - 1,
            "series_id": 1,
            "source_type": source_type.upper(),
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]
    data_dir = make_data(source_files=files)
    points = FILE_QUERIES[source_type](spark, data_dir, workspace.root)
    assert_same_rows(points, expected_file_points(data_dir, source_type))
    reasons = [(i - 1, reason) for i, reason in enumerate(bodies.values()) if reason]
    assert_same_rows(
        workspace.table("failures").read().select("file_id", "reason"), reasons
    )


def test_ingest_sources_reports_status_of_every_source(spark, medium_data):
    points_by_series, failed_ids = {}, set()
    for row in collect_dicts(
        run_reference_sql(medium_data, sql.load_sql("triage_source_rows"))
    ):
        if row["verdict"] == "kept":
            points_by_series.setdefault(row["series_id"], {})[row["ds"]] = row["y"]
        elif row["verdict"] == "bad_ds":
            failed_ids.add(row["series_id"])
    expected = []
    for source in read_source_files(medium_data):
        kind = "csv" if source["source_type"] is None else source["source_type"].lower()
        series_id = source["series_id"]
        outcome = ("unsupported", None, None, None)
        if kind in ("csv", "http", "postgres", "postgresql"):
            db_points = (
                None if series_id in failed_ids else points_by_series.get(series_id, {})
            )
            points = (
                reference_parsed_points(source) if kind in FILE_QUERIES else db_points
            )
            outcome = ("failed", None, None, None)
            if points is not None:
                outcome = (
                    "ok",
                    len(points),
                    min(points, default=None),
                    max(points, default=None),
                )
        expected.append((source["file_id"], series_id, kind, *outcome))
    assert_same_rows(ingestion.ingest_sources(spark, medium_data), expected)


def test_triage_writes_every_row_to_exactly_one_table(spark, small_data, workspace):
    classified_df = ingestion.triage_source_rows(spark, small_data, workspace.root)
    valid_df = classified_df.filter("verdict = 'kept'").select("series_id", "ds", "y")
    assert_same_rows(workspace.table("points").read(), valid_df)
    quarantined_df = workspace.table("quarantine").read()
    assert {"ds_text", "y_text", "verdict"} <= set(quarantined_df.columns)
    assert quarantined_df.count() == classified_df.count() - valid_df.count()


def test_csv_store_round_trip_is_lossless_with_custom_column_names(spark, workspace):
    schema = "at timestamp_ntz, units double, price double"
    rows = [(datetime(2025, 3, 9, 2, 30, 0, 1), 0.1 + 0.2, 5e-324), (None, -INF, None)]
    table = csv_table(workspace, schema)
    table.overwrite(create_literal_df(spark, [(day(0), 1.0, 1.0)], schema))
    table.overwrite(create_literal_df(spark, [*rows, (day(0), None, 1.0)], schema))
    loaded = load_series(table, ts_col="at", y_col="units")
    assert loaded.columns == ["ds", "y", "price"]
    assert set(loaded.collect()) == set(rows)
