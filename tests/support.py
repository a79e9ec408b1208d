"""Helpers shared by the tests: DuckDB reference results, row comparison and test data builders."""

from __future__ import annotations

import io
import json
import math
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidecast.sources.inputs import SCHEMAS

START = datetime(2025, 1, 1)
NAN, INF = math.nan, math.inf


def day(offset: float) -> datetime:
    """Return the timestamp ``offset`` days after the start of 2025."""
    return START + timedelta(days=offset)


def make_input_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema; omitted columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory; omitted tables are empty."""
    data_dir.mkdir(parents=True)
    for name in SCHEMAS:
        pq.write_table(
            make_input_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_series_rows(values_by_series: dict[int, list[float | None]]) -> list[dict]:
    """Build ``series_points`` rows with one value per day for each series."""
    return [
        {
            "row_id": series_id * 100_000 + i,
            "series_id": series_id,
            "ds": day(i),
            "y": y,
        }
        for series_id, values in values_by_series.items()
        for i, y in enumerate(values)
    ]


def make_ingest_request(
    request_id: int,
    series_id: int,
    received_day: float,
    points: list[tuple],
    mode: str = "merge",
) -> dict:
    """Build an ``ingest_requests`` row from ``(day offset, value)`` points."""
    rows = [{"ds": day(offset).isoformat(), "y": y} for offset, y in points]
    return {
        "request_id": request_id,
        "series_id": series_id,
        "received_at": day(received_day),
        "body": json.dumps({"mode": mode, "rows": rows}),
    }


def make_stump_bundle(
    bundle_id: int, series_id: int, saved_day: float, base_score: float
) -> dict:
    """Build a ``model_bundles`` row that adds 1 to its base score unless ``lag_1`` is negative."""
    nodes = [
        (0, 1, "lag_1", 0.0, None),
        (0, 2, None, None, 0.0),
        (0, 3, None, None, 1.0),
    ]
    return {
        "bundle_id": bundle_id,
        "series_id": series_id,
        "saved_at": day(saved_day),
        "kind": "regressor",
        "version": bundle_id,
        "feature_cols": ["lag_1"],
        "base_score": base_score,
        "nodes": nodes,
    }


def make_realtime_request(
    request_id: int, series_id: int, received_day: float, n_values: int = 30
) -> dict:
    """Build a realtime ``predict_requests`` row whose ``latest_values`` are all 5."""
    return {
        "request_id": request_id,
        "series_id": series_id,
        "endpoint": "realtime",
        "received_at": day(received_day),
        "body": json.dumps({"latest_values": [5] * n_values}),
    }


def make_canary_report(
    report_id: int, series_id: int, written_day: float = 0, **overrides
) -> dict:
    """Build a ``monitor_files`` row whose canary metrics match stable except for ``overrides``."""
    stable = {"mape": 10, "p95_latency_ms": 100, "requests": 1000}
    return {
        "report_id": report_id,
        "series_id": series_id,
        "kind": "canary_metrics",
        "written_at": day(written_day),
        "body": json.dumps({"stable": stable, "canary": stable | overrides}),
    }


def reference_ks_statistic(first: list[float], second: list[float]) -> float:
    """Compute the two-sample Kolmogorov-Smirnov statistic from the empirical CDFs."""

    def ecdf(sample: list[float], x: float) -> float:
        return sum(value <= x for value in sample) / len(sample)

    return max(abs(ecdf(first, x) - ecdf(second, x)) for x in {*first, *second})


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_reference_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_dicts(rows: DataFrame | pa.Table) -> list[dict]:
    """Collect all rows as dictionaries."""
    return (rows.toArrow() if isinstance(rows, DataFrame) else rows).to_pylist()


def assert_same_rows(actual, expected, absolute: float = 1e-8) -> None:
    """Assert that two DataFrames, Arrow tables or iterables of tuples match, ignoring row order."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
    actual, expected = _sorted_tuples(actual), _sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row, absolute
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sorted_tuples(rows) -> list[tuple]:
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)

    def sort_key(row: tuple) -> tuple:
        exact_values = [value for value in row if not isinstance(value, (float, list))]
        return repr(exact_values), [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _is_close(actual, expected, absolute: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected, strict=False)
        return len(actual) == len(expected) and all(
            _is_close(*pair, absolute) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=absolute
        )
    return False
