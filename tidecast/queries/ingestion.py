"""Queries that ingest data and maintain the series store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators.normalize import normalize
from tidecast.operators.requests import check_ingest_requests
from tidecast.operators.upserts import ingest_responses, stored_points
from tidecast.plans import ingestion, store_updates
from tidecast.queries._common import open_run, open_store, read_upstream_records
from tidecast.session import materialize
from tidecast.settings import SourceSettings
from tidecast.sources import series_store
from tidecast.sources.inputs import SCHEMAS, read_input
from tidecast.sources.workspace import Workspace

DAILY_TOTALS_QUERY = """
    SELECT series_id, CAST(ds AS date) AS sold_on, sum(y) AS units
    FROM {table}
    WHERE ds IS NOT NULL AND abs(y) < double('inf')
    GROUP BY ALL
"""


def ingest_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Ingest each configured source with the reader for its type and report its status."""
    run = open_run(spark, output_dir, run_id)
    sources = read_input(spark, data_dir, "source_files")
    upstream_records = read_upstream_records(spark, data_dir)
    report = ingestion.Ingestions(run.workspace).run(run, sources, upstream_records)
    return report.select(
        "file_id",
        "series_id",
        "source_type",
        "status",
        "rows_written",
        "first_ds",
        "last_ds",
    )


def ingest_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest and normalize points from fetched CSV files, each with its own header."""
    sources = read_input(spark, data_dir, "source_files")
    return ingestion.ingest_files(Workspace.open(spark, output_dir), sources, "csv")


def ingest_json_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest and normalize points from fetched JSON arrays, top-level or nested under ``data``."""
    sources = read_input(spark, data_dir, "source_files")
    return ingestion.ingest_files(Workspace.open(spark, output_dir), sources, "http")


def ingest_table_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest and normalize the upstream table; an unparseable timestamp fails its entire series."""
    with _temp_view(read_input(spark, data_dir, "source_rows")) as view_name:
        source = SourceSettings("table", table=view_name, order_field="arrival_seq")
        return ingestion.ingest_source(Workspace.open(spark, output_dir), source)


def ingest_query_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the result of a source query that computes each series' daily totals."""
    with _temp_view(read_input(spark, data_dir, "series_points")) as view_name:
        query = DAILY_TOTALS_QUERY.format(table=view_name)
        source = SourceSettings(
            "table", table=view_name, query=query, ts_field="sold_on", y_field="units"
        )
        return ingestion.ingest_source(Workspace.open(spark, output_dir), source)


def triage_source_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label each upstream row as accepted or with its rejection reason."""
    records = read_upstream_records(spark, data_dir)
    labeled = ingestion.triage_records(Workspace.open(spark, output_dir), records)
    return labeled.select(
        F.col("seq").alias("arrival_seq"), "series_id", "ds", "y", "verdict"
    )


def load_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history as CSV and load the rows that have a target, with all extra columns."""
    table = series_store.csv_table(
        Workspace.open(spark, output_dir), SCHEMAS["series_points"]
    )
    table.overwrite(read_input(spark, data_dir, "series_points"))
    return series_store.load_series(table)


def upsert_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Upsert the upstream table into the store and return every point with its change type."""
    run = open_run(spark, output_dir, run_id)
    store = open_store(run.workspace, data_dir)
    incoming = normalize(read_upstream_records(spark, data_dir), ["series_id"]).points
    changes = store_updates.merge_load(run, store, incoming, loaded_at).drop("y")
    merged = store.read().join(changes, ["series_id", "ds"], "left")
    return merged.select("series_id", "ds", "y", "change_kind").fillna(
        {"change_kind": "untouched"}
    )


def upsert_replace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Overwrite each stored series that has points in the upstream table."""
    run = open_run(spark, output_dir, run_id)
    store = open_store(run.workspace, data_dir)
    incoming = normalize(read_upstream_records(spark, data_dir), ["series_id"]).points
    store_updates.replace_load(run, store, incoming, loaded_at)
    origin = F.when(F.col("written_at").isNull(), "stored").otherwise("incoming")
    return store.read().select("series_id", "ds", "y", origin.alias("origin"))


def validate_ingest_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate ingest request bodies against a strict schema and quarantine invalid requests."""
    validated = check_ingest_requests(read_input(spark, data_dir, "ingest_requests"))
    validated = materialize(validated.drop("points"))
    workspace = Workspace.open(spark, output_dir)
    store_updates.quarantine(workspace, store_updates.INGEST_QUARANTINE, validated)
    rows_received = F.col("n_values").alias("rows_received")
    return validated.select("request_id", "series_id", "verdict", "mode", rows_received)


def ingest_api_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply valid merge and replace requests and return each stored point with its last writer."""
    workspace = Workspace.open(spark, output_dir)
    store = open_store(workspace, data_dir)
    store_updates.apply_requests(
        workspace, store, read_input(spark, data_dir, "ingest_requests")
    )
    return store.read().drop("written_at")


def ingest_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each ingest request's response, with its series' row count right after the request."""
    validated = materialize(
        check_ingest_requests(read_input(spark, data_dir, "ingest_requests"))
    )
    return ingest_responses(
        validated, stored_points(read_input(spark, data_dir, "series_points"))
    )


@contextmanager
def _temp_view(rows: DataFrame) -> Iterator[str]:
    """Register ``rows`` as a temporary view, uniquely named to avoid shadowing existing views."""
    view_name = f"source_{uuid.uuid4().hex}"
    rows.createTempView(view_name)
    try:
        yield view_name
    finally:
        rows.sparkSession.catalog.dropTempView(view_name)
