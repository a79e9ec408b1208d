"""Schemas and a reader for the platform's input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "series_points": """
        row_id bigint, series_id bigint, ds timestamp_ntz, y double, price double, promo int""",
    "source_rows": """
        arrival_seq bigint, series_id bigint, ds string, y string, note string""",
    "source_files": """
        file_id bigint, series_id bigint, source_type string, ts_field string, y_field string,
        fetched_at timestamp_ntz, body string""",
    "ingest_requests": """
        request_id bigint, series_id bigint, received_at timestamp_ntz, body string""",
    "predict_requests": """
        request_id bigint, series_id bigint, endpoint string, received_at timestamp_ntz,
        body string""",
    "request_events": """
        request_id bigint, ts timestamp_ntz, series_id bigint, endpoint string, track string,
        latency_s double, n_predictions int""",
    "prediction_logs": """
        log_id bigint, request_id bigint, series_id bigint, ds timestamp_ntz, model_version string,
        prediction double, endpoint string, created_at timestamp_ntz""",
    "metric_scrapes": """
        instance_id bigint, endpoint string, scraped_at timestamp_ntz, predictions_total bigint,
        latency_buckets array<bigint>""",
    "run_events": """
        event_id bigint, event_time timestamp_ntz, run_id string, kind string, task_name string,
        success boolean, artifact_count int, wait_seconds double, acquired boolean,
        timed_out boolean, rmse double, mae double, mape double, model_version string,
        accuracy_percent double, impact_percent double""",
    "training_runs": """
        training_id bigint, series_id bigint, trained_at timestamp_ntz, primary_metric string,
        candidates array<struct<model_name:string,mae:double,rmse:double,mape:double>>""",
    "model_bundles": """
        bundle_id bigint, series_id bigint, saved_at timestamp_ntz, kind string, version int,
        stage string, feature_cols array<string>, base_score double,
        nodes array<struct<tree:int,node:int,feature:string,threshold:double,leaf:double>>""",
    "monitor_files": """
        report_id bigint, series_id bigint, kind string, written_at timestamp_ntz, body string""",
}

# Exogenous regressors: ``series_points`` columns that are known in advance and usable as features.
REGRESSORS = ("price", "promo")


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from the Parquet file or directory ``<table_name>.parquet``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
