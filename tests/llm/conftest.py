"""Fixture for running DuckDB queries against the corpus tables."""

import duckdb
import pytest


@pytest.fixture
def run_sql():
    def run_query(data_dir: str, statement: str):
        with duckdb.connect() as connection:
            for table_name in ("documents", "benchmark", "embeddings"):
                connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                    table_name
                )
            return connection.sql(statement).to_arrow_table()

    return run_query
