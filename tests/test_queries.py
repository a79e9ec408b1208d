"""Tests that run queries against independent reference SQL, on empty input and through the CLI."""

import pytest

from tests.support import assert_same_rows, run_reference_sql, write_inputs
from tidecast.cli import available_queries, main, build_query_options
from tidecast.queries import sql

QUERIES = available_queries()

# Values rounded to four decimals may differ in the last digit on exact halfway ties.
TOLERANCES = {"canary_gate": 1.1e-4}
EMPTY_INPUT_ROW_COUNTS = {"promotion_lock_summary": 1, "metrics_export": 4}


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("inputs") / "empty")


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_data, name):
    assert len(
        QUERIES[name](spark, empty_data).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_cli_lists_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_cli_runs_query(spark, small_data, tmp_path, monkeypatch):
    monkeypatch.setattr("tidecast.cli.build_session", lambda master: spark)
    options = [
        "--output-dir",
        str(tmp_path),
        "--run-id",
        "nightly",
        "--result",
        f"{tmp_path}/out",
    ]
    main(["run", "drift_check", small_data, *options])
    expected = run_reference_sql(small_data, sql.load_sql("drift_check"))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected)
    assert (tmp_path / "runs" / "nightly" / "drift_results").is_dir()


def test_cli_rejects_option_unsupported_by_query(small_data):
    with pytest.raises(SystemExit):
        main(["run", "request_rate", small_data, "--run-id", "nightly"])


@pytest.mark.parametrize(
    "change", ["drift.no=1", "drift=1", "drift.window=x", "drift.window=0"]
)
def test_rejects_invalid_setting_override(change):
    with pytest.raises(ValueError):
        build_query_options(QUERIES["retrain_run"], [change])
