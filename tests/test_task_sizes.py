"""Test that jobs grouping by high-cardinality keys use small partitions."""

from tests.support import assert_same_rows, make_series_rows
from tidecast.queries import features
from tidecast.session import as_table, small_tasks
from tidecast.sources.tables import Table

SCAN_SIZE_KEY = "spark.sql.files.maxPartitionBytes"
SHUFFLE_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SMALL_PARTITION_BYTES = str(8 * 2**20)


def record_partition_sizes(func, sizes):
    def wrapper(df):
        sizes.extend(
            df.sparkSession.conf.get(key) for key in (SCAN_SIZE_KEY, SHUFFLE_SIZE_KEY)
        )
        return func(df)

    return wrapper


def test_small_tasks_increases_partition_count_and_restores_session_conf(spark):
    original_conf = spark.conf.getAll
    with small_tasks(spark, task_bytes=2**20), small_tasks(spark):
        keys_df = spark.range(0, 500_000, 1, 2).selectExpr(
            "sha2(string(id), 256) AS key"
        )
        assert len(as_table(keys_df.distinct()).inputFiles()) > 16
    assert spark.conf.getAll == original_conf


def test_series_profiling_uses_small_partitions(spark, make_data, monkeypatch):
    sizes = []
    data_dir = make_data(series_points=make_series_rows({1: [1.0, None, 3.0]}))
    monkeypatch.setattr(features, "as_table", record_partition_sizes(as_table, sizes))
    profile_df = features.series_readiness(spark, data_dir)
    assert_same_rows(
        profile_df.select("n_rows", "n_points", "missing_days"), [(3, 2, 1)]
    )
    assert sizes == [SMALL_PARTITION_BYTES, SMALL_PARTITION_BYTES]
