"""Test atomic table writes, run directories and the promotion lock."""

import os
import shutil
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, day
from tidecast.session import create_literal_df, get_shared_dir, run_concurrently
from tidecast.sources import tables
from tidecast.sources.files import safe_name
from tidecast.sources.runs import Run, read_run_events

POINTS_SCHEMA = "series_id bigint, ds timestamp_ntz, y double"


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_df(spark, rows, "key int, value string")


def test_failed_write_leaves_table_unchanged(spark, workspace):
    table = workspace.table("numbers")
    table.overwrite(spark.range(3))
    failing_df = spark.range(0, 100, 1, 4).filter(
        F.assert_true(F.col("id") < 99, "stop").isNull()
    )
    for write in (table.overwrite, table.append):
        with pytest.raises(Exception, match="stop"):
            write(failing_df)
        assert_same_rows(workspace.table("numbers").read(), spark.range(3))
    assert_same_rows(table.overwrite(spark.range(5)), spark.range(5))


def test_files_without_success_marker_are_ignored(workspace, pairs):
    table = workspace.table("log")
    table.append(pairs((1, "kept")), "first")
    table.append(pairs((2, "torn")), "second")
    next(Path(table.path).glob("*-second/_SUCCESS")).unlink()
    assert not table.has("second")
    table.append(pairs((2, "redone")), "second")
    table.append(pairs((2, "repeated")), "second")
    assert_same_rows(table.read(), [(1, "kept"), (2, "redone")])


def test_table_can_be_overwritten_from_its_own_snapshot(workspace, pairs):
    table = workspace.table("pairs")
    original_df = table.overwrite(pairs((1, "a"), (2, "b")))
    table.overwrite(original_df.filter("key = 2"))
    assert (original_df.count(), table.read().count()) == (2, 1)
    [superseded_path] = table.superseded()
    assert_same_rows(workspace.spark.read.parquet(superseded_path), original_df)


def test_missing_table_reads_as_empty_only_with_declared_schema(workspace):
    assert workspace.table("absent", "key int").read().count() == 0
    with pytest.raises(FileNotFoundError):
        workspace.table("absent").read()


@pytest.mark.parametrize("compact_after", [2, 32])
def test_keyed_table_applies_upserts_and_deletions_in_order(
    workspace, pairs, monkeypatch, compact_after
):
    monkeypatch.setattr(tables, "COMPACT_AFTER", compact_after)
    table = workspace.keyed_table("current", ["key"])
    table.upsert(pairs((1, "a"), (2, "a"), (3, "a")), "first")
    table.upsert(
        pairs((2, "b"), (4, "b")), "second", deleted=pairs((1, None), (3, None))
    )
    table.upsert(pairs((3, "c"), (4, None)))
    table.upsert(pairs((2, "ignored")), "first")
    table.upsert(pairs((2, "ignored")), "second")
    assert_same_rows(table.read(), [(2, "b"), (3, "c"), (4, None)])
    assert_same_rows(
        table.read(matching=pairs((1, ""), (3, "")).select("key")), [(3, "c")]
    )


def test_compaction_preserves_concurrent_append(workspace, pairs):
    table = workspace.table("log")
    table.append(pairs((1, "before")))

    def merge_with_concurrent_append(base_df, appended_df):
        workspace.table("log").append(pairs((2, "meanwhile")))
        return base_df.union(appended_df)

    table.compact(merge_with_concurrent_append)
    assert_same_rows(table.read(), [(1, "before"), (2, "meanwhile")])


def test_labeled_append_stays_idempotent_after_superseded_dirs_are_deleted(
    workspace, pairs
):
    table = workspace.table("log")
    for label in ("first", "second"):
        table.append(pairs((1, label)), label)
        table.compact(lambda base_df, appended_df: base_df.union(appended_df))
        for path in table.superseded():
            shutil.rmtree(path.removeprefix("file:"))
    table.append(pairs((1, "again")), "first")
    assert_same_rows(table.read(), [(1, "first"), (1, "second")])


def test_run_ids_with_special_characters_get_unique_safe_dir_names():
    names = [
        safe_name(run_id)
        for run_id in ("a/b", "a_b", "a b", "..", "", "_a", "*", "é" * 300)
    ]
    assert len(set(names)) == len(names)
    assert all(len(name) < 100 and not set(name) & set("/.* ") for name in names)


def test_task_records_failures_and_a_single_success(workspace):
    run = Run(workspace, "nightly 2025-01-01T02:00")
    with pytest.raises(ZeroDivisionError), run.task("train") as events:
        events.append(run.event("artifact", artifact_count=1))
        raise ZeroDivisionError
    assert not run.has_finished("train")
    for _ in range(2):
        with run.task("train") as events:
            events.append(run.event("artifact", artifact_count=1))
    assert Run(workspace, run.run_id).has_finished("train")
    actual = (
        read_run_events(workspace)
        .dropDuplicates(["event_id"])
        .select("kind", "success")
    )
    assert_same_rows(actual, [("task", False), ("artifact", None), ("task", True)])


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 0, 2]) == [
        3,
        0,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
