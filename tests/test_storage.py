"""Tests for shared storage, table upserts and concurrent jobs."""

import time
from pathlib import Path
from urllib.parse import urlparse

import pytest

from heatfeat.concurrency import run_with_deadline, map_concurrently
from heatfeat.operators.frames import create_local_df
from heatfeat.settings import overridden
from heatfeat.sources import storage
from heatfeat.sources.storage import SharedPath, materialize, scratch_scope, write_table
from heatfeat.sources.upserts import UpsertTable
from tests.compare import assert_same_rows


def test_write_table_does_not_overwrite_existing_table(spark, tmp_path):
    path = SharedPath(spark, tmp_path / "table")
    written_df = write_table(spark.range(3), path)
    with pytest.raises(FileExistsError):
        write_table(spark.range(9), path)
    assert written_df.count() == 3


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    failing_df = spark.range(9).selectExpr("IF(id < 8, id, raise_error('lost')) AS id")
    with pytest.raises(Exception, match="lost"):
        write_table(failing_df, SharedPath(spark, tmp_path / "table"))
    assert SharedPath(spark, tmp_path).children() == []


@pytest.mark.parametrize("can_chain", [False, True])
def test_assemble_concatenates_part_files_in_order(spark, tmp_path, can_chain):
    for name, text in {"a": "first\n", "b": "", "c": "last\n"}.items():
        (tmp_path / name).write_text(text)
    folder = SharedPath(spark, tmp_path)
    output_path = folder / "whole"
    if can_chain:
        output_path._files = output_path._files.getRawFileSystem()
    output_path.assemble(folder.children())
    assert output_path.read_text() == "first\nlast\n"


def test_scratch_tables_use_shared_storage_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.is_relative_to(urlparse(storage.shared_root(spark).qualified).path)
        assert file.exists()
    assert not file.exists()
    assert outer_df.count() == 3


def test_shared_root_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_root(spark)


def test_upsert_replaces_all_rows_for_key_across_snapshots(spark, tmp_path):
    table, expected = UpsertTable(SharedPath(spark, tmp_path), ["k"], max_parts=2), {}
    batches = [
        {1: "ab", 2: "c", None: "d"},
        {1: "e"},
        {None: "fg", 3: "h"},
        {},
        {2: "ii"},
    ]
    for version, changes in enumerate(batches):
        rows = [(key, letter) for key, letters in changes.items() for letter in letters]
        assert table.upsert(create_local_df(spark, rows, "k int, x string"), version)
        expected |= changes
        rows = [
            (key, letter) for key, letters in expected.items() for letter in letters
        ]
        assert_same_rows(table.read().collect(), rows)
    assert not table.upsert(
        create_local_df(spark, [(2, "replayed")], "k int, x string"), version
    )
    assert_same_rows(table.read().collect(), rows)


def test_overridden_settings_are_restored(spark):
    original_value = spark.conf.get("spark.sql.shuffle.partitions")
    with overridden(
        spark, {"spark.sql.shuffle.partitions": 99, "spark.heatfeat.new": 1}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "99"
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_value
    assert spark.conf.get("spark.heatfeat.new", None) is None


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [30, 2, 11]
    ) == [30, 2, 11]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])


def test_job_is_cancelled_at_deadline(spark):
    slow_df = spark.range(10**15).selectExpr("max(hash(id))")
    start_time = time.monotonic()
    assert run_with_deadline(spark, start_time + 1, slow_df.collect) is None
    assert run_with_deadline(spark, start_time + 60, spark.range(3).count) == 3
