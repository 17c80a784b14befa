"""Test stored tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from listening_enrich.sources import stored_table
from listening_enrich.sources.stored_table import StoredTable
from listening_enrich.storage import scratch
from tests.helpers import make_df, collect_sorted_rows

SCHEMA = "name string, n int"


def open_table(spark, folder):
    return StoredTable(spark, str(folder), SCHEMA, keys=["name"])


def test_merge_upserts_and_deletes_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MERGES_PER_REWRITE", 3)
    reader = open_table(spark, tmp_path)
    assert collect_sorted_rows(reader.read()) == []
    expected = {}
    changes = [
        {"a": 1, None: 1, "z": 0},
        {None: 2, "b": 1},
        {"a": 0, "b": 2},
        {"a": 3},
        {"b": 0},
    ]
    for change in changes:
        open_table(spark, tmp_path).merge(
            make_df(spark, SCHEMA, change.items()), delete_if="n = 0"
        )
        expected = {name: n for name, n in {**expected, **change}.items() if n}
        rows = collect_sorted_rows(reader.read())
        assert (dict(rows), len(rows)) == (expected, len(expected))


def test_labelled_writes_are_idempotent_and_atomic(spark, tmp_path):
    df = make_df(spark, SCHEMA, [("a", 1)])
    failing_df = spark.range(9).selectExpr(
        "'b' AS name", "IF(id = 8, raise_error('stop'), 1) AS n"
    )
    open_table(spark, tmp_path).append(df, "week 1/2.a")
    open_table(spark, tmp_path).append(df, "week 1/2.a")
    with pytest.raises(Exception, match="stop"):
        open_table(spark, tmp_path).replace(failing_df, "week 3")
    assert collect_sorted_rows(StoredTable(spark, str(tmp_path)).read()) == [("a", 1)]
    assert open_table(spark, tmp_path).labels() == ["week 1/2.a"]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.exists() and scoped_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3


def test_drop_materialized_deletes_only_scratch_tables(spark, tmp_path):
    scratch_df = scratch.materialize(spark.range(3))
    scratch_file = Path(scratch_df.inputFiles()[0].removeprefix("file://"))
    scratch_df.write.parquet(str(tmp_path / "own"))
    scratch.drop_materialized(scratch_df)
    with pytest.raises(KeyError):
        scratch.drop_materialized(spark.read.parquet(str(tmp_path / "own")))
    assert not scratch_file.exists() and (tmp_path / "own").exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="other", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_folder(
            SimpleNamespace(sparkContext=context, conf={}), "table"
        )
