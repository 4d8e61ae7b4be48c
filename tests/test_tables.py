"""Tests for result tables and staging folders."""

from itertools import count
from types import SimpleNamespace

import pytest

from policyloom.sources import tables
from policyloom.sources.folders import Folder
from policyloom.sources.scratch import Workspace, materialise, shared_folder
from policyloom.sources.tables import KeyedTable, Table, TableExists
from tests.support import to_multiset, expect_job_failure


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(
        f"SELECT string(key), value FROM VALUES {values} AS t(key, value)"
    )


def read_as_plain_parquet(table, *columns):
    return to_multiset(table.spark.read.parquet(table.path), *columns)


def test_overwrite_requires_replace_flag_and_retains_old_files(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path))
    table.publish(rows("('a', 1)"))
    with pytest.raises(TableExists):
        table.publish(rows("('b', 2)"))
    assert (
        to_multiset(table.publish(rows("('c', 3)"), replace=True))
        == read_as_plain_parquet(table)
        == to_multiset([("c", 3)])
    )
    superseded_df = spark.read.parquet(
        *table.unused_folders(), recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    assert superseded_df.collect() == [("a", 1)]


def test_publish_does_not_overwrite_non_table_folder(spark, tmp_path, rows):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError, match="not a published table"):
        Table(spark, str(tmp_path)).publish(rows("('a', 1)"), replace=True)


def test_failed_or_rejected_write_is_not_visible_to_readers(spark, tmp_path, rows):
    def reject_write(staged_df):
        raise ValueError(f"{staged_df.count()} row is not enough")

    table = Table(spark, str(tmp_path))
    with pytest.raises(ValueError, match="1 row"):
        table.publish(rows("('a', 1)"), check=reject_write)
    with pytest.raises(FileNotFoundError):
        table.read()
    assert list(tmp_path.iterdir()) == []
    table.publish(rows("('b', 2)"))
    with expect_job_failure("lost"):
        table.publish(
            spark.range(8).selectExpr("if(id = 7, raise_error('lost'), id) AS id"),
            replace=True,
        )
    assert read_as_plain_parquet(table) == to_multiset([("b", 2)])


def test_replace_partition_overwrites_or_clears_only_target_partition(
    spark, tmp_path, rows
):
    table = Table(spark, str(tmp_path), partition_by="key")
    table.publish(rows("('01', 1), ('02', 2), ('a b:c', 3)"))
    table.replace_partition("01", rows("('01', 7), ('02', 8)"))
    table.replace_partition("a b:c", rows("('02', 9)"))
    assert to_multiset(table.read()) == to_multiset([("01", 7), ("02", 2)])
    assert read_as_plain_parquet(table, "value") == to_multiset([(7,), (2,)])


@pytest.mark.parametrize("partition_by", [None, "key"])
def test_empty_table_preserves_schema(spark, tmp_path, rows, partition_by):
    stored_df = Table(spark, str(tmp_path), partition_by).publish(
        rows("('a', 1)").limit(0)
    )
    assert (stored_df.dtypes, stored_df.count()) == (
        [("key", "string"), ("value", "int")],
        0,
    )


@pytest.mark.parametrize("small_file_bytes", [0, tables.SMALL_FILE_BYTES])
def test_upsert_replaces_or_deletes_all_rows_for_given_keys(
    spark, tmp_path, rows, monkeypatch, small_file_bytes
):
    monkeypatch.setattr(tables, "SMALL_FILE_BYTES", small_file_bytes)
    table = Table(spark, str(tmp_path))
    table.append(rows("('a', 1), ('a', 2), ('b', 3), (NULL, 5)"))
    initial_files = set(tmp_path.glob("*.parquet"))
    table.append(rows("('c', 4)"))
    unaffected_files = set(tmp_path.glob("*.parquet")) - initial_files
    keys_df = rows("('a', 0), ('b', 0), (NULL, 0)").select("key")
    table.upsert(rows("('a', 6), (NULL, 7), (NULL, 8)"), keys_df, label="last")
    assert read_as_plain_parquet(table) == to_multiset(
        [("a", 6), ("c", 4), (None, 7), (None, 8)]
    )
    assert table.last_label() == "last"
    assert all(file.exists() for file in unaffected_files) == (small_file_bytes == 0)


def test_commit_interrupted_at_any_rename_is_atomic_for_next_writer(
    spark, tmp_path, rows, monkeypatch
):
    original_move_to = Folder.move_to
    before_df = rows("('a', 1), ('b', 2)")
    after_df = rows("('a', 3), ('b', 4)")
    for max_renames in count():
        table, renames = KeyedTable(
            spark, f"{tmp_path}/{max_renames}", ["key"], 2
        ), iter(range(max_renames))
        table.publish(before_df, label="before")
        with monkeypatch.context() as patch:
            patch.setattr(
                Folder,
                "move_to",
                lambda *folders, remaining=renames: (
                    next(remaining),
                    original_move_to(*folders),
                ),
            )
            try:
                table.upsert(after_df, after_df.select("key"), label="after")
                break
            except StopIteration:
                pass
        assert table.last_label() == ("after" if max_renames else "before")
        assert read_as_plain_parquet(table, "key", "value") == to_multiset(
            after_df if max_renames else before_df
        )
    assert max_renames >= 6
    with pytest.raises(ValueError, match="3 buckets"):
        KeyedTable(spark, table.path, ["key"], 3)


def test_workspace_stages_in_shared_folder_and_cleans_up_on_exit(spark):
    materialised_df = materialise(spark.range(3))
    with Workspace(spark) as workspace:
        assert workspace.path.startswith(shared_folder(spark))
        assert workspace.stage(spark.range(2)).count() == 2
        assert workspace.names()
    assert workspace.names() == []
    assert materialised_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    assert (
        shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
