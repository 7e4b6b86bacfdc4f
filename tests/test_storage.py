import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from daybrief.storage import table as table_module
from daybrief.storage.files import Location
from daybrief.storage.scratch import durable, durable_table, get_checkpoint_dir
from daybrief.storage.table import Batch, RowCountError, Table
from tests.comparison import collect_sorted_rows
from tests.failures import stopped_before_commit

SCHEMA = "part int, key int, amount bigint"


@pytest.fixture
def rows(spark):
    def build_df(*values):
        values_sql = ", ".join(map(str, values)).replace("None", "NULL")
        return spark.sql(f"VALUES {values_sql} AS t(part, key, amount)")

    return build_df


@pytest.fixture
def table(spark, tmp_path, rows):
    amounts_table = Table(spark, str(tmp_path / "amounts"), SCHEMA, partition_by="part")
    amounts_table.append(rows((1, 1, 10), (2, 2, 20), (None, 3, 30)), Batch("loads", 0))
    return amounts_table


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    empty_df = Table(spark, str(tmp_path / "nothing"), SCHEMA).read()
    assert (empty_df.count(), empty_df.dtypes) == (
        0,
        [("part", "int"), ("key", "int"), ("amount", "bigint")],
    )


def test_append_is_idempotent_per_batch(table, rows):
    for batch in (
        Batch("loads", 0),
        Batch("loads", 1),
        Batch("loads", 1),
        Batch("fixes"),
    ):
        assert table.append(rows((1, 9, 1)), batch) == ["1"]
    assert collect_sorted_rows(table.read([1])) == [(1, 1, 10), (1, 9, 1), (1, 9, 1)]


def test_upsert_rewrites_only_affected_partitions(table, rows):
    unaffected_files = table.read([2]).inputFiles()
    table.upsert(rows((1, 1, 11), (1, 4, 40), (None, 3, 33)), ["key"])
    assert collect_sorted_rows(table.read()) == [
        (None, 3, 33),
        (1, 1, 11),
        (1, 4, 40),
        (2, 2, 20),
    ]
    assert table.read([2]).inputFiles() == unaffected_files


def test_append_missing_inserts_only_new_keys(table, rows):
    table.append_missing(rows((1, 1, 99), (None, 3, 99), (3, 5, 50)), "key")
    assert collect_sorted_rows(table.read(), "amount") == [(10,), (20,), (30,), (50,)]


def test_replace_with_empty_df_clears_partition_without_deleting_files(table, rows):
    original_df = table.read()
    table.replace(rows((1, 1, 1)).limit(0), [1])
    assert collect_sorted_rows(table.read(), "key") == [(2,), (3,)]
    assert original_df.count() == 3
    old_partition_dir, empty_write_dir = map(Path, table.unused_folders())
    assert old_partition_dir.name == "part=1"
    assert empty_write_dir.name.startswith("write=v2") and not list(
        empty_write_dir.rglob("*.parquet")
    )


def test_replace_rejects_rows_outside_target_partitions(table, rows):
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace(rows((2, 1, 1)), [1])
    assert table.read().count() == 3


def test_crash_before_commit_leaves_table_unchanged(table, rows):
    original_rows = collect_sorted_rows(table.read())
    with stopped_before_commit("amounts"):
        table.upsert(rows((1, 1, 11)), ["key"])
    assert collect_sorted_rows(table.read()) == original_rows


def test_row_count_mismatch_prevents_commit(table, rows):
    with pytest.raises(RowCountError):
        table.append(rows((1, 7, 70)), expected_rows=2)
    assert table.read().count() == 3


def test_concurrent_write_conflict_fails_later_commit_without_lost_update(table, rows):
    def merge_with_concurrent_append(_, updates_df):
        table.append(rows((1, 8, 80)))
        return updates_df

    with pytest.raises(FileExistsError):
        table.merge(rows((1, 1, 11)), merge_with_concurrent_append)
    assert collect_sorted_rows(table.read([1])) == [(1, 1, 10), (1, 8, 80)]


def test_publish_does_not_overwrite_file_created_after_existence_check(
    spark, tmp_path, monkeypatch
):
    file = Location(spark, str(tmp_path / "a folder" / "version"))
    file.publish(b"first")
    assert file.read_text() == "first"
    assert os.listdir(tmp_path / "a folder") == ["version"]
    monkeypatch.setattr(Location, "exists", lambda _: False)
    with pytest.raises(FileExistsError):
        file.publish(b"second")
    assert file.read_text() == "first"


def test_publish_works_on_filesystem_without_hard_links(spark, tmp_path, monkeypatch):
    def raise_permission_error(*_):
        raise PermissionError

    monkeypatch.setattr(os, "link", raise_permission_error)
    file = Location(spark, str(tmp_path / "version"))
    file.publish(b"first")
    with pytest.raises(FileExistsError):
        file.publish(b"second")
    assert file.read_text() == "first"


def test_appends_beyond_write_limit_trigger_compaction(
    spark, tmp_path, rows, monkeypatch
):
    def sum_amounts(df):
        return df.groupBy("part", "key").agg(F.sum("amount").alias("amount"))

    monkeypatch.setattr(table_module, "MAX_WRITES_PER_PARTITION", 2)
    table = Table(spark, str(tmp_path / "sums"), SCHEMA, fold=sum_amounts)
    for batch_id in (0, 1, 2, 2):
        table.append(rows((1, 1, 5)), Batch("loads", batch_id))
    assert collect_sorted_rows(table.read()) == [(1, 1, 15)]


def test_intermediate_results_are_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    for materialize in (durable, durable_table):
        existing_files = set(checkpoint_dir.rglob("part-*"))
        materialized_df = materialize(spark.range(5))
        assert set(checkpoint_dir.rglob("part-*")) - existing_files
        assert materialized_df.count() == 5


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
