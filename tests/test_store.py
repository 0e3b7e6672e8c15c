"""Tests for the table store: atomic writes, partitioning, idempotent batches and the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from sensorlake.session import CHECKPOINT_DIR_KEY, get_shared_folder, make_work_path
from sensorlake.store import Batch, Store, commit
from sensorlake.store.folder import Folder
from tests.builders import sorted_values, make_reading, time


@pytest.fixture
def months(make):
    return make.readings(
        make_reading("2025-01-31 23:59:59.999999", 1),
        make_reading("2025-02-01", 2),
        make_reading("2025-03-01", 3),
    )


def files(root):
    return {
        path.name: path.stat().st_mtime_ns for path in Path(root).rglob("*.parquet")
    }


def test_missing_table_reads_as_empty(store):
    assert (
        not store.readings.exists()
        and store.readings.read().schema == store.readings.schema
    )
    assert not store.readings.read().collect()


@pytest.mark.parametrize("period", ["day", "month"])
def test_range_read_prunes_partitions_and_reopened_store_keeps_granularity(
    spark, tmp_path, months, period
):
    Store(spark, str(tmp_path), period).readings.append(months)
    february = Store(spark, str(tmp_path)).readings.read(
        time("2025-02-01"), time("2025-03-01")
    )
    assert sorted_values(february, "entry_id") == [2]
    assert [Path(path).parent.name for path in february.inputFiles()] == [
        f"created_at_{period}=2025-02-01"
    ]


def test_failed_write_leaves_table_unchanged(store, months):
    store.readings.append(months)
    failing_expr = when(col("entry_id") == 3, raise_error("made-up failure")).otherwise(
        lit("changed")
    )
    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        store.readings.update(lambda df: df.withColumn("status", failing_expr))
    assert sorted_values(store.readings.read()) == sorted_values(months)


def test_commit_interrupted_between_renames_is_completed_by_next_job(
    spark, store, months, monkeypatch
):
    store.readings.append(months)
    original_rename = Folder.rename
    completed_renames = []

    def fail_after_first_rename(folder, *names):
        if completed_renames:
            raise OSError("made-up outage")
        completed_renames.append(original_rename(folder, *names))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up outage"):
        patch.setattr(Folder, "rename", fail_after_first_rename)
        store.readings.update(lambda df: df.withColumn("status", lit("new")))
    assert (
        sorted_values(Store(spark, store.root).readings.read(), "status") == ["new"] * 3
    )


def test_upsert_rewrites_only_affected_partitions_and_deletes_no_files(
    spark, store, make, months
):
    store.readings.append(months)
    store_files_before = files(store.root)
    table_files_before = files(store.readings.path)
    store.readings.upsert(
        make.readings(make_reading("2025-02-01", None, entry_id=2)),
        ["channel_id", "entry_id"],
    )
    assert sorted_values(
        spark.read.parquet(store.readings.path), "entry_id", "field1"
    ) == [(1, 1), (2, None), (3, 3)]
    assert store_files_before.items() <= files(store.root).items()
    assert len(table_files_before.items() & files(store.readings.path).items()) == 2
    assert (
        files(store.unused_folders()[0]).keys()
        == table_files_before.keys() - files(store.readings.path).keys()
    )


def test_append_is_idempotent_for_replayed_batches(store, months):
    for batch in (
        Batch("first", 0),
        Batch("first", 0),
        Batch("second", 0),
        Batch("first", 1),
        Batch("first", 0),
    ):
        store.readings.append(months, batch)
    assert store.readings.read().count() == 9


def test_seed_rows_are_not_duplicated_and_seed_files_are_unmodified(
    spark, make, months, tmp_path
):
    export_path = tmp_path / "export"
    months.drop("poll_id").write.parquet(str(export_path))
    files_before = files(export_path)
    table = Store(
        spark,
        str(tmp_path / "store"),
        seeds={"readings": spark.read.parquet(str(export_path))},
    ).readings
    table.append(make.readings(make_reading("2025-01-05", 4, entry_id=4)))
    table.update(
        lambda df: df.filter("entry_id != 2"),
        table.partitions(time("2025-02-01"), time("2025-03-01")),
    )
    assert sorted_values(table.read(), "entry_id") == [1, 3, 4]
    assert files(export_path) == files_before


def test_stale_commit_fails_instead_of_overwriting_concurrent_update(store, months):
    store.readings.append(months)
    stale_update = store.readings.stage_update(lambda df: df)
    store.readings.update(lambda df: df.filter("entry_id > 1"))
    with pytest.raises(FileNotFoundError):
        commit(stale_update)
    assert sorted_values(store.readings.read(), "entry_id") == [2, 3]


def test_small_files_round_trip(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "new"))
    assert folder.names() == []
    folder.publish("note.txt", "温度")
    assert (folder.names(), folder.read("note.txt")) == (["note.txt"], "温度")


def test_work_paths_are_unique_and_under_configured_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_DIR_KEY) in make_work_path(spark, "trial")
    assert make_work_path(spark, "trial") != make_work_path(spark, "trial")


def test_rejects_cluster_without_shared_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(cluster_session)
