"""Tests for storage folders, write-once batches, versioned tables and serving tables."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.builders import create_df, reading, readings
from tests.support.compare import assert_rows, rows
from tests.support.crashes import crash_after
from voltrail.schema import READING_COLUMNS
from voltrail.session import scoped_settings
from voltrail.storage import versioned
from voltrail.storage.batches import BatchFolder, DailyBatchFolder
from voltrail.storage.files import replace_parquet, write_parquet
from voltrail.storage.folders import Location, scratch_folder
from voltrail.storage.serving import CatalogServingTable, JdbcServingTable
from voltrail.storage.versioned import VersionedTable

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


def failing_rows(spark):
    return spark.range(8).select(
        F.when(F.col("id") < 7, 1).otherwise(F.raise_error("stop")).alias("id")
    )


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (Path(scratch_folder(spark, "job")) for _ in range(2))
    assert first != second
    assert first.parent == Path(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(session, "job")


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    location = Location(spark, str(tmp_path)) / "a b" / "note"
    location.create_text("é")
    with pytest.raises(FileExistsError):
        location.create_text("other")
    assert location.read_text() == "é"


def test_scoped_settings_are_restored_after_error(spark):
    original_conf = spark.conf.getAll
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sql.caseSensitive": "true"}
    with pytest.raises(KeyError), scoped_settings(spark, overrides):
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_timestamps_are_written_with_min_max_statistics(spark, tmp_path):
    write_parquet(
        readings(spark, reading(0)).select("event_time"), str(tmp_path / "out")
    )
    (file,) = (tmp_path / "out").glob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).statistics.has_min_max


def test_replace_parquet_replaces_only_on_success_and_keeps_backup(spark, tmp_path):
    path = str(tmp_path / "result")
    replace_parquet(spark.range(3), path)
    with pytest.raises(Exception, match="stop"):
        replace_parquet(failing_rows(spark), path)
    assert spark.read.parquet(path).count() == 3
    replace_parquet(spark.range(1), path)
    assert spark.read.parquet(path).count() == 1
    assert list(tmp_path.glob("_result_previous_*/*.parquet"))


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    folder = BatchFolder(spark, str(tmp_path / "out"))
    assert rows(folder.read("id bigint")) == []
    assert folder.append(spark.range(2), 0)
    assert not folder.append(spark.range(2), 0)
    with pytest.raises(Exception, match="stop"):
        folder.append(failing_rows(spark), 1)
    assert folder.append(spark.range(1), 1)
    assert rows(folder.read("id bigint, batch_id bigint")) == [(0, 0), (0, 1), (1, 0)]


def test_retry_completes_partially_published_daily_batch(spark, tmp_path):
    folder = DailyBatchFolder(spark, str(tmp_path))
    batch_df = create_df(
        spark, "id int, event_day date", [(1, MONDAY), (2, TUESDAY), (3, None)]
    )
    with crash_after(Location, "publish_as"):
        folder.append(batch_df, 0)
    source, destination = folder.waiting_files()[0]
    # Object stores move a file by copy and delete, so a crash can leave both copies behind.
    Path(destination.path).parent.mkdir()
    Path(destination.path).write_bytes(Path(source.path).read_bytes())
    folder = DailyBatchFolder(spark, str(tmp_path))
    assert rows(folder.read("id int")) == []

    assert not folder.append(batch_df, 0)
    partitions = folder.last_partitions()
    assert (
        rows(folder.read("id int"))
        == rows(folder.read("id int", partitions))
        == [(1,), (2,), (3,)]
    )
    assert rows(
        folder.read("id int", [f"event_day={TUESDAY}", "event_day=1999-01-01"])
    ) == [(2,)]
    assert spark.read.parquet(str(tmp_path)).count() == 3


@pytest.mark.parametrize("tasks", [4, 32])
def test_files_per_daily_partition_do_not_grow_with_task_count(spark, tmp_path, tasks):
    event_day = F.date_from_unix_date(F.col("id") % 9)
    df = spark.range(0, 900, 1, tasks).withColumn("event_day", event_day)
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        VersionedTable(spark, str(tmp_path / "table"), "id bigint", "event_day").append(
            df
        )
        DailyBatchFolder(spark, str(tmp_path / "batches")).append(df, 0)
    assert len(list(tmp_path.rglob("*.parquet"))) == 2 * 9


def test_failed_overwrite_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2))
    with pytest.raises(Exception, match="stop"):
        table.overwrite(failing_rows(spark))
    assert rows(VersionedTable(spark, str(tmp_path), "id bigint").read()) == [
        (0,),
        (1,),
    ]


def test_commit_on_stale_version_fails(spark, tmp_path):
    slow_writer, fast_writer = (
        VersionedTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    base_version = slow_writer.current()
    fast_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        slow_writer.commit(base_version, spark.range(5))
    assert rows(slow_writer.read()) == [(0,)]


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    def sum_by_day(existing_df, updates_df):
        return (
            existing_df.unionByName(updates_df)
            .groupBy("day")
            .agg(F.sum("n").alias("n"))
        )

    table = VersionedTable(spark, str(tmp_path), "n bigint", "day")
    table.append(
        create_df(spark, "n bigint, day date", [(1, MONDAY), (2, TUESDAY), (3, None)])
    )
    base_version = table.current()
    table.upsert(
        base_version,
        create_df(spark, "n bigint, day date", [(10, TUESDAY), (10, None)]),
        sum_by_day,
    )
    assert_rows(table.read(), [(1, MONDAY), (12, TUESDAY), (13, None)])
    assert table.current().folders_of([str(MONDAY)]) == base_version.folders_of(
        [str(MONDAY)]
    )
    assert len(table.unused_folders()) == 2


def test_writer_expires_only_folders_from_its_own_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 2)
    VersionedTable(spark, str(tmp_path), "id bigint").append(spark.range(1))
    (previous_run_dir,) = (tmp_path / "data").iterdir()
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for row_count in range(1, 5):
        table.overwrite(spark.range(row_count))
    assert previous_run_dir.exists()
    assert len(list((tmp_path / "data").iterdir())) == 3
    assert table.read().count() == 4


@pytest.fixture(params=["catalog", "jdbc"])
def serving(request, spark, tmp_path):
    if request.param == "catalog":
        return CatalogServingTable(
            spark, "serving_test", "readings", str(tmp_path / "serving")
        )
    # Use an in-memory Derby database embedded in the Spark JVM.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return JdbcServingTable(
        spark, f"jdbc:derby:memory:{tmp_path.name};create=true", "readings"
    )


def test_serving_table_append_is_idempotent_and_preserves_all_fields(spark, serving):
    edge_case = reading(
        None, device_id=None, voltage=None, status="", alerts=["é", None, "é"]
    )
    batch_df = readings(spark, reading(0.001), reading(0.001), edge_case).select(
        *READING_COLUMNS
    )
    for batch_id in (0, 0, 1):
        serving.append(batch_df, batch_id)
    assert_rows(serving.read(), rows(batch_df) * 2)


@pytest.mark.parametrize(
    ("counts", "steps"),
    [
        ([2], ["create", "SELECT"]),
        ([0, 2], ["create", "SELECT", "write", "SELECT"]),
        ([1, 2], ["create", "SELECT", "DELETE", "write", "SELECT"]),
    ],
)
def test_jdbc_append_checks_existing_row_count_before_writing(spark, counts, steps):
    table = JdbcServingTable(spark, "unused", "readings")
    calls = []
    row_counts = iter(counts)

    def fake_execute(statement):
        calls.append(statement.split()[0])
        return [next(row_counts)] if calls[-1] == "SELECT" else []

    def fake_write(batch_df):
        calls.append("create" if batch_df.isEmpty() else "write")

    with patch.multiple(table, _execute=fake_execute, _write=fake_write):
        table.append(readings(spark, reading(0), reading(1)), 0)
    assert calls == steps
