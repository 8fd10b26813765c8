"""Tests that rows are written to daily partitions without being buffered in task memory."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support.builders import at, messages, payload, reading, readings
from tests.support.compare import physical_plan
from tests.support.tasks import Task, recorded_tasks
from voltrail.jobs import tiering
from voltrail.plans.ingest import queries as ingest
from voltrail.plans.lake import queries as lake
from voltrail.session import SPLIT_BYTES
from voltrail.sources.topics import FolderTopic
from voltrail.storage.batches import BatchFolder, DailyBatchFolder
from voltrail.streaming.history import land_history
from voltrail.streaming.replay import run_available_now


def assert_no_buffering(tasks: list[Task], min_shuffled_rows: int) -> None:
    assert sum(task.shuffled_rows for task in tasks) >= min_shuffled_rows > 0
    assert max(task.peak_bytes for task in tasks) == 0


def test_readings_are_stored_and_archived_without_buffering(spark, tmp_path):
    recent, archive = (
        tiering.tier_table(spark, str(tmp_path / name)) for name in ("new", "old")
    )
    history_df = readings(spark, *(reading(60 * hour) for hour in range(72)))
    with recorded_tasks(spark, tmp_path / "log") as tasks:
        tiering.store_readings(history_df, recent)
        tiering.archive_before(at(60 * 30), recent, archive)
    assert (archive.read().count(), recent.read().count()) == (30, 42)
    assert_no_buffering(tasks, 72 + 30)


def test_writes_one_file_per_day_when_days_share_shuffle_partition(spark, tmp_path):
    tier = tiering.tier_table(spark, str(tmp_path))
    daily_readings = [reading(24 * 60 * day) for day in range(60)]
    tiering.store_readings(
        readings(spark, *daily_readings, *daily_readings).repartition(4), tier
    )
    stored_df = tier.read()
    assert (len(stored_df.inputFiles()), stored_df.count()) == (60, 120)


def test_skewed_batch_does_not_sort_largest_partition_in_one_task(spark, tmp_path):
    # Synthetic skew: 200 MB of random data on one day and a few null-status rows on 60 others.
    is_sparse_day = F.col("id") % 100 == 0
    epoch_day = F.when(is_sparse_day, F.col("id") / 100 % 60).otherwise(100).cast("int")
    batch_df = spark.range(200_000, numPartitions=20).select(
        "id",
        F.date_from_unix_date(epoch_day).alias("event_day"),
        F.when(~is_sparse_day, F.randstr(1000, 1)).alias("status"),
    )
    folder = DailyBatchFolder(spark, str(tmp_path / "archive"))
    with recorded_tasks(spark, tmp_path / "log") as tasks:
        folder.append(batch_df, 0)
    stored_df = folder.read("id bigint, event_day date")
    counts_df = stored_df.agg(
        F.count("*"), F.count_distinct("id"), F.count_distinct("event_day")
    )
    assert tuple(counts_df.first()) == (200_000, 200_000, 61)
    assert max(task.heap_bytes for task in tasks) < 150 * 2**20


@pytest.fixture
def backlog_dir(spark, tmp_path) -> str:
    """Write 50 valid messages and an invalid one, in enough files to stream without repartitioning."""
    backlog_df = messages(spark, *map(payload, range(50)), None)
    repartitioned_df = backlog_df.repartition(spark.sparkContext.defaultParallelism)
    repartitioned_df.write.parquet(str(tmp_path / "telemetry_messages.parquet"))
    return str(tmp_path)


def test_validated_readings_are_stored_without_buffering(spark, backlog_dir, tmp_path):
    with recorded_tasks(spark, tmp_path / "log") as tasks:
        result_df = ingest.validated_stream_ingest(spark, backlog_dir)
    assert dict(result_df.groupBy("verdict").count().collect()) == {
        "accepted": 50,
        "undecodable": 1,
    }
    assert_no_buffering(tasks, 50)


def test_archive_and_serving_table_are_written_without_buffering(
    spark, backlog_dir, tmp_path
):
    with recorded_tasks(spark, tmp_path / "log") as tasks:
        result_df = ingest.serving_and_archive_stream(spark, backlog_dir)
    assert dict(result_df["store", "reading_count"].collect()) == {
        "serving": 50,
        "archive": 50,
    }
    assert_no_buffering(tasks, 2 * 50)


def test_land_history_buffers_rows_only_for_id_assignment(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    landing_path = str(tmp_path / "landed")
    topic.publish(messages(spark, *map(payload, range(50))))
    with recorded_tasks(spark, tmp_path / "log") as tasks:
        run_available_now(
            land_history, topic, landing_path, checkpoint=str(tmp_path / "checkpoint")
        )
    assert (
        spark.read.parquet(landing_path).select("reading_id").distinct().count() == 50
    )
    (id_task,) = (task for task in tasks if task.peak_bytes)
    assert (id_task.shuffled_rows, id_task.peak_bytes) == (50, id_task.operator_bytes)


@pytest.fixture
def cache_sizes(spark, monkeypatch) -> list[tuple[int, int]]:
    """Record the (memory, disk) bytes of newly cached RDDs after each batch append."""
    get_storage_info = spark.sparkContext._jsc.sc().getRDDStorageInfo
    existing_ids = {rdd.id() for rdd in get_storage_info()}
    sizes = []
    original_append = BatchFolder.append

    def spy_append(folder, df, batch_id):
        is_new = original_append(folder, df, batch_id)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        new_rdds = (rdd for rdd in get_storage_info() if rdd.id() not in existing_ids)
        sizes.extend((rdd.memSize(), rdd.diskSize()) for rdd in new_rdds)
        return is_new

    monkeypatch.setattr(BatchFolder, "append", spy_append)
    return sizes


def test_validated_batch_is_persisted_to_disk_for_both_writes(
    spark, backlog_dir, cache_sizes
):
    assert ingest.validated_stream_ingest(spark, backlog_dir).count() == 51
    assert [(mem_bytes, disk_bytes > 0) for mem_bytes, disk_bytes in cache_sizes] == [
        (0, True)
    ] * 2


def test_decoded_backlog_is_persisted_to_disk_for_id_assignment(
    spark, tmp_path, cache_sizes
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    landing_path = str(tmp_path / "landed")
    topic.publish(messages(spark, *map(payload, range(50))))
    run_available_now(
        land_history, topic, landing_path, checkpoint=str(tmp_path / "checkpoint")
    )
    assert (
        spark.read.parquet(landing_path).select("reading_id").distinct().count() == 50
    )
    assert [(mem_bytes, disk_bytes > 0) for mem_bytes, disk_bytes in cache_sizes] == [
        (0, True)
    ]


def test_daily_report_reads_history_in_small_splits(spark, awkward_dir, monkeypatch):
    split_sizes = []
    original_materialize = lake.materialize

    def spy_materialize(df, purpose):
        split_sizes.append(spark.conf.get("spark.sql.files.maxPartitionBytes"))
        return original_materialize(df, purpose)

    monkeypatch.setattr(lake, "materialize", spy_materialize)
    report_df = lake.topic_to_history_report(spark, awkward_dir)
    assert split_sizes == [str(SPLIT_BYTES)]
    assert "Aggregate" not in physical_plan(report_df) and report_df.count() > 0
