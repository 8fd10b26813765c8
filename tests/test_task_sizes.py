"""Tests that per-task memory does not grow with the size of a table or its daily partitions."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.support.builders import at, payload, reading, readings, table
from tests.support.compare import assert_rows, physical_plan, rows
from voltrail.analytics.audits import audit_resends
from voltrail.jobs import backfill, compaction
from voltrail.plans.registry import all_queries
from voltrail.session import scoped_settings, small_split_settings
from voltrail.storage import files, merging

MEGABYTE = 2**20


@dataclass(frozen=True)
class PartitionedWrite:
    """A captured partitioned write and the Spark settings it ran with."""

    level: str
    plan: str
    open_files: int
    split_bytes: int
    partition_bytes: int

    @property
    def sorts(self) -> bool:
        """Whether write tasks sort, either in the plan or because concurrent writers are off."""
        return not self.open_files or "Sort " in self.plan.partition("Exchange")[0]

    @property
    def shuffles(self) -> int:
        """The number of shuffles, excluding those in the plan of a cached input."""
        return self.plan.partition("InMemoryRelation")[0].count("- Exchange")


@pytest.fixture
def writes(monkeypatch) -> list[PartitionedWrite]:
    captured = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **options):
        if partition_cols := options.get("partitionBy"):
            conf = writer._spark._jsparkSession.sessionState().conf()
            advisory_size = writer._spark.conf.get(
                "spark.sql.adaptive.advisoryPartitionSizeInBytes"
            )
            parse_bytes = (
                writer._spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes
            )
            sizes = conf.filesMaxPartitionBytes(), parse_bytes(advisory_size)
            plan = physical_plan(writer._df)
            captured.append(
                PartitionedWrite(
                    partition_cols[0],
                    plan,
                    conf.maxConcurrentOutputFileWriters(),
                    *sizes,
                )
            )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return captured


def get_file_row_counts(folder) -> list[int]:
    return [pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet")]


def test_compaction_splits_large_partition_in_one_shuffle(
    spark, tmp_path, monkeypatch, writes
):
    monkeypatch.setattr(merging, "FILE_ROWS", 200)
    records = [
        reading(minute, temperature=value) for value in (1, 2) for minute in range(400)
    ]
    compacted = compaction.compacted_table(spark, str(tmp_path))
    compaction.compact_history(readings(spark, *records), compacted)
    assert (
        rows(compacted.read().select("temperature", "source_rows")) == [(2.0, 2)] * 400
    )
    assert (
        len(get_file_row_counts(tmp_path)) == 4
        and max(get_file_row_counts(tmp_path)) < 150
    )
    assert [write.shuffles for write in writes] == [1]


def test_compaction_preaggregates_skewed_duplicates(
    spark, tmp_path, monkeypatch, writes
):
    monkeypatch.setattr(merging, "FILE_ROWS", 200)
    compacted = compaction.compacted_table(spark, str(tmp_path))
    compaction.compact_history(
        readings(spark, *[reading(0)] * 900, reading(1)), compacted
    )
    assert rows(compacted.read().select("reading_id", "source_rows")) == [
        (900, 900),
        (901, 1),
    ]
    assert get_file_row_counts(tmp_path) == [2]
    assert "partial_max" in writes[0].plan.rpartition("- Exchange")[2]


def test_resend_audit_aggregates_measures_only_for_duplicate_keys(spark):
    revisions = [reading(0, temperature=value) for value in (30.0, 99.0, 32.0)]
    duplicates = [reading(1, reading_id=9)] * 2
    audit_df = audit_resends(readings(spark, *revisions, *duplicates, reading(2)))
    after_join, join, before_join = physical_plan(audit_df).partition("LeftSemi")
    assert join and "min_by" in after_join and "min_by" not in before_join
    temperature_df = audit_df.filter("measure_name = 'temperature'").drop("event_day")
    assert_rows(temperature_df, [("temperature", 1, 1, 2.0)])


def assert_daily_writes_without_sort(
    writes: list[PartitionedWrite], count: int
) -> None:
    daily_writes = [write for write in writes if write.level.endswith("_day")]
    assert [(write.sorts, write.split_bytes) for write in daily_writes] == [
        (False, 16 * MEGABYTE)
    ] * count


def test_accepted_and_released_readings_are_stored_without_sort(
    spark, awkward_dir, writes
):
    all_queries()["quarantine_replay"](spark, awkward_dir)
    assert_daily_writes_without_sort(writes, 3)


def test_small_split_settings_preserves_smaller_session_value(spark):
    with scoped_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "1m"}
    ), small_split_settings(spark):
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(MEGABYTE)


def test_retention_tiering_uses_small_splits(spark, awkward_dir, writes):
    all_queries()["history_retention_tiering"](spark, awkward_dir)
    assert_daily_writes_without_sort(writes, 3)


def test_large_file_is_split_into_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "SPLIT_BYTES", 2**16)
    df = spark.range(50_000).selectExpr("xxhash64(id) AS value", "1 AS day")
    files.write_clustered(df, str(tmp_path / "days"), "day")
    (file,) = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(file).num_row_groups > 3


def test_interrupted_archival_and_later_load_use_small_splits(
    spark, awkward_dir, writes
):
    all_queries()["tiered_history_sql"](spark, awkward_dir)
    assert_daily_writes_without_sort(writes, 4)


def test_validated_readings_are_stored_without_sort(spark, awkward_dir, writes):
    all_queries()["validated_stream_ingest"](spark, awkward_dir)
    assert_daily_writes_without_sort(writes, 1)


def test_history_is_landed_unsorted_and_compacted_in_one_shuffle(
    spark, awkward_dir, writes
):
    all_queries()["topic_to_history_report"](spark, awkward_dir)
    assert_daily_writes_without_sort(writes[1::2], 2)
    assert [write.shuffles for write in writes[2::2]] == [1, 1]


def create_dumps_df(spark, *payloads: str):
    dump = {"dump_id": 1, "exported_at": at(9), "dump_text": f"[{', '.join(payloads)}]"}
    return table(spark, "history_dumps", [dump])


def test_backfill_shuffles_compacted_history_once(spark, tmp_path, writes):
    compacted = compaction.compacted_table(spark, str(tmp_path))
    null_key_readings = [reading(0, device_id=None)] * 2
    compaction.compact_history(
        readings(spark, reading(0), *null_key_readings), compacted
    )
    dumps_df = create_dumps_df(spark, payload(0, temperature=None), payload(1))
    backfill.backfill_compacted(dumps_df, compacted)
    assert_rows(
        compacted.read().select(
            "device_id", "temperature", "received_at", "source_rows"
        ),
        [("a", None, at(0), 1), ("a", 30.0, at(9), 0), *[(None, 30.0, at(0), 1)] * 2],
    )
    assert [write.shuffles for write in writes] == [1, 1]


def test_deliveries_and_landed_batches_are_written_without_sort(
    spark, awkward_dir, writes
):
    all_queries()["object_store_landing"](spark, awkward_dir)
    sort_flags = {(write.level, write.sorts) for write in writes}
    assert sort_flags == {("delivery", False), ("event_day", False)}


def test_archive_and_serving_table_are_written_without_sort(spark, awkward_dir, writes):
    all_queries()["serving_and_archive_stream"](spark, awkward_dir)
    assert_daily_writes_without_sort(writes, 2)


def test_deduplicated_readings_are_sorted_in_small_partitions(
    spark, awkward_dir, writes
):
    all_queries()["stream_deduplicate"](spark, awkward_dir)
    sizes = [
        (write.split_bytes, write.partition_bytes) for write in writes if write.sorts
    ]
    assert sizes == [(16 * MEGABYTE, 32 * MEGABYTE)] * 2


def test_merge_splits_large_partition_in_one_shuffle(
    spark, tmp_path, monkeypatch, writes
):
    monkeypatch.setattr(merging, "FILE_ROWS", 200)
    merged = backfill.merged_table(spark, str(tmp_path))
    backfill.initialize_from_history(readings(spark, *map(reading, range(500))), merged)
    backfill.merge_dumps(create_dumps_df(spark, payload(0), payload(500)), merged)
    action_counts_df = merged.read().groupBy("merge_action").count()
    assert rows(action_counts_df) == [("inserted", 1), ("kept", 499), ("replaced", 1)]
    assert len(merged.read().inputFiles()) == 3
    assert [write.shuffles for write in writes] == [1, 1]
