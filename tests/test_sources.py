"""Tests for topic, file, history and catalog sources."""

from __future__ import annotations

from datetime import timedelta, timezone
from functools import partial
from unittest.mock import MagicMock, patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support.builders import at, create_df, messages, reading, readings
from tests.support.compare import assert_rows, physical_plan, rows
from voltrail.operators.decode import encode_messages
from voltrail.schema import HISTORY_COLUMNS, MESSAGE_ID_COLUMNS
from voltrail.sources import files
from voltrail.sources.catalog import refresh_table, register_table
from voltrail.sources.history import DAY_PARTITION_TYPES, append_history, scan_history
from voltrail.sources.tables import repartition_if_needed
from voltrail.sources.topics import FolderTopic, KafkaTopic, StoredTopic

DAY_MINUTES = 24 * 60


def test_kafka_client_options_are_passed_through_with_their_prefix(spark):
    options = {"security.protocol": "SSL", "kafka.retries": "5"}
    topic = KafkaTopic(spark, "one:9092,two:9092", "telemetry", options, 64, 1000)
    connection_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.security.protocol": "SSL",
        "kafka.retries": "5",
    }
    assert topic.writer_options() == connection_options | {"topic": "telemetry"}
    assert topic.reader_options("latest") == connection_options | {
        "subscribe": "telemetry",
        "startingOffsets": "latest",
        "minPartitions": "64",
        "maxRecordsPerPartition": "250000",
        "maxOffsetsPerTrigger": "1000",
    }
    with pytest.raises(ValueError, match="start"):
        topic.reader_options("newest")


def test_kafka_records_are_mapped_to_message_schema(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    session = MagicMock()
    reader = session.readStream.format.return_value.options.return_value
    reader.load.return_value = create_df(spark, schema, [(None, b"{}", 0, 0, at(0))])
    topic = KafkaTopic(session, "one:9092", "telemetry", {"security.protocol": "SSL"})
    messages_df = topic.subscribe("earliest", "unused")
    options = session.readStream.format.return_value.options
    options.assert_called_once_with(**topic.reader_options("earliest"))
    session.readStream.format.assert_called_once_with("kafka")
    assert messages_df.schema == messages(spark, "{}").schema
    assert rows(messages_df) == rows(messages(spark, "{}"))


def test_kafka_publish_writes_binary_records_with_null_keys(spark):
    encoded_df = encode_messages(readings(spark, reading(0)))
    patch_writer = partial(patch.object, DataFrameWriter, autospec=True)
    with (
        patch_writer("save") as save,
        patch_writer("format", side_effect=DataFrameWriter.format) as file_format,
        patch_writer("options", side_effect=DataFrameWriter.options) as options,
    ):
        KafkaTopic(spark, "one:9092", "telemetry").publish(encoded_df)
    assert file_format.call_args.args[1:] == ("kafka",)
    assert options.call_args.kwargs == {
        "kafka.bootstrap.servers": "one:9092",
        "topic": "telemetry",
    }
    (writer,) = save.call_args.args
    assert writer._df.dtypes == [("key", "binary"), ("value", "binary")]
    assert rows(writer._df) == rows(encoded_df)


def test_published_messages_have_unique_ids(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for _ in range(2):
        topic.publish(messages(spark, *"abcdefghij"))
    assert topic.read().select(*MESSAGE_ID_COLUMNS).distinct().count() == 20


def test_stored_topic_rejects_latest_starting_offset(spark, tmp_path):
    with pytest.raises(ValueError, match="earliest"):
        StoredTopic(spark, str(tmp_path)).subscribe("latest", "unused")


def test_repartitions_only_inputs_with_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" not in physical_plan(
        repartition_if_needed(spark.range(0, 100, 1, cores))
    )
    assert (
        "Exchange" in physical_plan(repartition_if_needed(spark.range(0, 100, 1, 1)))
    ) == (cores > 2)


@pytest.mark.parametrize("layout", [None, ["Name", "Kind of visit"]])
def test_csv_fields_are_untrimmed_strings_and_empty_fields_are_null(
    spark, tmp_path, layout
):
    (tmp_path / "a.csv").write_text(
        'Name,Kind of visit\n"a, ""b""",1\n\n c ,y\n,z\nd\n'
    )
    visits_df = files.read_csv(spark, str(tmp_path), layout)
    assert visits_df.columns == ["Name", "Kind of visit"]
    assert_rows(visits_df, [('a, "b"', "1"), (" c ", "y"), (None, "z"), ("d", None)])


def test_extra_csv_fields_do_not_fail_job_or_drop_rows(spark, tmp_path):
    extra_fields = "," * 200_000
    lines = [
        f'"a,""b",RED{extra_fields}',
        f'"{extra_fields}",RED',
        f'"open{extra_fields}',
        "Name,Kind",
    ]
    (tmp_path / "a.csv").write_text("\r\n".join(["Name,Kind", *lines]))
    actual_rows = rows(files.read_csv(spark, str(tmp_path)))
    assert len(actual_rows) == 4
    assert {('a,"b', "RED"), (extra_fields, "RED"), ("Name", "Kind")} < set(actual_rows)


def test_read_json_supports_json_lines_and_multiline_arrays(spark, tmp_path):
    (tmp_path / "lines.json").write_text('{"a": 1}\n{"a": 2, "b": 3}\n')
    (tmp_path / "array.json").write_text('[\n {"a": 1},\n {"a": 2}\n]')
    for name, multiline in (("lines.json", False), ("array.json", True)):
        actual_df = files.read_json(spark, str(tmp_path / name), "a int", multiline)
        assert rows(actual_df) == [(1,), (2,)]


def test_range_scan_prunes_partitions_and_uses_half_open_intervals(spark, tmp_path):
    minutes = [-DAY_MINUTES - 1, -1, 0, 1, DAY_MINUTES - 1, DAY_MINUTES, None]
    append_history(readings(spark, *map(reading, minutes)), str(tmp_path))
    # Corrupt the out-of-range partitions so the scan fails if it reads any of them.
    for day in ("day=30", "day=02", "day=__HIVE_DEFAULT_PARTITION__"):
        (file,) = tmp_path.glob(f"*/*/{day}/*.parquet")
        file.write_bytes(b"not parquet")

    def scan_ids(start, end):
        return [row[0] for row in rows(scan_history(spark, str(tmp_path), start, end))]

    end_utc_plus_14 = at(DAY_MINUTES).astimezone(timezone(timedelta(hours=14)))
    assert scan_ids(at(-1), at(1)) == [2, 3]
    assert scan_ids(at(1), end_utc_plus_14) == [4, 5]
    assert scan_ids(at(-1).replace(tzinfo=None), end_utc_plus_14) == [2, 3, 4, 5]
    assert scan_ids(at(1), at(1)) == []


def test_refresh_table_discovers_new_files_and_partitions(spark, tmp_path):
    path = str(tmp_path / "it's here")
    append_history(readings(spark, reading(0)), path)
    for _ in range(2):
        table_name = register_table(spark, "sources_test", "history", path)
    assert spark.table(table_name).columns == [*HISTORY_COLUMNS, *DAY_PARTITION_TYPES]
    assert rows(spark.table(table_name).groupBy("day").count()) == [("01", 1)]

    append_history(
        readings(spark, reading(1), reading(DAY_MINUTES), reading(None)), path
    )
    for _ in range(2):
        refresh_table(spark, table_name)
    assert_rows(
        spark.table(table_name).groupBy("day").count(),
        [("01", 2), ("02", 1), (None, 1)],
    )
    assert spark.table(table_name).filter(F.isnull("day")).count() == 1


def test_register_table_does_not_replace_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("default.owner")
    with pytest.raises(ValueError, match="not an external table"):
        register_table(spark, "default", "owner", str(tmp_path), schema="id bigint")
    assert spark.table("default.owner").count() == 3
