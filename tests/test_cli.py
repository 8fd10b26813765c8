"""Tests for the CLI, using local files and a directory-backed topic."""

from __future__ import annotations

import shlex
from datetime import timedelta

import pytest

from tests.support.builders import at, payload, reading, readings, table
from tests.support.compare import rows
from voltrail.cli import build_parser, main
from voltrail.jobs import backfill, compaction, rollup, tiering
from voltrail.storage.files import write_parquet
from voltrail.streaming.current_state import read_device_states

STREAM_ARGS = "--topic @/topic --output @/out --checkpoint @/checkpoint"


@pytest.fixture
def run(spark, tmp_path):
    """Write three ordered readings and return a CLI runner that expands @ to ``tmp_path``."""
    history = readings(
        spark, reading(0), reading(1, temperature=36.0), reading(2, voltage=1.0)
    )
    write_parquet(history.coalesce(1), str(tmp_path / "readings"))
    return lambda command: main(shlex.split(command.replace("@", str(tmp_path))), spark)


@pytest.fixture
def output_size(spark, tmp_path):
    return lambda: spark.read.parquet(str(tmp_path / "out")).count()


def test_options_use_job_defaults():
    def parse_command(command):
        return build_parser().parse_args(f"{command} {STREAM_ARGS}".split())

    assert (parse_command("land-raw").start, parse_command("land-raw").interval) == (
        "latest",
        "10 seconds",
    )
    assert parse_command("land-backlog").interval == "1 minute"
    assert parse_command("watch-temperature --above 40").above == 40.0
    assert parse_command("window-metrics --width 90").width == timedelta(seconds=90)


@pytest.mark.parametrize(
    ("command", "expected_rows"),
    [
        ("land-raw --start earliest", 3),
        ("ingest-validated --quarantine @/quarantine", 2),
        ("raise-alerts --rules @/rules", 1),
        ("log-messages", 3),
        ("overheat-transitions --max-clock-lead 60", 2),
    ],
)
def test_streaming_commands_process_published_readings(
    spark, run, output_size, tmp_path, command, expected_rows
):
    rule = {
        "rule_id": 1,
        "measure_name": "voltage",
        "direction": "below",
        "threshold": 365.0,
    }
    write_parquet(table(spark, "alert_rules", [rule]), str(tmp_path / "rules"))
    assert run("publish --readings @/readings --topic @/topic") == 0
    assert run(f"{command} {STREAM_ARGS} --interval available-now") == 0
    assert output_size() == expected_rows


def test_import_raw_decodes_landed_messages(spark, run, tmp_path):
    run("publish --readings @/readings --topic @/topic")
    run(f"land-raw {STREAM_ARGS} --start earliest --interval available-now")
    run("import-raw --source @/out --output @/typed")
    decoded_df = spark.read.parquet(str(tmp_path / "typed"))
    assert rows(decoded_df.select("event_time", "outcome")) == [
        (at(n), "accepted") for n in range(3)
    ]


def test_sql_query_is_optional_and_failure_sets_exit_code(run, capsys):
    assert run("sql --readings @/readings --output @/preview") == 0
    assert "3 rows" in capsys.readouterr().out
    assert (
        run("sql 'SELECT nothing FROM readings' --readings @/readings --output @/out")
        == 1
    )
    assert "nothing" in capsys.readouterr().err


def test_lists_and_runs_registered_query(run, output_size, sample_dir, capsys):
    run("list")
    assert "device_metrics" in capsys.readouterr().out
    run(f"query device_metrics --data-dir {sample_dir} --output @/out")
    assert output_size() > 0


def test_appends_and_scans_history(run, output_size):
    run("append-history --readings @/readings --table @/history")
    run(
        f"scan --history @/history --start 2025-01-01 --end {at(2).isoformat()} --output @/out"
    )
    assert output_size() == 2


@pytest.mark.parametrize(
    ("command", "content"),
    [
        ("import-dumps", f"[\n{payload()},\n{payload(1)}\n]"),
        ("import-lines", f"{payload()}\n\n{payload(1)}\n"),
        ("red-violations", "Name,Violation Type\na,RED\nb,RED\n"),
    ],
    ids=["dumps", "lines", "csv"],
)
def test_files_are_imported(run, output_size, tmp_path, command, content):
    (tmp_path / "file").write_text(content)
    run(f"{command} --source @/file --output @/out")
    assert output_size() == 2


def test_maintenance_commands_write_expected_tables(spark, run, tmp_path):
    (tmp_path / "dump").write_text(f"[{payload(9)}]")
    run("compact --readings @/readings --table @/compacted")
    run("rollup --readings @/readings --table @/rollup --delivery 1")
    run("backfill --readings @/readings --table @/merged --dumps @/dump")
    run(
        "tier --readings @/readings --table @/recent --archive @/old --before 2025-01-01T00:02"
    )
    run("seed-states --readings @/readings --table @/states")
    tables = [
        compaction.compacted_table(spark, f"{tmp_path}/compacted"),
        rollup.rollup_table(spark, f"{tmp_path}/rollup"),
        backfill.merged_table(spark, f"{tmp_path}/merged"),
        tiering.tier_table(spark, f"{tmp_path}/old"),
    ]
    assert [output_table.read().count() for output_table in tables] == [3, 1, 4, 2]
    assert rows(
        read_device_states(spark, f"{tmp_path}/states").select("event_time")
    ) == [(at(2),)]


def test_ingest_compact_backfill_and_query_end_to_end(spark, run, tmp_path):
    (tmp_path / "dump").write_text(f"[{payload(9)}]")
    for _ in range(2):
        run("publish --readings @/readings --topic @/topic")
        run(f"land-history {STREAM_ARGS} --interval available-now")
        run("compact --readings @/out --table @/history")
    run("backfill --compacted --table @/history --dumps @/dump")
    run("rollup --readings @/history --table @/rollup --delivery 1")
    query = "SELECT count(*), sum(source_rows), (SELECT max(reading_count) FROM h) FROM readings"
    assert (
        run(f"sql '{query}' --readings @/history --table h=@/rollup --output @/answer")
        == 0
    )
    assert rows(spark.read.parquet(str(tmp_path / "answer"))) == [(["4", "6", "4"],)]


def test_compaction_rejects_readings_without_ids(run):
    run("publish --readings @/readings --topic @/topic")
    run(
        f"land-readings {STREAM_ARGS} --add-measure rack=rack.temperature --interval available-now"
    )
    with pytest.raises(ValueError, match="land-history"):
        run("compact --readings @/out --table @/history")


def test_replays_quarantined_records_with_new_limits(run, output_size):
    run("publish --readings @/readings --topic @/topic")
    run(f"ingest-validated {STREAM_ARGS} --quarantine @/held --interval available-now")
    run(
        "replay-quarantine --quarantine @/held --accepted @/out --replay 1 --limit voltage=0:400"
    )
    assert output_size() == 3
