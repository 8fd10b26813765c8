"""Subcommands that run a batch job once."""

from __future__ import annotations

import sys
from argparse import Namespace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from voltrail.cli.common import (
    Subparsers,
    add_command,
    add_limit_argument,
    add_topic_arguments,
    open_topic,
    setting,
)
from voltrail.jobs import backfill, compaction, imports, rollup, tiering
from voltrail.jobs.inspections import count_red_violations
from voltrail.jobs.sql_service import (
    DEFAULT_DATABASE,
    DEFAULT_TABLE,
    FAILED,
    create_history_service,
)
from voltrail.operators.decode import encode_messages
from voltrail.plans.registry import all_queries
from voltrail.schema import READING_SCHEMA
from voltrail.sources import files, history
from voltrail.sources.catalog import register_table
from voltrail.sources.versions import register_versioned_table
from voltrail.storage.batches import DailyBatchFolder
from voltrail.storage.files import write_parquet
from voltrail.storage.versioned import VersionedTable
from voltrail.streaming.current_state import seed_device_states, get_device_states_table
from voltrail.streaming.landing import RAW_SCHEMA
from voltrail.streaming.validation import Quarantine

_READINGS_HELP = "Parquet files or a versioned table in the layout of the history"
_OUTPUT_HELP = "a new folder for the result; without it, the first rows are printed"


def add_commands(subparsers: Subparsers) -> None:
    add_command(subparsers, "list", _list_queries).set_defaults(needs_spark=False)

    parser = add_command(subparsers, "query", _run_query)
    parser.add_argument("name", choices=all_queries(), metavar="NAME")
    parser.add_argument(
        "--data-dir", required=True, help="the folder that holds the tables"
    )
    parser.add_argument("--output", help=_OUTPUT_HELP)

    parser = add_command(subparsers, "sql", _run_sql)
    parser.add_argument("text", nargs="?")
    parser.add_argument("--readings", required=True, help=_READINGS_HELP)
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--archive", help="the archive of --readings, to be queried with them"
    )
    table_kwargs = {
        "action": "append",
        "default": [],
        "type": setting,
        "metavar": "NAME=FOLDER",
    }
    parser.add_argument(
        "--table", help="a further table, plain or versioned", **table_kwargs
    )
    parser.add_argument(
        "--json-archive", help="a folder that archive-json wrote", **table_kwargs
    )

    parser = add_command(subparsers, "replay-quarantine", _replay_quarantine)
    parser.add_argument("--quarantine", required=True)
    parser.add_argument(
        "--accepted", required=True, help="the output of ingest-validated"
    )
    parser.add_argument(
        "--replay", required=True, type=int, help="1, then 2, and so on"
    )
    add_limit_argument(parser)

    parser = add_command(subparsers, "scan", _scan)
    parser.add_argument("--history", required=True)
    parser.add_argument("--start", required=True, type=datetime.fromisoformat)
    parser.add_argument("--end", required=True, type=datetime.fromisoformat)
    parser.add_argument("--output", help=_OUTPUT_HELP)

    parser = add_command(subparsers, "publish", _publish)
    parser.add_argument("--readings", required=True, help=_READINGS_HELP)
    add_topic_arguments(parser)

    _add_file_commands(subparsers)
    _add_table_commands(subparsers)


def _add_file_commands(subparsers: Subparsers) -> None:
    handlers = {
        "red-violations": _count_red_violations,
        "import-dumps": _import_dumps,
        "import-lines": _import_lines,
        "import-raw": _import_raw,
    }
    for name, handler in handlers.items():
        parser = add_command(subparsers, name, handler)
        parser.add_argument("--source", required=True)
        parser.add_argument("--output", required=True)


def _add_table_commands(subparsers: Subparsers) -> None:
    handlers = {
        "append-history": _append_history,
        "seed-states": _seed_states,
        "compact": _compact,
        "rollup": _rollup,
        "backfill": _backfill,
        "tier": _run_tiering,
    }
    parsers = {
        name: add_command(subparsers, name, handler)
        for name, handler in handlers.items()
    }
    for name, parser in parsers.items():
        needs_readings = name not in ("backfill", "tier")
        parser.add_argument("--readings", required=needs_readings, help=_READINGS_HELP)
        parser.add_argument(
            "--table", required=True, help="the folder of the table to change"
        )
    parsers["rollup"].add_argument("--delivery", required=True, type=int)
    parsers["backfill"].add_argument("--dumps", required=True)
    parsers["backfill"].add_argument(
        "--compacted", action="store_true", help="if compact made it"
    )
    parsers["tier"].add_argument("--archive", required=True)
    parsers["tier"].add_argument("--before", required=True, type=datetime.fromisoformat)


def _list_queries(spark: SparkSession | None, options: Namespace) -> None:
    """Lists the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:30}{query.__doc__}")


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Runs a built-in query on a folder of tables."""
    _write_or_show(all_queries()[options.name](spark, options.data_dir), options)


def _run_sql(spark: SparkSession, options: Namespace) -> int:
    """Answers read-only SQL on telemetry.readings. Without SQL, previews that table."""
    service = create_history_service(spark, options.readings)
    if options.archive:
        tiers = (
            tiering.tier_table(spark, path)
            for path in (options.readings, options.archive)
        )
        tiering.register_tiers(*tiers, DEFAULT_DATABASE, DEFAULT_TABLE)
    for name, path in options.table:
        if versioned_table := VersionedTable.find(spark, path):
            register_versioned_table(versioned_table, DEFAULT_DATABASE, name)
        else:
            register_table(spark, DEFAULT_DATABASE, name, path)
    for name, path in options.json_archive:
        format_kwargs = {"file_format": "json", "schema": READING_SCHEMA}
        register_table(spark, DEFAULT_DATABASE, name, path, **format_kwargs)
    result = service.answer(options.output, options.text)
    if result.outcome == FAILED:
        print(result.error, file=sys.stderr)
        return 1
    spark.read.parquet(options.output).show(truncate=False)
    print(f"{result.row_count} rows")
    return 0


def _replay_quarantine(spark: SparkSession, options: Namespace) -> None:
    """Revalidates quarantined messages against new limits, and moves those that pass."""
    quarantine = Quarantine(spark, options.quarantine, options.accepted)
    quarantine.replay(options.replay, dict(options.limit))


def _scan(spark: SparkSession, options: Namespace) -> None:
    """Reads an end-exclusive time range of the history. Times without a zone are UTC."""
    _write_or_show(
        history.scan_history(spark, options.history, options.start, options.end),
        options,
    )


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Publishes stored readings to a topic in the wire format."""
    open_topic(spark, options).publish(encode_messages(_load_readings(spark, options)))


def _count_red_violations(spark: SparkSession, options: Namespace) -> None:
    """Counts red violations per name in inspection CSV files, overwriting the output."""
    count_red_violations(spark, options.source, options.output)


def _import_dumps(spark: SparkSession, options: Namespace) -> None:
    """Imports exported history files (one JSON array each), and quarantines corrupt files."""
    imports.import_dumps(files.read_dump_files(spark, options.source), options.output)


def _import_lines(spark: SparkSession, options: Namespace) -> None:
    """Imports JSON Lines files in either payload format, and quarantines invalid lines."""
    imports.import_json_lines(
        files.read_json_lines(spark, options.source), options.output
    )


def _import_raw(spark: SparkSession, options: Namespace) -> None:
    """Decodes a table written by land-raw, and quarantines undecodable messages."""
    raw_messages = spark.read.schema(RAW_SCHEMA).parquet(options.source)
    imports.import_raw_messages(raw_messages, options.output)


def _append_history(spark: SparkSession, options: Namespace) -> None:
    """Appends readings to the history table, partitioned by event day."""
    history.append_history(_load_readings(spark, options), options.table)


def _seed_states(spark: SparkSession, options: Namespace) -> None:
    """Initializes the current device state table from stored readings."""
    seed_device_states(
        _load_readings(spark, options), get_device_states_table(spark, options.table)
    )


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Deduplicates readings and compacts them into a table with fewer, larger files."""
    table = compaction.compacted_table(spark, options.table)
    readings = _load_readings(spark, options)
    batch_folder = DailyBatchFolder(spark, options.readings)
    if batch_folder.last_batch() < 0:
        compaction.compact_history(readings, table)
    else:
        compaction.compact_landed(batch_folder, table)


def _rollup(spark: SparkSession, options: Namespace) -> None:
    """Merges one numbered delivery of readings into the hourly rollup."""
    table = rollup.rollup_table(spark, options.table)
    rollup.merge_delivery(_load_readings(spark, options), options.delivery, table)


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Merges exported history files into a table, initializing it from --readings if given."""
    dumps = files.read_dump_files(spark, options.dumps)
    if options.compacted:
        if options.readings:
            _compact(spark, options)
        backfill.backfill_compacted(
            dumps, compaction.compacted_table(spark, options.table)
        )
        return
    table = backfill.merged_table(spark, options.table)
    if options.readings:
        backfill.initialize_from_history(_load_readings(spark, options), table)
    backfill.merge_dumps(dumps, table)


def _run_tiering(spark: SparkSession, options: Namespace) -> None:
    """Archives old readings from a table, first adding --readings to the table if given."""
    recent, archive = (
        tiering.tier_table(spark, path) for path in (options.table, options.archive)
    )
    if options.readings:
        tiering.store_readings(_load_readings(spark, options), recent)
    tiering.archive_before(options.before, recent, archive)


def _load_readings(spark: SparkSession, options: Namespace) -> DataFrame:
    table = VersionedTable.find(spark, options.readings)
    return history.validate_history(
        table.read() if table else spark.read.parquet(options.readings)
    )


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        write_parquet(df, options.output)
    else:
        df.show(truncate=False)
