"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from voltrail.cli import batch, streams
from voltrail.cli.common import setting
from voltrail.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="voltrail", description="Battery-fleet telemetry on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        type=setting,
        metavar="KEY=VALUE",
        help="a Spark setting, which also overrides the library's own",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    batch.add_commands(subparsers)
    streams.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Runs one subcommand and returns its exit status."""
    options = build_parser().parse_args(argv)
    if spark is None and options.needs_spark:
        spark = build_session(f"voltrail {options.command}", dict(options.conf or ()))
    return options.run(spark, options) or 0
