"""Arguments and helpers shared by several subcommands."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from typing import Protocol

from pyspark.sql import SparkSession

from voltrail.sources.topics import FolderTopic, KafkaTopic

CommandHandler = Callable[[SparkSession, Namespace], int | None]


class Subparsers(Protocol):
    def add_parser(self, name: str, **kwargs: str) -> ArgumentParser: ...


def add_command(
    subparsers: Subparsers, name: str, handler: CommandHandler, text: str | None = None
) -> ArgumentParser:
    """Adds a subcommand described by ``text``, falling back to the docstring of ``handler``."""
    description = (text or handler.__doc__ or "").replace("``", "")
    parser = subparsers.add_parser(
        name, help=description.partition("\n")[0], description=description
    )
    parser.set_defaults(run=handler, needs_spark=True)
    return parser


def add_topic_arguments(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("topic")
    group.add_argument(
        "--topic", required=True, help="its name, or without --brokers its folder"
    )
    group.add_argument(
        "--brokers", help="Kafka brokers as host:port, separated by commas"
    )
    group.add_argument(
        "--kafka-option", action="append", type=setting, metavar="KEY=VALUE"
    )
    group.add_argument("--min-partitions", type=int, help="tasks to read Kafka with")
    group.add_argument(
        "--max-batch-messages",
        type=int,
        help="most Kafka messages per batch; refused by jobs that follow the order of arrival",
    )


def add_limit_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--limit",
        action="append",
        default=[],
        type=measure_range,
        metavar="MEASURE=LOW:HIGH",
        help="a range to allow in place of the nominal one",
    )


def open_topic(spark: SparkSession, options: Namespace) -> KafkaTopic | FolderTopic:
    if not options.brokers:
        return FolderTopic(spark, options.topic)
    return KafkaTopic(
        spark,
        options.brokers,
        options.topic,
        dict(options.kafka_option or ()),
        options.min_partitions,
        options.max_batch_messages,
    )


def setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def measure_range(text: str) -> tuple[str, tuple[float, float]]:
    measure, bounds = setting(text)
    low, high = bounds.split(":")
    return measure, (float(low), float(high))
