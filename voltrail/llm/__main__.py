"""Run a corpus query on a data directory: ``python -m voltrail.llm NAME DATA_DIR OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from voltrail.llm import queries
from voltrail.session import build_session

_QUERIES = (
    queries.page_texts,
    queries.archive_round_trip,
    queries.quality_rules,
    queries.quality_scores,
    queries.jaccard_components,
    queries.repeated_substrings,
    queries.bpe_round_trip,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m voltrail.llm")
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "data_dir", help="the folder with documents, labels and pages"
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = spark or build_session(f"voltrail {args.query.__name__}")
    args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
