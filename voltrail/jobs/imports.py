"""Import exported or raw files into typed Parquet, quarantining malformed records.

Each import decodes its input once and writes both outputs to a new directory in a single job:
valid readings under ``outcome=accepted`` and malformed text under ``outcome=quarantined``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.operators.decode import decode_dumps, decode_readings
from voltrail.storage.files import write_parquet

ACCEPTED, QUARANTINED = "accepted", "quarantined"


def import_dumps(dumps: DataFrame, output_path: str) -> DataFrame:
    """Import history dumps, each a multi-line JSON array, and return the written rows."""
    return _write_routed_rows(
        decode_dumps(dumps, keep=["dump_id"]), ~F.col("rejected"), output_path
    )


def import_json_lines(lines: DataFrame, output_path: str) -> DataFrame:
    """Import the non-blank lines of JSON Lines files and return the written rows."""
    return _import_texts(
        lines.filter(F.btrim("line_text", F.lit(" \t")) != ""), "line_text", output_path
    )


def import_raw_messages(raw_messages: DataFrame, output_path: str) -> DataFrame:
    """Import a landed table of ``key`` and ``value`` strings and return the written rows."""
    return _import_texts(raw_messages, "value", output_path)


def _import_texts(df: DataFrame, text_column: str, output_path: str) -> DataFrame:
    text = F.col(text_column)
    is_decodable = F.col("decodable")
    decoded = decode_readings(df, text).withColumn(
        "raw_text", F.when(~is_decodable, text)
    )
    return _write_routed_rows(decoded.drop(text_column), is_decodable, output_path)


def _write_routed_rows(
    df: DataFrame, is_accepted: Column, output_path: str
) -> DataFrame:
    routed = df.withColumn(
        "outcome", F.when(is_accepted, ACCEPTED).otherwise(QUARANTINED)
    )
    write_parquet(routed, output_path, partition_by=["outcome"])
    return df.sparkSession.read.schema(routed.schema).parquet(output_path)
