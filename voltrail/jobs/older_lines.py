"""Store JSON Lines files in their original device payload format and query them in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltrail.operators.decode import decode_readings
from voltrail.schema import READING_COLUMNS
from voltrail.sources.catalog import register_table


def store_lines(lines: DataFrame, path: str) -> None:
    """Write each ``line_text`` that is a single JSON object to text files in a new directory."""
    valid_lines = decode_readings(lines, F.col("line_text"), columns=()).filter(
        "decodable"
    )
    # Line breaks in a JSON object can only be whitespace between tokens, so replacing them is safe.
    valid_lines.select(F.translate("line_text", "\r\n", "  ")).write.text(path)


def register_lines(spark: SparkSession, database: str, table: str, path: str) -> str:
    """Register the files as a text table, since no single JSON schema fits both payload formats."""
    return register_table(
        spark, database, table, path, file_format="text", schema="value string"
    )


def line_readings(table: DataFrame) -> DataFrame:
    """Parse a table of JSON lines into typed readings, dropping malformed lines."""
    return (
        decode_readings(table, F.col("value"))
        .filter("decodable")
        .select(*READING_COLUMNS)
    )
