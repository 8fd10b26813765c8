"""Readers for CSV and JSON files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltrail.operators.relational import with_columns_evaluated_once, quoted

_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
_MAX_EXTRA_FIELDS = 1000


def read_csv(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read CSV files with a header row as string columns. In quoted fields, ``""`` escapes ``"``.

    Column names come from ``columns`` if given, otherwise from the header. Extra fields are ignored.
    The parser fails on lines with too many fields, so extras are removed from long lines first.
    """
    column_names = columns or spark.read.csv(path, header=True, escape='"').columns
    # Lines never contain a carriage return, so this separator reads each line as a single field.
    lines = spark.read.csv(path, schema="line string", header=True, sep="\r", quote="")
    line = F.col("line")
    max_fields = len(column_names) + _MAX_EXTRA_FIELDS
    truncated_line = F.regexp_extract(
        line, f"^{_CSV_FIELD}(?:,{_CSV_FIELD}){{0,{len(column_names) - 1}}}+", 0
    )
    fields = F.from_csv(
        F.when(F.octet_length(line) < max_fields, line).otherwise(truncated_line),
        ", ".join(f"{quoted(name)} string" for name in column_names),
        {"escape": '"', "maxColumns": str(max_fields)},
    )
    return with_columns_evaluated_once(lines, {"fields": fields}).select("fields.*")


def read_json(
    spark: SparkSession, path: str, schema: str, multiline: bool = False
) -> DataFrame:
    """Read JSON Lines with an explicit schema, or one JSON value per file if ``multiline`` is set."""
    return spark.read.json(path, schema=schema, multiLine=multiline)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files as unparsed ``line_text``. ``file_id`` is a hash of the file path."""
    return spark.read.text(path).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("value").alias("line_text"),
    )


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Read exported history files, one row per file. ``dump_id`` is a hash of the file path."""
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("dump_id"),
        F.col("_metadata.file_modification_time").alias("exported_at"),
        F.col("value").alias("dump_text"),
    )
