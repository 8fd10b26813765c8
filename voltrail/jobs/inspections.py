"""Batch job that counts red violations in restaurant inspection files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from voltrail.operators.relational import equality_filter, group_count, select_rename
from voltrail.sources.files import read_csv
from voltrail.storage.files import replace_parquet

# Mapping from source CSV columns to view columns, and the name of the view that callers query.
USED_COLUMNS = {"Name": "name", "Violation Type": "violation_type"}
VIEW = "restaurant_violations"


def count_red_violations(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    csv_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Overwrite ``output_path`` with red violation counts per name and return the written rows.

    Column names come from the CSV header unless ``csv_columns`` is provided.
    """
    select_rename(
        read_csv(spark, input_path, csv_columns), USED_COLUMNS
    ).createOrReplaceTempView(VIEW)
    red_violations = equality_filter(spark.table(VIEW), "violation_type", "RED")
    counts = group_count(red_violations, ["name"], "total_red_violations")
    replace_parquet(counts, output_path)
    stored = spark.read.schema(counts.schema).parquet(output_path)
    print(f"{stored.count()} names with red violations are in {output_path}")
    return stored
