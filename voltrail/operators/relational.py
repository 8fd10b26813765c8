"""Generic projections, filters, counts and other small transforms with no telemetry logic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StructField,
    StructType,
    TimestampType,
)

from voltrail.functions.times import (
    timestamp_literal,
    partition_columns_for_grain,
    time_part,
)

_CELL_JSON = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


def quoted(name: str) -> str:
    """Quote an identifier with backticks so that spaces and dots are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def select_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the given columns, in mapping order."""
    return df.select(
        [F.col(quoted(old)).alias(new) for old, new in column_mapping.items()]
    )


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Replace a struct column with its fields."""
    return df.select(
        [quoted(name) + (".*" if name == column else "") for name in df.columns]
    )


def threshold_filter(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Keep rows where ``column`` is strictly above ``threshold``, dropping nulls and NaNs."""
    return df.filter((F.col(column) > threshold) & ~F.isnan(column))


def equality_filter(df: DataFrame, column: str, value: object) -> DataFrame:
    """Keep rows where ``column`` equals ``value`` (case-sensitive), dropping nulls."""
    return df.filter(F.col(column) == value)


def group_count(
    df: DataFrame, keys: Sequence[str], alias: str = "row_count"
) -> DataFrame:
    """Count rows per key, treating null as its own group. With no keys, count all rows."""
    return df.groupBy(*keys).agg(F.count("*").alias(alias))


def first_row_per_key(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row for each key in the given sort order.

    Spark also applies the limit before the shuffle, so a hot key shuffles only one row per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter("rank = 1").drop("rank")


def with_time_parts(
    df: DataFrame, time_col: str = "event_time", grain: str = "second"
) -> DataFrame:
    """Add time part columns from ``year`` down to ``grain`` as zero-padded UTC strings."""
    return df.withColumns(
        {name: time_part(time_col, name) for name in partition_columns_for_grain(grain)}
    )


def split_at(
    df: DataFrame, time_col: str, boundaries: Sequence[datetime]
) -> list[DataFrame]:
    """Split a DataFrame into half-open ``[start, end)`` time ranges at ascending ``boundaries``."""
    is_before = [
        F.lit(False),
        *(F.col(time_col) < timestamp_literal(ts) for ts in boundaries),
        F.lit(True),
    ]
    return [
        df.filter(~before_start & before_end)
        for before_start, before_end in pairwise(is_before)
    ]


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated once per row.

    Catalyst inlines a projected expression into every filter it pushes down. Predicate pushdown
    stops at a generator's output, so the columns are passed through a single-row generator.
    """
    input_columns = [quoted(name) for name in df.columns]
    return df.withColumns(dict(columns)).select(
        *input_columns, F.inline(F.array(F.struct(*columns)))
    )


def stack(
    df: DataFrame,
    keep: Sequence[str | Column],
    label_col: str,
    groups: Mapping[object, Mapping[str, Column]],
) -> DataFrame:
    """Unpivot each row into one row per column group, with the group's key in ``label_col``."""
    structs = [
        F.struct(F.lit(key).alias(label_col), *alias_columns(group))
        for key, group in groups.items()
    ]
    return df.select(*keep, F.inline(F.array(*structs)))


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, recording each row's source name in ``label_col``."""
    labelled = (df.withColumn(label_col, F.lit(name)) for name, df in dfs.items())
    return reduce(lambda left, right: left.unionByName(right), labelled)


def stringify(df: DataFrame) -> DataFrame:
    """Convert all values to strings: nulls as '', timestamps in UTC, nested values as JSON."""
    # A query may return duplicate column names, so reference columns by position.
    positional_df = df.toDF(*(f"cell_{index}" for index in range(len(df.columns))))
    cells = [
        F.coalesce(_cell_to_string(field), F.lit("")) for field in positional_df.schema
    ]
    return positional_df.select(cells).toDF(*df.columns)


def _cell_to_string(field: StructField) -> Column:
    cell = F.col(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return F.to_json(cell, _CELL_JSON)
    if isinstance(field.dataType, TimestampType):
        utc_string = F.btrim(F.to_json(F.array(cell), _CELL_JSON), F.lit('["]'))
        return F.when(F.isnotnull(cell), utc_string)
    if isinstance(field.dataType, BinaryType):
        return F.hex(cell)
    return cell.cast("string")
