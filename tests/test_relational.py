"""Tests for projections, filters, counts, time parts and lookup joins."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.support.builders import at, create_df
from tests.support.compare import assert_rows, physical_plan, rows
from voltrail.functions.times import (
    HOUR,
    MINUTE,
    interval_number,
    ceil_period_number,
    period_start,
    utc,
)
from voltrail.operators import relational
from voltrail.operators.joins import join_lookup, join_summary
from voltrail.session import scoped_settings


def test_threshold_filter_is_exclusive_and_drops_null_and_nan(spark):
    df = create_df(spark, "t double", [(34.9,), (35.0,), (35.1,), (None,), (math.nan,)])
    assert rows(relational.threshold_filter(df, "t", 35)) == [(35.1,)]


def test_filtered_count_is_case_sensitive_and_keeps_null_group(spark):
    records = [("a", "RED"), ("a", "RED"), ("b", "red"), ("c", None), (None, "RED")]
    red_df = relational.equality_filter(
        create_df(spark, "name string, kind string", records), "kind", "RED"
    )
    assert_rows(relational.group_count(red_df, ["name"]), [("a", 2), (None, 1)])
    assert rows(relational.group_count(red_df, [])) == [(3,)]


def test_rename_and_flatten_handle_spaces_and_dots_in_column_names(spark):
    source_df = spark.sql(
        "SELECT 1 AS `a b`, named_struct('x', 2, 'y', 3) AS `c.d`, 4 AS e"
    )
    assert relational.flatten_struct(source_df, "c.d").columns == ["a b", "x", "y", "e"]
    assert relational.select_rename(source_df, {"c.d": "p", "a b": "q"}).columns == [
        "p",
        "q",
    ]


def test_time_parts_are_zero_padded_and_in_utc(spark):
    times = [
        utc(2024, 3, 4, 5, 6, 7),
        utc(1969, 12, 31, 23, 59, 59, 999_999),
        utc(33, 1, 1),
        None,
    ]
    parts_df = relational.with_time_parts(
        create_df(spark, "event_time timestamp", [(t,) for t in times])
    )
    assert_rows(
        parts_df.drop("event_time"),
        [
            ("2024", "03", "04", "05", "06", "07"),
            ("1969", "12", "31", "23", "59", "59"),
            ("0033", "01", "01", "00", "00", "00"),
            (None,) * 6,
        ],
    )
    with pytest.raises(ValueError, match="grain"):
        relational.with_time_parts(parts_df, grain="week")


def test_periods_are_start_inclusive_and_support_pre_epoch_times(spark):
    df = create_df(
        spark, "t timestamp", [(utc(1969, 12, 31, 23, 58, 1),), (utc(1970, 1, 1, 1),)]
    )
    assert_rows(
        df.select(period_start("t", HOUR), ceil_period_number("t", MINUTE)),
        [(utc(1969, 12, 31, 23), -1), (utc(1970, 1, 1, 1), 60)],
    )


def test_boundary_timestamp_belongs_to_next_interval(spark):
    df = create_df(spark, "t timestamp", [(at(m),) for m in range(4)])
    boundaries = [at(1), at(3)]
    assert [
        split_df.count() for split_df in relational.split_at(df, "t", boundaries)
    ] == [1, 2, 1]
    assert rows(df.select(interval_number("t", boundaries))) == [(1,), (2,), (2,), (3,)]


def test_stringify_formats_values_and_replaces_null_with_empty_string(spark):
    source_df = spark.sql(
        "SELECT NULL AS a, '' AS a, 0 AS b, 1.5D AS c, array('x, y', NULL) AS d, X'FF' AS e, "
        "TIMESTAMP '2025-01-02 03:04:05.000006Z' AS f, CAST(NULL AS TIMESTAMP) AS g"
    )
    result_df = relational.stringify(source_df)
    assert result_df.columns == source_df.columns
    timestamp = "2025-01-02T03:04:05.000006Z"
    assert tuple(result_df.first()) == (
        "",
        "",
        "0",
        "1.5",
        '["x, y",null]',
        "FF",
        timestamp,
        "",
    )


@pytest.mark.parametrize(
    ("bound", "join"), [(1000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_threshold(spark, bound, join):
    facts_df = spark.range(100).withColumn("key", F.least("id", F.lit(2)))
    lookup_df = create_df(
        spark, "key bigint, label string", [(2, "x"), (2, "y"), (0, "z"), (None, "w")]
    )
    joined_df = join_lookup(facts_df, lookup_df, "key", bound)
    assert join in physical_plan(joined_df)
    assert_rows(
        joined_df,
        [(0, 0, "z")] + [(2, n, label) for n in range(2, 100) for label in "xy"],
    )


def test_join_summary_uses_skew_join_for_hot_key(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    skewed_df = spark.range(0, 20_000, 1, 4).withColumn(
        "key", F.expr("if(id % 20 > 0, -1, id)")
    )
    with scoped_settings(spark, settings):
        joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), "key")
        assert sum(row["count"] == 19_000 for row in joined_df.collect()) == 19_000
        assert "skew=true" in physical_plan(joined_df)
