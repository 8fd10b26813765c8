"""Tests for the ad-hoc SQL service. The malicious queries here are synthetic test inputs."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime

import duckdb
import pytest

from tests.support.builders import reading, readings, table
from tests.support.compare import assert_rows, connect_duckdb, collect_records, rows
from voltrail.jobs.sql_service import (
    create_history_service,
    read_query_results,
    read_request_log,
)
from voltrail.plans.history.queries import sql_request_results, table_preview
from voltrail.schema import HISTORY_COLUMNS, MEASURES
from voltrail.sources.catalog import refresh_table
from voltrail.sources.history import append_history
from voltrail.sources.tables import load_readings
from voltrail.storage.files import write_parquet


@pytest.fixture
def service(spark, tmp_path):
    path = str(tmp_path / "readings")
    write_parquet(readings(spark, reading(0), reading(1, device_id=None)), path)
    return create_history_service(spark, path)


@pytest.fixture
def ask(spark, service, tmp_path):
    def run_queries(*queries):
        requests = [
            {"request_id": i, "query_text": query} for i, query in enumerate(queries)
        ]
        service.answer_all(
            table(spark, "sql_requests", requests), str(tmp_path / "answers")
        )
        return read_query_results(spark, str(tmp_path / "answers"))

    return run_queries


def test_handles_queries_previews_and_empty_results(ask):
    results_df = ask(
        '-- note\nSELECT "device_id", 0, \'a;"b"${x}\' FROM "telemetry"."readings"; /* end */',
        None,
        "",
        "SELECT 1 AS a, 1 AS a FROM readings WHERE false",
    )
    assert_rows(
        results_df,
        [
            (0, "ok", 2, ["a", "0", 'a;"b"${x}']),
            (0, "ok", 2, ["", "0", 'a;"b"${x}']),
            (1, "preview", 2, None),
            (2, "preview", 2, None),
            (3, "ok", 0, None),
        ],
    )


def test_results_are_not_paginated(ask):
    assert ask("SELECT id FROM range(5000)").count() == 5000


def test_invalid_and_unsafe_queries_log_errors_without_side_effects(
    spark, ask, tmp_path
):
    marker = tmp_path / "marker"
    queries = [
        " ",
        "-- only a comment",
        "SELEC 1",
        "SELECT humidity FROM readings",
        "SELECT 1; SELECT 2",
        "SELECT 1 / (reading_id - 1) FROM readings",
        "DROP TABLE readings",
        "CREATE VIEW made AS SELECT 1",
        "SET spark.sql.ansi.enabled = false",
        "WITH old AS (SELECT * FROM readings) INSERT INTO readings SELECT * FROM old",
        "FROM readings INSERT INTO readings SELECT *",
        "EXECUTE IMMEDIATE 'DROP TABLE readings'",
        "BEGIN DROP TABLE readings; END",
        f"INSERT OVERWRITE DIRECTORY '{marker}' USING parquet SELECT 1",
        f"SELECT * FROM parquet.`{tmp_path / 'readings'}`",
        f"SELECT TRANSFORM(reading_id) USING 'touch {marker}' AS x FROM readings",
        "SELECT (SELECT try_reflect('java.lang.System', 'setProperty', 'touched', 'yes'))",
        "SELECT java_method('java.lang.System', 'setProperty', 'touched', 'yes')",
    ]
    assert_rows(ask(*queries), [(i, "failed", None, None) for i in range(len(queries))])
    assert all(
        row["error"]
        for row in collect_records(read_request_log(spark, str(tmp_path / "answers")))
    )
    assert spark.table("telemetry.readings").count() == 2
    assert not spark.catalog.tableExists("telemetry.made")
    assert not marker.exists()
    assert spark._jvm.System.getProperty("touched") is None


def test_service_and_caller_sessions_are_isolated(spark, service):
    spark.range(7).createOrReplaceTempView("readings")
    try:
        assert rows(service.query("SELECT count(*) FROM readings")) == [("2",)]
    finally:
        spark.catalog.dropTempView("readings")
    assert spark.sql('SELECT "text"').first()[0] == "text"
    assert spark.catalog.currentDatabase() == "default"


def test_new_history_partitions_are_visible_after_refresh(spark, tmp_path):
    append_history(readings(spark, reading(0)), str(tmp_path))
    service = create_history_service(spark, str(tmp_path))
    query = "SELECT day FROM readings"
    assert rows(service.query(query)) == [("01",)]
    append_history(readings(spark, reading(1), reading(24 * 60)), str(tmp_path))
    refresh_table(spark, "telemetry.readings")
    service.refresh()
    assert rows(service.query(query)) == [("01",), ("01",), ("02",)]


def test_sample_request_results_match_duckdb(spark, sample_dir):
    conn = connect_duckdb(sample_dir)
    conn.execute(
        "CREATE SCHEMA telemetry; CREATE VIEW telemetry.readings AS FROM main.readings"
    )
    expected = []
    for request_id, query in conn.sql("FROM sql_requests").fetchall():
        if not query:
            expected.append((request_id, "preview", 10, None))
            continue
        try:
            result = conn.sql(f"FROM ({query.rstrip(';')})").fetchall()
        except duckdb.Error:
            expected.append((request_id, "failed", None, None))
            continue
        string_rows = [
            ["" if value is None else str(value) for value in row] for row in result
        ]
        expected += [
            (request_id, "ok", len(string_rows), row) for row in string_rows or [None]
        ]
    assert_rows(sql_request_results(spark, sample_dir), expected)


def test_preview_returns_ten_table_rows_with_all_columns(spark, data_dir):
    parsers = dict.fromkeys(MEASURES, float) | {"reading_id": int, "alerts": json.loads}
    parsers |= dict.fromkeys(["event_time", "received_at"], datetime.fromisoformat)
    preview_df = table_preview(spark, data_dir)
    preview_counts = Counter(
        repr(
            [parsers.get(name, str)(cell) if cell else "" for name, cell in row.items()]
        )
        for row in collect_records(preview_df)
    )
    source_counts = Counter(
        repr(["" if value is None else value for value in row])
        for row in rows(load_readings(spark, data_dir))
    )
    assert preview_df.dtypes == [(name, "string") for name in HISTORY_COLUMNS]
    assert preview_counts.total() == 10
    assert preview_counts <= source_counts
