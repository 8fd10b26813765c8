"""Compare every query that has a SQL equivalent against that SQL's result in DuckDB."""

from __future__ import annotations

import pytest

from tests.support.compare import assert_rows, connect_duckdb, rows
from voltrail.plans.ingest import queries as ingest_queries
from voltrail.plans.registry import all_queries
from voltrail.plans.statements import load_sql_statements

QUERIES = all_queries()
STATEMENTS = load_sql_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = connect_duckdb(data_dir).sql(STATEMENTS[name]).to_arrow_table()
    result_df = QUERIES[name](spark, data_dir)
    assert expected.num_rows > 0
    assert result_df.columns == expected.column_names
    assert_rows(result_df, rows(expected))


@pytest.mark.parametrize("name", ["validated_stream_ingest", "device_state_upsert"])
def test_backlog_in_small_batches_matches_reference_sql(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(ingest_queries, "_batch_bytes", lambda spark: 12_000)
    expected = connect_duckdb(awkward_dir).sql(STATEMENTS[name]).to_arrow_table()
    assert_rows(QUERIES[name](spark, awkward_dir), rows(expected))
