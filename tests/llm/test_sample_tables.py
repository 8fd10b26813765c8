"""Test the built-in queries on the sample tables against reference SQL, labels and source HTML."""

from __future__ import annotations

import html
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows, rows
from voltrail.llm import queries


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.jaccard_components, queries.JACCARD_COMPONENTS_SQL),
        (queries.archive_round_trip, queries.ARCHIVE_ROUND_TRIP_SQL),
    ],
    ids=["jaccard_components", "archive_round_trip"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{sample_dir}/{name}.parquet'"
        )
    expected = connection.sql(statement).to_arrow_table()
    result_df = query(spark, sample_dir)
    assert result_df.columns == expected.column_names
    assert_rows(result_df, rows(expected))


def test_held_out_predictions_are_accurate_for_both_classes(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    held_out_df = (
        queries.quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("quality").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[0] < 0.1 and positive_rate_by_label[1] > 0.98


def test_page_texts_extracts_article_blocks(spark, sample_dir):
    expected = []
    for page_id, url, markup in queries.read_table(
        spark, sample_dir, "pages"
    ).collect():
        blocks = re.split(
            "</?p>|</h1>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, texts))
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, sample_dir), expected)
