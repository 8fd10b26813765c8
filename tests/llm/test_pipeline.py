"""Test the pipeline and built-in queries on a small corpus with known data quality issues."""

from __future__ import annotations

import hashlib
import random
import struct
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import apply_random_edits, junk, prose
from voltrail.llm import queries
from voltrail.llm.__main__ import main

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_RNG = random.Random(5)
SHARED_PASSAGE = prose(_RNG, 55)
CLEAN_DOCS = {doc_id: prose(_RNG, 200) for doc_id in range(400)}
SHARED_PASSAGE_DOCS = {
    600 + n: f"{prose(_RNG, 90)} {n}{SHARED_PASSAGE}{n} {prose(_RNG, 90)}"
    for n in range(3)
}
DUPLICATE_DOCS = {700: CLEAN_DOCS[0], 701: apply_random_edits(_RNG, CLEAN_DOCS[1], 1)}
LOW_QUALITY_DOCS = {800 + n: junk(_RNG, 200) for n in range(80)} | {
    900: None,
    901: "",
    902: "short",
}
TEXTS = CLEAN_DOCS | SHARED_PASSAGE_DOCS | DUPLICATE_DOCS | LOW_QUALITY_DOCS


def table(spark, rows):
    records = [
        (doc_id, text, None, "web", text and len(text) or 0) for doc_id, text in rows
    ]
    return spark.createDataFrame(records, SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    table(spark, TEXTS.items()).write.parquet(f"{path}/documents.parquet")
    rows = [
        (doc_id, int(doc_id not in LOW_QUALITY_DOCS)) for doc_id in TEXTS if doc_id % 3
    ]
    spark.createDataFrame(rows, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_pipeline_packs_filtered_and_deduplicated_documents(spark, folder):
    expected_texts = CLEAN_DOCS | {
        doc_id: text.replace(SHARED_PASSAGE, "")
        for doc_id, text in SHARED_PASSAGE_DOCS.items()
    }
    expected_df = queries.load_tokenizer(spark).count(
        table(spark, expected_texts.items())
    )
    result_df = (
        corpus_pipeline.run(spark, folder).groupBy("doc_id").agg(F.sum("n_tokens"))
    )
    assert dict(result_df.collect()) == dict(expected_df.collect())


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [None, 1, 1, 2]),
        ("quality_classifier", [None, 1, 1, 2]),
        ("jaccard_join", [None, 1, 2, 3, 4]),
        ("suffix_array_dedup", [None, 1, 1, 2, 3, 4]),
        ("best_fit_packing", [None, 1, 1, *[2] * 3, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    long_text = prose(random.Random(6), 8000)
    rows = [
        (None, CLEAN_DOCS[0]),
        (1, CLEAN_DOCS[1]),
        (1, CLEAN_DOCS[1]),
        (2, long_text),
        (3, None),
        (4, ""),
    ]
    colliding_cols = (
        "kept",
        "score",
        "predicted",
        "row",
        "component_id",
        "kept_text",
        "n_tokens",
    )
    docs = table(spark, rows).withColumns(dict.fromkeys(colliding_cols, F.lit("mine")))
    result_df = stage(spark, docs, folder)
    assert (
        sorted(
            (row.doc_id for row in result_df.collect()), key=lambda doc_id: doc_id or 0
        )
        == kept
    )
    assert name == "best_fit_packing" or result_df.dtypes == table(spark, []).dtypes
    assert stage(spark, docs.limit(0), folder).collect() == []


def test_held_out_labels_do_not_leak_into_scores(spark, folder, tmp_path):
    scored = sorted(queries.quality_scores(spark, folder).collect())
    held_out_ids = [row.doc_id for row in scored if row.held_out]
    assert held_out_ids == [n for n in TEXTS if zlib.crc32(str(n).encode()) % 4 == 2]

    flipped_label = F.col("quality").bitwiseXOR(
        F.col("doc_id").isin(held_out_ids).cast("int")
    )
    labels_df = queries.read_table(spark, folder, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_table(spark, folder, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == scored


def test_bpe_round_trip_hashes_token_ids_and_decoded_bytes(spark, folder):
    encoded = (
        queries.load_tokenizer(spark).encode(table(spark, TEXTS.items())).collect()
    )
    assert sorted(
        map(tuple, queries.bpe_round_trip(spark, folder).collect())
    ) == sorted(
        (
            row.doc_id,
            len(row.ids),
            hashlib.sha256(struct.pack(f"<{len(row.ids)}I", *row.ids)).hexdigest(),
            hashlib.sha256((TEXTS[row.doc_id] or "").encode()).hexdigest(),
        )
        for row in encoded
    )


def test_cli_writes_query_result(spark, folder, tmp_path):
    main(["quality_rules", folder, str(tmp_path / "verdicts")], spark)
    result_df = spark.read.parquet(str(tmp_path / "verdicts"))
    assert {row.doc_id for row in result_df.filter("NOT kept").collect()} == set(
        LOW_QUALITY_DOCS
    )
