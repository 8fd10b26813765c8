"""Test the quality rules against a Python reference, and the classifier on held-out documents."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from tests.llm.corpora import documents, junk, prose, split_words
from tests.support.compare import physical_plan
from voltrail.llm.boosted_trees import fit_forest
from voltrail.llm.quality_classifier import fit_quality_model, score_quality
from voltrail.llm.quality_rules import RULE_COLUMNS, apply_quality_rules, fit_log_ratios

# Synthetic edge-case texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\n \n",
    "a",
    "a a a",
    "a a a a",
    "x y z 1 x y z",
    "l\nl\n l\n\n\nl\r\nl",
    "#*$%&|<> 😀 é\x0b\x1c",
    "A b c a b c",
]


def expected_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def get_ngram_buckets(spark, texts, num_buckets: int) -> dict[str | None, list[int]]:
    """Return each text's unigram and bigram hash buckets, using Spark only to hash tokens."""
    pattern = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\x20\x09-\x0D]+"
    tokens_by_text = {
        text: [*regex.findall(pattern, text or ""), None] for text in texts
    }
    vocab_df = spark.createDataFrame(
        list(zip(set().union(*tokens_by_text.values()))), "token string"
    )
    hashes = dict(vocab_df.select("token", F.hash("token")).collect())
    return {
        text: [
            x % num_buckets
            for a, b in pairwise(map(hashes.get, tokens))
            for x in (a, a >> 7 ^ b)
        ]
        for text, tokens in tokens_by_text.items()
    }


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def test_metrics_and_log_ratios_match_python_reference(spark):
    rng, num_buckets = random.Random(0), 512
    trusted = [prose(rng, 200) for _ in range(5)]
    half_repeated = " ".join(map(str, [*range(13), *range(13), *range(100, 126)]))
    boundary_texts = [
        prose(rng, 49),
        prose(rng, 50),
        half_repeated,
        half_repeated[:-4],
        prose(rng, 60_000),
    ]
    texts = [
        *trusted,
        *boundary_texts,
        *EDGE_CASE_TEXTS,
        *(junk(rng, 80) for _ in range(8)),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    docs = documents(spark, rows)
    log_ratios = fit_log_ratios(
        documents(spark, enumerate(trusted)), docs, num_buckets, 2
    )

    buckets_by_text = get_ngram_buckets(spark, texts, num_buckets)
    raw = Counter(bucket for _, text in rows for bucket in buckets_by_text[text])
    target = Counter(bucket for text in trusted for bucket in buckets_by_text[text])
    for bucket, ratio in enumerate(log_ratios):
        p_raw = (raw[bucket] + 1) / (raw.total() + num_buckets)
        p_target = (target[bucket] + 2 * num_buckets * p_raw) / (
            target.total() + 2 * num_buckets
        )
        assert ratio == pytest.approx(math.log(p_target / p_raw))

    results = apply_quality_rules(docs, log_ratios, min_log_ratio=-0.05).collect()
    assert Counter((row.doc_id, row.text) for row in results) == Counter(rows)
    for row in results:
        ratios = [log_ratios[bucket] for bucket in buckets_by_text[row.text]]
        assert tuple(row[2:8]) == expected_base_metrics(row.text)
        assert row.log_ratio == pytest.approx(np.mean(ratios or [0]), abs=1e-4)
        assert row.kept == (not row.base_failed and row.log_ratio >= -0.05)


def test_log_ratio_keeps_unseen_prose_and_rejects_junk_missed_by_base_rules(spark):
    rng = random.Random(1)
    rows = [(n, junk(rng, 150) if n % 6 == 0 else prose(rng, 150)) for n in range(900)]
    docs = documents(spark, rows)
    results = apply_quality_rules(
        docs, fit_log_ratios(docs.filter("doc_id % 2 = 1"), docs)
    ).collect()
    assert all(row.kept == (row.doc_id % 6 != 0) for row in results)
    assert sum(not (row.kept or row.base_failed) for row in results) > 50


def test_rules_preserve_extra_columns_and_avoid_python_udfs_and_shuffles(spark):
    extra_cols = {name: F.lit("mine") for name in ("words", "tokens", "row", "kept")}
    docs = (
        spark.range(1)
        .select(F.col("id").cast("string").alias("text"))
        .withColumns(extra_cols)
    )
    result_df = apply_quality_rules(docs, [0.0])
    assert result_df.columns == ["text", "words", "tokens", "row", *RULE_COLUMNS]
    assert tuple(result_df.first())[:5] == ("0", "mine", "mine", "mine", 1)
    plan = physical_plan(result_df.filter("kept"))
    assert not regex.search("Python|Arrow|Exchange", plan)
    assert plan.count("regexp_extract_all(coalesce") <= 3


def test_log_ratios_are_zero_without_trusted_documents(spark):
    empty_df = documents(spark, [])
    assert set(fit_log_ratios(empty_df, documents(spark, [(1, "a b")]), 8)) == {0}
    assert (
        apply_quality_rules(empty_df, fit_log_ratios(empty_df, empty_df, 8)).collect()
        == []
    )


def test_boosted_trees_learn_xor_and_scores_match_naive_traversal():
    values = np.random.default_rng(0).normal(size=(4000, 3))
    labels = ((values[:, 0] > 0.3) ^ (values[:, 1] > -0.2)).astype(float)
    forest = fit_forest(values[:3000], labels[:3000])
    scores = forest.probabilities(values[3000:])
    assert np.mean((scores > 0.5) == labels[3000:]) > 0.97

    for row, score in zip(values[3000:3020], scores):
        margin = forest.bias
        for features, thresholds, leaves in zip(*forest[:3]):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert score == pytest.approx(1 / (1 + math.exp(-margin)))


def test_classifier_is_accurate_on_held_out_documents_and_handles_edge_cases(spark):
    rng = random.Random(2)
    rows = [
        (n, (prose if n % 4 else junk)(rng, rng.randint(30, 300))) for n in range(600)
    ]
    edge_cases = [
        *((None, text) for text in EDGE_CASE_TEXTS),
        rows[0],
        (700, prose(rng, 200_000)),
    ]
    docs = documents(spark, rows + edge_cases).withColumns(
        {"score": F.lit("old"), "body": F.lit("mine")}
    )
    noisy_labels = [(None, 1), (301, None), (302, 0), (302, 1), (9999, 0), (0, 0)]
    labels_df = create_labels_df(
        spark, [*((n, int(n % 4 > 0)) for n in range(300)), *noisy_labels]
    )
    model = fit_quality_model(docs, labels_df, max_rows=250)
    refit_model = fit_quality_model(docs.repartition(5), labels_df, max_rows=250)
    assert all(map(np.array_equal, model, refit_model))

    scored = score_quality(docs, model).collect()
    assert len(scored) == len(rows + edge_cases)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    held_out = [row for row in scored if row.doc_id in range(300, 600)]
    assert np.mean([row.predicted == (row.doc_id % 4 > 0) for row in held_out]) > 0.97
    assert len({(row.score, row.body) for row in scored if not row.text}) == 1


def test_score_defaults_to_one_half_without_labels(spark):
    docs = documents(spark, [(1, "some words")])
    model = fit_quality_model(docs, create_labels_df(spark, []))
    assert score_quality(docs, model).first().score == 0.5
    assert score_quality(documents(spark, []), model).collect() == []
