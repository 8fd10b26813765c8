"""Test sketch subtraction and peeling against exact set differences."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import prose, split_words
from voltrail.llm.fingerprints import (
    compare_versions,
    fingerprint_similarity,
    paragraph_digests,
    peel_sketches,
    reconcile,
    build_sketches,
)

SCHEMA = "doc_id long, text string, other string"
digest_sets = st.sets(
    st.integers(-(2**63), 2**63 - 1) | st.integers(-5, 40), max_size=60
)


def count_paragraphs(text: str | None) -> Counter:
    return Counter(
        filter(None, (tuple(split_words(line)) for line in (text or "").split("\n")))
    )


@settings(deadline=None)
@given(st.lists(st.tuples(digest_sets, digest_sets), min_size=1, max_size=4))
def test_peeling_recovers_exact_set_differences(pairs):
    old_sets, new_sets = (
        [np.array(list(s), np.int64) for s in side] for side in zip(*pairs)
    )
    for (old, new), diff in zip(pairs, reconcile(old_sets, new_sets, width=1)):
        assert (diff.removed, diff.added) == (sorted(old - new), sorted(new - old))


def test_sketch_size_scales_with_diff_size_not_document_size():
    base = np.arange(50_000)
    small_diff, large_diff = reconcile([base, base], [base + 1, base + 1000])
    assert (small_diff.removed, small_diff.added, small_diff.cells) == (
        [0],
        [50_000],
        24,
    )
    assert (
        len(large_diff.removed) == len(large_diff.added) == 1000
        and 2000 < large_diff.cells < 10_000
    )
    assert peel_sketches(
        build_sketches([base], 8) - build_sketches([base + 1000], 8)
    ) == [None]


def test_compare_versions_computes_paragraph_jaccard_similarity(spark):
    long_text = prose(random.Random(0), 150_000)
    texts = [
        None,
        "",
        " \n",
        "a\nb",
        "b\n a \r\n",
        "a\na\nb",
        "A\nb",
        long_text,
        long_text[:-9],
        long_text[:999],
    ]
    rows = [(None, left, right) for left in texts for right in texts]
    docs = spark.createDataFrame(rows + rows[:1], SCHEMA)
    extra_cols = {
        "body": F.col("text"),
        "row": F.col("other"),
        "fingerprint": F.lit("old"),
    }
    compared_df = compare_versions(docs.withColumns(extra_cols), "other")
    similarity_col = fingerprint_similarity("fingerprint", "other.fingerprint")
    results = compared_df.withColumn("stored", similarity_col).collect()

    assert len(results) == len(rows) + 1
    for result in results:
        left, right = count_paragraphs(result.body), count_paragraphs(result.row)
        union = (left | right).total()
        assert result.other.likeness == pytest.approx(
            (left & right).total() / union if union else 1
        )
        assert (result.fingerprint == result.other.fingerprint) == (left == right)
        assert result.stored == (
            result.other.likeness if result.other.cells == 24 else None
        )
        old, new = (
            set(paragraph_digests((t or "").encode()))
            for t in (result.body, result.row)
        )
        assert (set(result.other.removed), set(result.other.added)) == (
            old - new,
            new - old,
        )


def test_empty_input_returns_no_rows(spark):
    assert compare_versions(spark.createDataFrame([], SCHEMA), "other").collect() == []
