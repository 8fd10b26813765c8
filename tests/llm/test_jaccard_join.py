"""Test the Jaccard similarity join and its helpers against a brute-force reference."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import documents, apply_random_edits, prose, split_words
from voltrail.llm.components import connected_components
from voltrail.llm.jaccard_join import (
    drop_near_duplicates,
    similarity_components,
    similarity_join,
)
from voltrail.llm.shingles import signatures
from voltrail.llm.token_groups import (
    TokenGroup,
    links_between,
    links_within,
    filter_candidate_queries,
)
from voltrail.llm.words import mix64
from voltrail.llm.workspace import Workspace


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force(rows, width: int, threshold_pct: int) -> list[tuple]:
    shingle_sets = [(doc_id, get_shingles(text, width)) for doc_id, text in rows]
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, a), (id_b, b) in combinations(shingle_sets, 2):
        if (
            None not in (id_a, id_b)
            and a
            and 100 * len(a & b) >= threshold_pct * len(a | b)
        ):
            low, high = sorted((labels[id_a], labels[id_b]))
            labels = {
                key: low if value == high else value for key, value in labels.items()
            }
    return sorted(
        ((doc_id, len(s), labels[doc_id]) for doc_id, s in shingle_sets), key=repr
    )


def tokens(*ranges: range) -> np.ndarray:
    return np.sort(
        mix64(np.array([value for values in ranges for value in values], np.int64))
    )


def corpus() -> list[tuple]:
    rng = random.Random(3)
    passage = prose(rng, 60)
    texts = [f"{passage} {prose(rng, rng.randrange(12))}" for _ in range(40)]
    for size in (12, 70, 140, 290, 3000):
        base = mutated = prose(rng, size)
        texts += [
            apply_random_edits(rng, base, rng.randrange(size // 25 + 2))
            for _ in range(16)
        ]
        texts += [
            base[: len(base) * prefix_pct // 100] for prefix_pct in (79, 81, 89, 91)
        ]
        texts += [
            mutated := apply_random_edits(rng, mutated, size // 70 + 1)
            for _ in range(8)
        ]
    texts += [
        None,
        "",
        " \t\n",
        "",
        "One",
        "oNE\n",
        "one two",
        "ONE\x0btwo",
        "É a b",
        "é a b",
    ]
    texts += [
        "a b c",
        "a b c",
        "x" * 5000 + "y",
        "x" * 5000 + "z",
        "echo " * 9000,
        "echo " * 9,
    ]
    rng.shuffle(texts)
    rows = [(7 * i - 300, text) for i, text in enumerate(texts)]
    return [*rows, rows[0], (None, passage), (None, None), (rows[5][0], rows[9][1])]


@pytest.mark.parametrize(
    ("width", "percent", "group_size"), [(3, 90, 1024), (5, 80, 3)]
)
def test_components_match_brute_force(spark, width, percent, group_size):
    rows = corpus()
    result_df = similarity_components(
        documents(spark, rows), width, percent / 100, group_size
    )
    assert sorted(map(tuple, result_df.collect()), key=repr) == brute_force(
        rows, width, percent
    )


def test_link_counts_match_brute_force(spark):
    *rows, duplicate_row, null_id_row, _, _ = corpus()
    shingle_sets = {doc_id: get_shingles(text, 3) for doc_id, text in rows}
    link_counts = Counter(
        doc_id
        for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2)
        if a and 10 * len(a & b) >= 9 * len(a | b)
        for doc_id in (id_a, id_b)
    )
    result_df = similarity_join(
        documents(spark, [*rows, duplicate_row, null_id_row]), 3, 0.9, group_size=4
    )
    expected = [
        (*row, link_counts[row[0]]) for row in brute_force([*rows, null_id_row], 3, 90)
    ]
    assert sorted(map(tuple, result_df.collect()), key=repr) == expected


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 700),
    st.sampled_from([30, 80, 90, 100]),
    st.floats(0, 1),
    st.integers(0, 99),
)
def test_sets_at_threshold_share_a_signature(
    overlap_size, percent, left_fraction, seed
):
    diff_size = overlap_size * (100 - percent) // percent
    n_left_only = round(diff_size * left_fraction)
    start = seed * 10_000
    overlap = range(start, start + overlap_size)
    pair = tokens(overlap, range(-n_left_only, 0)), tokens(
        overlap, range(-diff_size, -n_left_only)
    )
    left_signatures, right_signatures = (
        set(signatures(s, (s % 5).astype(np.uint16), Fraction(percent, 100)))
        for s in pair
    )
    assert left_signatures & right_signatures


def test_candidate_queries_are_pruned_by_group_union():
    group = TokenGroup.of([1, 2], [3, 1], [tokens(range(10)), tokens(range(10, 20))])
    sets = [
        tokens(range(9)),
        tokens(range(5, 15)),
        tokens(range(15, 25)),
        tokens(range(3)),
    ]
    queries = TokenGroup.from_bytes(
        *TokenGroup.of([11, 12, 13, 14], [1] * 4, sets).to_bytes()
    )
    shared_indices = np.flatnonzero(np.isin(queries.union, group.union))
    assert filter_candidate_queries(
        queries, shared_indices, group, Fraction(9, 10)
    ).tolist() == [0, 1]
    assert links_between(queries, group, Fraction(9, 10)) == [(1, 1, 1), (11, 1, 3)]


def test_near_duplicate_group_emits_one_link_per_document():
    sets = [tokens(range(100), range(100 + i, 101 + i)) for i in range(200)]
    links = links_within(TokenGroup.of(range(200), [1] * 200, sets), Fraction(9, 10))
    assert links == [(doc_id, 0, 199) for doc_id in range(200)]


def test_connected_components_labels_long_chains_with_min_node_id(spark):
    nodes = random.Random(0).sample(range(200), 200)
    edges = [edge for i, edge in enumerate(zip(nodes, nodes[1:])) if i != 99]
    edges_df = spark.createDataFrame(
        [*edges, (5, 5), edges[0]], "node long, other long"
    )
    labels = dict(connected_components(edges_df, Workspace(spark, "stars")).collect())
    chains = nodes[:100], nodes[100:]
    assert labels == {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [(2, "a b"), (1, "A b"), (1, "A b"), (3, None), (4, None), (None, "a b")]
    extra_cols = {
        name: F.lit("mine") for name in ("component_id", "body", "row", "count")
    }
    deduped_df = drop_near_duplicates(documents(spark, rows).withColumns(extra_cols))
    expected = [(*row, *["mine"] * 4) for row in rows[2:]]
    assert sorted(map(tuple, deduped_df.collect()), key=repr) == expected


def test_empty_input_returns_no_rows(spark):
    assert similarity_components(documents(spark, [])).collect() == []
