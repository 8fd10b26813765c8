"""Test sequence packing on hand-computed cases, against naive best-fit, and end to end."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from voltrail.llm.packing import assemble_sequences, best_fit, pack_documents

COSTS = {4: 6, 8: 9, 16: 17}


def create_lengths_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, n_tokens long")


def test_best_fit_selects_tightest_bin_and_shrinks_capacities():
    packing = best_fit([12, 9, 6, 5, 1], COSTS)
    assert packing == ([0, 1, 1, 2, 1], [0, 0, 9, 0, 15], [16, 16, 8])


def test_new_bin_uses_capacity_with_lowest_cost_per_token():
    assert best_fit([4] * 4, {4: 6, 8: 9, 16: 40}).capacities == [8, 8]
    assert best_fit([4] * 4, COSTS).capacities == [16]
    assert best_fit([9, 4], {4: 1, 16: 40}).capacities == [16]


@given(st.lists(st.integers(1, 16), max_size=40))
def test_single_capacity_matches_naive_best_fit(lengths):
    lengths = sorted(lengths, reverse=True)
    free_space = []
    bins = []
    for length in lengths:
        if all(space < length for space in free_space):
            free_space.append(16)
        bins.append(
            free_space.index(min(space for space in free_space if space >= length))
        )
        free_space[bins[-1]] -= length
    assert best_fit(lengths, {16: 1}).bins == bins


def test_packs_every_token_exactly_once_with_low_padding(spark):
    rng = random.Random(0)
    rows = [(n, int(rng.lognormvariate(6, 1.1)) + 1) for n in range(6000)]
    rows += [(-1, 8192), (-2, 8193), (-3, 1_000_000), (-4, 0), (-5, None), (None, 70)]
    rows += [(-6, 33)] * 2000
    lengths_df = create_lengths_df(spark, rows).withColumns(
        {"shard": F.lit("mine"), "count": F.lit("mine")}
    )
    pieces = pack_documents(lengths_df, shard_pieces=1500).collect()
    repartitioned_pieces = pack_documents(
        lengths_df.repartition(5), shard_pieces=1500
    ).collect()
    assert Counter(pieces) == Counter(repartitioned_pieces)

    assert Counter(
        (p.doc_id, p.piece_no, p.token_start, p.n_tokens) for p in pieces
    ) == Counter(
        (doc_id, piece_no, start, min((n_tokens or 0) - start, 8192))
        for doc_id, n_tokens in rows
        for piece_no, start in enumerate(range(0, n_tokens or 1, 8192))
    )
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.sequence_offset or 0):
        sequences[piece.sequence_id].append(piece)
    assert sorted(piece.doc_id for piece in sequences.pop(None)) == [-5, -4]
    for sequence in sequences.values():
        ends = [piece.sequence_offset + piece.n_tokens for piece in sequence]
        assert [piece.sequence_offset for piece in sequence] == [0, *ends[:-1]]
        min_capacity = min(
            size for size in (512, 1024, 2048, 4096, 8192) if size >= ends[-1]
        )
        assert {piece.capacity for piece in sequence} == {min_capacity}
    total_capacity = sum(sequence[0].capacity for sequence in sequences.values())
    assert sum(piece.n_tokens for piece in pieces) / total_capacity > 0.99
    assert len({piece.sequence_id >> 32 for piece in pieces if piece.doc_id == -6}) > 3


def test_assemble_sequences_concatenates_and_pads_tokens(spark):
    rows = [(1, list(range(18))), (None, [50]), (3, [])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    pieces_df = pack_documents(encoded_df.withColumn("n_tokens", F.size("ids")), COSTS)
    assert sorted(
        map(tuple, assemble_sequences(pieces_df, encoded_df, pad_id=99).collect())
    ) == [
        (0, list(range(16)), [1], [16]),
        (1, [16, 17, 50, 99], [1, None], [2, 1]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(create_lengths_df(spark, [])).collect() == []
