"""A column of a token-group matrix: token sets stored as their union plus per-member indices."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from voltrail.llm.batches import lengths_to_offsets

_DENSE_CELLS = 1 << 21


class Link(NamedTuple):
    """A document's result from one similarity search, summarizing all of its matching pairs."""

    node: int
    other: int
    """The smallest document ID in its connected component."""
    n_links: int
    """The number of documents it is similar to."""


class TokenGroup(NamedTuple):
    doc_ids: np.ndarray
    weights: np.ndarray
    """The number of documents each member represents."""
    sizes: np.ndarray
    union: np.ndarray
    """The sorted distinct tokens across all members."""
    places: np.ndarray
    """Each member's tokens as indices into ``union``, concatenated in member order."""

    @classmethod
    def of(
        cls,
        doc_ids: Sequence[int],
        weights: Sequence[int],
        token_sets: Sequence[np.ndarray],
    ) -> TokenGroup:
        union, token_indices = np.unique(
            np.concatenate(token_sets), return_inverse=True
        )
        members = np.array(
            [doc_ids, weights, [len(tokens) for tokens in token_sets]], np.int64
        )
        return cls(*members, union, token_indices)

    def to_bytes(self) -> tuple[bytes, bytes, bytes]:
        """Serialize the group with delta-encoded token indices.

        Near-duplicates have runs of consecutive indices, so the deltas compress well.
        """
        members = np.array([self.doc_ids, self.weights, self.sizes])
        deltas = np.diff(self.places, prepend=0).astype(np.int32)
        return (
            members.tobytes(),
            self.union.tobytes(),
            pa.compress(deltas, "zstd", asbytes=True),
        )

    @classmethod
    def from_bytes(
        cls, members: bytes, union: bytes, compressed_deltas: bytes
    ) -> TokenGroup:
        doc_ids, weights, sizes = np.frombuffer(members, np.int64).reshape(3, -1)
        deltas = np.frombuffer(
            pa.decompress(compressed_deltas, 4 * int(sizes.sum()), "zstd"), np.int32
        )
        return cls(
            doc_ids, weights, sizes, np.frombuffer(union, np.uint64), np.cumsum(deltas)
        )

    def overlap_bounds(self, columns: np.ndarray) -> np.ndarray:
        """Count how many of the tokens in ``union[columns]`` each member contains."""
        column_mask = np.zeros(len(self.union), bool)
        column_mask[columns] = True
        return np.diff(
            lengths_to_offsets(column_mask[self.places])[lengths_to_offsets(self.sizes)]
        )

    def incidence(self, members: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Build the binary incidence matrix of ``members`` by the tokens in ``union[columns]``."""
        column_lookup = np.full(len(self.union), -1)
        column_lookup[columns] = np.arange(len(columns))
        row_lookup = np.full(len(self.sizes), -1)
        row_lookup[members] = np.arange(len(members))
        matrix = np.zeros((len(members) + 1, len(columns) + 1), np.float32)
        matrix[np.repeat(row_lookup, self.sizes), column_lookup[self.places]] = 1
        return matrix[:-1, :-1]


def links_within(group: TokenGroup, threshold: Fraction) -> list[Link]:
    """Link similar members of a group. Only tokens shared by two or more members can overlap."""
    shared_columns = np.flatnonzero(np.bincount(group.places) > 1)
    return _search(group, shared_columns, group, shared_columns, threshold)


def links_between(
    queries: TokenGroup, group: TokenGroup, threshold: Fraction
) -> list[Link]:
    """Link each query to the members of ``group`` that are similar to it."""
    _, query_columns, group_columns = np.intersect1d(
        queries.union, group.union, assume_unique=True, return_indices=True
    )
    return _search(queries, query_columns, group, group_columns, threshold)


def filter_candidate_queries(
    queries: TokenGroup, columns: np.ndarray, group: TokenGroup, threshold: Fraction
) -> np.ndarray:
    """Return the indices of queries whose Jaccard upper bound with ``group`` meets ``threshold``.

    ``columns`` indexes the query tokens that are also in the group's union. The bound holds because
    no member overlaps a query more than the union does, or is below the group's minimum set size.
    """
    max_overlap = queries.overlap_bounds(columns)
    min_union_size = queries.sizes + np.maximum(group.sizes.min() - max_overlap, 0)
    return np.flatnonzero(_meets_threshold(max_overlap, min_union_size, threshold))


def _search(
    queries: TokenGroup,
    query_columns: np.ndarray,
    group: TokenGroup,
    group_columns: np.ndarray,
    threshold: Fraction,
) -> list[Link]:
    query_indices = filter_candidate_queries(queries, query_columns, group, threshold)
    if not len(query_indices):
        return []
    member_indices = filter_candidate_queries(group, group_columns, queries, threshold)
    overlap = np.zeros((len(query_indices), len(member_indices)), np.int64)
    chunk_size = max(_DENSE_CELLS // max(len(query_indices), len(member_indices)), 1)
    for start in range(0, len(group_columns), chunk_size):
        left = queries.incidence(
            query_indices, query_columns[start : start + chunk_size]
        )
        right = group.incidence(
            member_indices, group_columns[start : start + chunk_size]
        )
        overlap += (left @ right.T).astype(np.int64)
    union_size = (
        queries.sizes[query_indices, None] + group.sizes[member_indices] - overlap
    )
    is_similar = _meets_threshold(overlap, union_size, threshold)
    row_ids = queries.doc_ids[query_indices]
    column_ids = group.doc_ids[member_indices]
    is_self_pair = row_ids[:, None] == column_ids
    is_similar &= ~is_self_pair
    link_counts = dict(
        zip(row_ids.tolist(), (is_similar @ group.weights[member_indices]).tolist())
    )
    link_counts |= dict(
        zip(column_ids.tolist(), (queries.weights[query_indices] @ is_similar).tolist())
    )
    components = _bipartite_components(
        is_similar | is_self_pair & is_similar.any(axis=0), row_ids, column_ids
    )
    return [
        Link(doc_id, component[0], link_counts[doc_id])
        for component in components
        for doc_id in component
    ]


def _meets_threshold(
    overlap: np.ndarray, union_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (overlap > 0) & (
        overlap * threshold.denominator >= union_size * threshold.numerator
    )


def _bipartite_components(
    adjacency: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray
) -> Iterator[list[int]]:
    """Yield the sorted IDs of each connected component in the bipartite similarity graph."""
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = [unvisited.argmax()]
        rows = []
        columns = np.zeros(len(column_ids), bool)
        while len(frontier):
            unvisited[frontier] = False
            rows.extend(frontier)
            new_columns = adjacency[frontier].any(axis=0) & ~columns
            columns |= new_columns
            frontier = np.flatnonzero(adjacency[:, new_columns].any(axis=1) & unvisited)
        yield sorted({*row_ids[rows].tolist(), *column_ids[columns].tolist()})
