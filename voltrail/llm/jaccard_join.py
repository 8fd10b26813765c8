"""Exact Jaccard self-join on word shingles using a token-group matrix (Li et al., 2021).

1. Documents with identical shingle sets are deduplicated.
2. The rest are partitioned into groups of similar documents. Each is clustered with the most
   typical document it shares a signature with (see ``shingles``), and large clusters are split.
3. The matrix stores each group's union of shingles.
4. A query's overlap with a union is an upper bound on its overlap with every member, so a group is
   scanned only for queries whose bound reaches the threshold (see ``token_groups``).

Queries are shuffled a group at a time, and only to groups they share a signature with. Each group
is first compared with itself and with the head group of its cluster (the ``family`` column). Other
group pairs are compared only where documents remain unconnected, so a cluster of true
near-duplicates is processed in linear time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from voltrail.llm.batches import (
    SLICE_BYTES,
    rows_to_batch,
    iter_rows,
    split_batches_by_size,
    text_bytes,
)
from voltrail.llm.columns import pack_row
from voltrail.llm.components import connected_components
from voltrail.llm.shingles import (
    lookup_rarities,
    build_rarity_table,
    shingle_sets,
    signatures,
)
from voltrail.llm.token_groups import Link, TokenGroup, links_between, links_within
from voltrail.llm.workspace import Workspace
from voltrail.operators.joins import join_summary

_SHINGLES_PER_GROUP_SLOT = 512

_PROFILES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "oddness": pa.int64(),
        "signatures": pa.list_(pa.int64()),
    }
)
_SETS_TYPE = pa.struct(dict.fromkeys(("members", "union", "places"), pa.binary()))
_MATRIX_SCHEMA = pa.schema({"group": pa.int64(), "sets": _SETS_TYPE})
_LINKS_SCHEMA = pa.schema(dict.fromkeys(Link._fields, pa.int64()))


def similarity_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, group_size: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    Two documents are linked when the Jaccard similarity of their sets of ``width``-word shingles is
    at least ``threshold``. ``component_id`` is the minimum ``doc_id`` in the connected component.
    Shingles are compared by 64-bit hashes. ``group_size`` is the approximate maximum number of
    documents per group, with long documents counting as several; it bounds task memory and does
    not affect the result.

    Text that is null or contains no words has no shingles or links. Rows with the same ``doc_id``
    form one node. Rows with a null id have no links and a null component. Other columns are
    ignored, and empty input produces an empty result.
    """
    index = _TokenGroupIndex(docs, width, threshold, group_size)
    members = index.members
    workspace = index.workspace
    head_pairs = members.where(F.col("group") != F.col("head")).select(
        _ordered_pair("group", "head")
    )
    links = index.search_within().union(index.search_between(head_pairs.distinct()))
    components = connected_components(links, workspace)
    pairs = _unresolved_group_pairs(
        index.shared, members, components, workspace
    ).subtract(head_pairs)
    links = index.search_between(workspace.store(pairs)).drop("n_links")
    return workspace.finish(index.components(components.union(links)))


def similarity_join(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, group_size: int = 1024
) -> DataFrame:
    """Return the ``similarity_components`` columns plus ``n_links``, each document's link count.

    Counting requires comparing all groups that share a signature, so a cluster of ``g`` groups
    costs ``g * g / 2`` searches. Rows are deduplicated by ``doc_id``, keeping the text that sorts
    first.
    """
    index = _TokenGroupIndex(
        _deduplicate_by_id(docs, docs), width, threshold, group_size
    )
    group_postings = (
        index.shared.join(index.members, "doc_id")
        .select("signature", "group")
        .distinct()
    )
    candidates = (
        group_postings.toDF("signature", "asking")
        .join(group_postings, "signature")
        .where("asking < group")
    )
    pairs = index.workspace.store(candidates.drop("signature").distinct())
    links = index.workspace.store(
        index.search_within().union(index.search_between(pairs))
    )
    duplicate_links = index.copies.select("original", F.lit(1).alias("n_links"))
    link_counts = (
        duplicate_links.union(links.drop("other"))
        .groupBy("original")
        .agg(F.sum("n_links"))
    )
    labelled = (
        index.components(links.drop("n_links"))
        .join(index.copies, "doc_id", "left")
        .withColumn("original", F.coalesce("original", "doc_id"))
    )
    with_counts = join_summary(
        labelled, link_counts.toDF("original", "n_links"), "original", "left"
    )
    return index.workspace.finish(with_counts.drop("original").fillna({"n_links": 0}))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each component, preserving all columns.

    If that id is duplicated, the row whose text sorts first is kept. All null-id rows are kept.
    """
    components = similarity_components(docs, width, threshold)
    duplicates = components.where(F.col("doc_id") != F.col("component_id"))
    retained = docs.select("doc_id", pack_row(docs)).join(
        duplicates, "doc_id", "left_anti"
    )
    return _deduplicate_by_id(retained.select("row.*"), components)


class _TokenGroupIndex:
    """The token-group matrix for a set of documents, and the tables used to build it."""

    def __init__(
        self, docs: DataFrame, width: int, threshold: float, group_size: int
    ) -> None:
        if width < 1 or group_size < 1 or not 0.01 <= threshold <= 1:
            raise ValueError(
                "width and group_size must be positive, and threshold from 0.01 to 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self.workspace = Workspace(docs.sparkSession, "jaccard")
        store = self.workspace.store
        texts = docs.select(
            F.col("doc_id").cast("long"), text_bytes("text").alias("body")
        )

        rarity_table = docs.sparkSession.sparkContext.broadcast(
            build_rarity_table(texts, width)
        )
        build_profiles = partial(
            _profiles, width=width, threshold=self._threshold, table=rarity_table
        )
        self._profiles = store(
            texts.mapInArrow(build_profiles, from_arrow_schema(_PROFILES_SCHEMA))
        )
        rarity_table.unpersist()
        linkable = self._profiles.where(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        duplicates = store(_find_exact_duplicates(linkable))
        self.copies = duplicates.drop("digest")

        self.shared = store(
            _shared_signatures(linkable.join(duplicates, ["doc_id", "digest"], "anti"))
        )
        self.members = store(_assign_groups(self.shared, linkable, group_size))
        self._matrix = store(
            _token_group_matrix(texts, self.members, self.copies, width)
        )

    def search_within(self) -> DataFrame:
        return self._search(self._matrix)

    def search_between(self, pairs: DataFrame) -> DataFrame:
        queries = self._matrix.toDF("asking", "queries")
        return self._search(pairs.join(queries, "asking").join(self._matrix, "group"))

    def components(self, links: DataFrame) -> DataFrame:
        components = connected_components(links.union(self.copies), self.workspace)
        return _with_component_id(
            self._profiles.select("doc_id", "n_shingles"), components
        )

    def _search(self, groups: DataFrame) -> DataFrame:
        find_links = partial(_find_links, threshold=self._threshold)
        return groups.mapInArrow(find_links, from_arrow_schema(_LINKS_SCHEMA))


def _deduplicate_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """For each ``doc_id`` duplicated in ``ids``, keep only the row whose text sorts first."""
    duplicate_ids = (
        ids.groupBy("doc_id").count().where("doc_id IS NOT NULL AND count > 1")
    )
    if not duplicate_ids.count():
        return docs
    rows = docs.select("doc_id", pack_row(docs))
    min_text_row = F.min_by("row", text_bytes("row.text"))
    deduplicated = (
        rows.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(min_text_row)
    )
    return (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def _find_exact_duplicates(profiles: DataFrame) -> DataFrame:
    """Map each exact duplicate to its ``original``, the minimum id with the same shingle set."""
    duplicate_digests = (
        profiles.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last"))
        .where("original < last")
    )
    duplicates = join_summary(profiles, duplicate_digests, "digest").where(
        "doc_id != original"
    )
    return duplicates.select("doc_id", "digest", "original")


def _shared_signatures(profiles: DataFrame) -> DataFrame:
    """Return ``(signature, doc_id)`` postings for signatures shared by multiple documents."""
    postings = profiles.select(F.explode("signatures").alias("signature"), "doc_id")
    shared_keys = (
        postings.groupBy("signature").count().where(F.col("count") > 1).drop("count")
    )
    return join_summary(postings, shared_keys.hint("shuffle_hash"), "signature")


def _assign_groups(
    postings: DataFrame, profiles: DataFrame, group_size: int
) -> DataFrame:
    """Assign each document with a shared signature a ``group`` and its cluster's ``head`` group."""
    slots = F.greatest(F.col("n_shingles") / _SHINGLES_PER_GROUP_SLOT, F.lit(1))
    doc_stats = profiles.groupBy("doc_id").agg(
        F.min("oddness").alias("oddness"), F.max(slots).alias("seats")
    )
    representatives = (
        postings.join(doc_stats, "doc_id")
        .groupBy("signature")
        .agg(F.min("oddness").alias("hub"))
    )
    with_representatives = join_summary(postings, representatives, "signature")
    clusters = with_representatives.groupBy("doc_id").agg(F.min("hub").alias("family"))
    members = clusters.join(doc_stats, "doc_id")
    group_counts = members.groupBy("family").agg(
        F.ceil(F.sum("seats") / group_size).alias("groups")
    )
    is_representative = F.col("oddness") == F.col("family")
    bucket = F.when(is_representative, 0).otherwise(
        F.pmod(F.xxhash64("doc_id"), "groups")
    )
    return join_summary(members, group_counts, "family").select(
        "doc_id",
        F.xxhash64("family", bucket).alias("group"),
        F.xxhash64("family", F.lit(0).cast("long")).alias("head"),
    )


def _token_group_matrix(
    texts: DataFrame, members: DataFrame, duplicates: DataFrame, width: int
) -> DataFrame:
    duplicate_counts = duplicates.groupBy(F.col("original").alias("doc_id")).count()
    weight = (F.zeroifnull("count") + 1).alias("weight")
    weighted = members.join(duplicate_counts, "doc_id", "left").select(
        "doc_id", "group", weight
    )
    partitioned = texts.join(weighted, "doc_id").repartition("group")
    build_groups = partial(_build_groups, width=width)
    return partitioned.sortWithinPartitions("group").mapInArrow(
        build_groups, from_arrow_schema(_MATRIX_SCHEMA)
    )


def _unresolved_group_pairs(
    postings: DataFrame, members: DataFrame, components: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return group pairs whose documents share a signature but are not yet known to be connected.

    Only documents outside a signature's largest component generate candidate pairs.
    """
    labelled = postings.join(_with_component_id(members, components), "doc_id")
    group_postings = workspace.store(
        labelled.select("signature", "group", "component_id").distinct()
    )
    group_counts = group_postings.groupBy("signature", "component_id").count()
    largest = group_counts.groupBy("signature").agg(
        F.max(F.struct("count", "component_id")).alias("top")
    )
    query_groups = (
        join_summary(group_postings, largest, "signature")
        .where(F.col("component_id") != F.col("top.component_id"))
        .select("signature", F.col("group").alias("asking"))
    )
    candidates = query_groups.distinct().join(
        group_postings.select("signature", "group").distinct(), "signature"
    )
    return candidates.where(F.col("asking") != F.col("group")).select(
        _ordered_pair("asking", "group")
    )


def _ordered_pair(left: str, right: str) -> list[Column]:
    return [
        F.least(left, right).alias("asking"),
        F.greatest(left, right).alias("group"),
    ]


def _with_component_id(docs: DataFrame, components: DataFrame) -> DataFrame:
    labels = components.toDF("doc_id", "component_id")
    component_id = F.coalesce("component_id", "doc_id")
    return docs.join(labels, "doc_id", "left").withColumn("component_id", component_id)


def _profiles(
    batches: Iterable[pa.RecordBatch], width: int, threshold: Fraction, table: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Compute each document's shingle count, digest, sort key and signatures.

    The key, ``oddness``, orders sets by mean rarity so the source of many near-duplicates is first.
    """
    for batch in split_batches_by_size(batches, "body"):
        rows, doc_ids = [], batch["doc_id"].to_pylist()
        for doc_id, shingles in zip(doc_ids, shingle_sets(batch["body"], width)):
            rarities = lookup_rarities(shingles, table.value)
            digest = xxhash.xxh3_128_digest(shingles)
            mean_rarity = 32 * int(rarities.sum()) // max(len(shingles), 1)
            sort_key = mean_rarity << 48 | int.from_bytes(digest[:6])
            doc_signatures = signatures(shingles, rarities, threshold)
            rows.append((doc_id, len(shingles), digest, sort_key, doc_signatures))
        yield rows_to_batch(rows, _PROFILES_SCHEMA)


def _build_groups(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    members = (
        (*keys, shingles)
        for batch in split_batches_by_size(batches, "body")
        for keys, shingles in zip(
            iter_rows(batch, "group", "doc_id", "weight"),
            shingle_sets(batch["body"], width),
        )
    )
    rows, buffered_bytes = [], 0
    for group, group_members in groupby(members, itemgetter(0)):
        distinct_members = {
            (doc_id, xxhash.xxh3_64_digest(shingles)): (doc_id, weight, shingles)
            for _, doc_id, weight, shingles in group_members
        }
        buffers = TokenGroup.of(*zip(*distinct_members.values())).to_bytes()
        rows.append((group, buffers))
        buffered_bytes += sum(map(len, buffers))
        if buffered_bytes >= SLICE_BYTES:
            yield rows_to_batch(rows, _MATRIX_SCHEMA)
            rows, buffered_bytes = [], 0
    yield rows_to_batch(rows, _MATRIX_SCHEMA)


def _find_links(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Match each group against its row's ``queries``, or against itself without that column."""
    for batch in batches:
        links = []
        for row in batch.to_pylist():
            group = TokenGroup.from_bytes(**row["sets"])
            if "queries" in row:
                links += links_between(
                    TokenGroup.from_bytes(**row["queries"]), group, threshold
                )
            else:
                links += links_within(group, threshold)
        yield rows_to_batch(links, _LINKS_SCHEMA)
