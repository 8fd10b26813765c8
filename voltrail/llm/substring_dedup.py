"""Exact substring deduplication: remove long byte strings repeated in a corpus (Lee et al., 2022).

A suffix index of the whole corpus does not fit on one machine, and building it column by column
would take one pass per byte of the longest text. Instead, texts are split into short fragments (see
``fragments``), partitioned by anchor, and indexed within each task in collections of bounded size
(see ``collection_bwt``). Only digests are shuffled until the fragments that share an anchor are
known, and duplicate fragments are indexed once with an occurrence count.

An anchor can be skewed, with any number of distinct fragments, such as at the boundary of a common
passage. These fragments are split again around longer anchors. The longest anchor is a full window,
which has exactly one fragment, so every collection stays bounded and no duplicate is missed.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import isqrt
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from voltrail.llm.batches import (
    rows_to_batch,
    iter_text_batches,
    iter_rows,
    split_batches_by_size,
    text_bytes,
)
from voltrail.llm.columns import pack_row
from voltrail.llm.fragments import Fragment, FragmentSplitter, find_repeated_windows
from voltrail.llm.workspace import Workspace
from voltrail.operators.joins import join_summary

_COLLECTION_BYTES = 2 << 20
_TWO_LONGS = "<qq"

# Texts and fragments are each keyed by two longs so that Spark can use hash aggregation.
_TEXT_KEYS = ["text_high", "text_low"]
_FRAGMENT_KEYS = ["high", "low"]
_POSITION_COLUMNS = ["start", "windows", "anchor_at"]


def _long_fields(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.int64()) for name in names]


_PLACEMENTS_SCHEMA = pa.schema(
    _long_fields(
        *_TEXT_KEYS,
        *_FRAGMENT_KEYS,
        "anchor",
        *_POSITION_COLUMNS,
        "times",
        "occurrences",
    )
)
_BODIES_SCHEMA = pa.schema(
    [
        *_long_fields(
            *_FRAGMENT_KEYS, "anchor", "variants", "anchor_at", "occurrences"
        ),
        ("body", pa.binary()),
    ]
)
_RUNS_SCHEMA = pa.schema(_long_fields(*_FRAGMENT_KEYS, "first", "end"))
_RESULT_SCHEMA = pa.schema(
    [
        *_long_fields("n_bytes", "n_removed"),
        ("spans", pa.list_(pa.struct(_long_fields("start", "end")))),
        ("kept_bytes", pa.binary()),
        ("kept_text", pa.string()),
    ]
)


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 400, max_variants: int = 1000
) -> DataFrame:
    """Remove every substring of ``text`` of at least ``min_bytes`` that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries. ``max_variants`` limits the distinct fragments per
    anchor in a task and does not affect the result.

    Every input row is returned with these columns added or replaced:
    ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed byte ranges, end-exclusive),
    ``kept_bytes``, and ``kept_text`` (the remaining bytes decoded, with partial characters dropped).
    Null text is treated as empty. A duplicate row counts as another occurrence, and ``doc_id`` may
    be null or non-unique. Empty input gives an empty result.
    """
    if min_bytes < 1 or max_variants < 1:
        raise ValueError("min_bytes and max_variants must be positive")
    keys = [F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), F.xxhash64("text")]
    texts = docs.select(*keys, pack_row(docs, *_RESULT_SCHEMA.names)).toDF(
        *_TEXT_KEYS, "row"
    )
    body = text_bytes("row.text").alias("body")

    workspace = Workspace(docs.sparkSession, "repeats")
    search = _DuplicateSearch(min_bytes, max_variants, workspace)
    runs = search.repeated_runs(
        texts.select(*_TEXT_KEYS, F.lit(1).alias("occurrences"), body)
    )
    runs_by_text = runs.groupBy(_TEXT_KEYS).agg(
        F.collect_set(F.array("first", "end")).alias("runs")
    )
    texts_with_runs = texts.join(
        workspace.finish(runs_by_text), _TEXT_KEYS, "left"
    ).select("row", "runs")
    schema = from_arrow_schema(_RESULT_SCHEMA).add(texts_with_runs.schema["row"])
    deduplicated_df = texts_with_runs.mapInArrow(
        partial(_remove_spans, window=min_bytes), schema
    )
    return deduplicated_df.select("row.*", *_RESULT_SCHEMA.names)


@dataclass(frozen=True)
class _DuplicateSearch:
    window: int
    max_variants: int
    workspace: Workspace

    def repeated_runs(self, texts: DataFrame, level: int = 0) -> DataFrame:
        """Return each text's runs of repeated windows as half-open ranges ``[first, end)``."""
        anchor_length = self._anchor_lengths()[level]
        locate = partial(
            _locate_fragments, window=self.window, anchor_length=anchor_length
        )
        placements = self.workspace.store(
            texts.mapInArrow(locate, from_arrow_schema(_PLACEMENTS_SCHEMA))
        )
        fragments = self.workspace.store(self._sharing_an_anchor(placements, texts))

        is_skewed = (F.col("variants") > self.max_variants) & F.lit(
            anchor_length < self.window
        )
        runs = self._indexed_runs(fragments.where(~is_skewed))
        skewed_fragments = fragments.where(is_skewed).select(
            *_FRAGMENT_KEYS, "occurrences", "body"
        )
        if not skewed_fragments.isEmpty():
            fragment_texts = skewed_fragments.withColumnsRenamed(
                dict(zip(_FRAGMENT_KEYS, _TEXT_KEYS))
            )
            runs = runs.union(self.repeated_runs(fragment_texts, level + 1))

        # Consecutive copies of a fragment are duplicates in full, so one run covers all of them.
        extra_windows = (F.col("times") - 1) * F.col("windows")
        return placements.join(self.workspace.store(runs), _FRAGMENT_KEYS).select(
            *_TEXT_KEYS,
            (F.col("start") + F.col("first")).alias("first"),
            (F.col("start") + F.col("end") + extra_windows).alias("end"),
        )

    def _anchor_lengths(self) -> list[int]:
        return sorted(
            {
                max(1, self.window // 5),
                self.window - isqrt(self.window) + 1,
                self.window,
            }
        )

    def _sharing_an_anchor(self, placements: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the distinct fragments whose anchor occurs more than once, with their bytes."""
        # Any copy would work, but the choice must be deterministic across task retries.
        tiebreaker = F.xxhash64(*_TEXT_KEYS, "start")
        distinct_fragments = placements.groupBy("anchor", *_FRAGMENT_KEYS).agg(
            F.sum("occurrences").alias("occurrences"),
            *(
                F.min_by(name, tiebreaker).alias(name)
                for name in (*_TEXT_KEYS, *_POSITION_COLUMNS)
            ),
        )
        anchor_counts = distinct_fragments.groupBy("anchor").agg(
            F.count("*").alias("variants"), F.sum("occurrences").alias("total")
        )
        request = F.struct(
            *_FRAGMENT_KEYS, "anchor", "variants", "occurrences", *_POSITION_COLUMNS
        )
        requests = (
            join_summary(
                distinct_fragments, anchor_counts.where(F.col("total") > 1), "anchor"
            )
            .groupBy(_TEXT_KEYS)
            .agg(F.collect_list(request).alias("requests"))
        )
        requested_texts = texts.join(self.workspace.store(requests), _TEXT_KEYS).select(
            "body", "requests"
        )
        fetch = partial(_fetch_bodies, window=self.window)
        return requested_texts.mapInArrow(fetch, from_arrow_schema(_BODIES_SCHEMA))

    def _indexed_runs(self, fragments: DataFrame) -> DataFrame:
        folder = self.workspace.new_folder()
        search = partial(_search_collections, window=self.window, folder=folder)
        partitioned_df = fragments.repartition("anchor").sortWithinPartitions("anchor")
        return partitioned_df.mapInArrow(search, from_arrow_schema(_RUNS_SCHEMA))


def _locate_fragments(
    batches: Iterable[pa.RecordBatch], window: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield fragment positions, collapsing consecutive copies (as in periodic text) into one row."""
    splitter = FragmentSplitter(window, anchor_length)
    for batch in split_batches_by_size(batches, "body"):
        rows = []
        for *text_key, occurrences, body in iter_rows(
            batch, *_TEXT_KEYS, "occurrences", "body"
        ):
            previous = None
            for start, end, anchor_start in splitter.cut(body):
                fragment = body[start : end + window - 1]
                if fragment != previous:
                    digest = struct.unpack(_TWO_LONGS, xxhash.xxh3_128_digest(fragment))
                    anchor_bytes = body[anchor_start : anchor_start + anchor_length]
                    anchor = xxhash.xxh3_64_intdigest(anchor_bytes) >> 1
                    position = start, end - start, anchor_start - start
                    rows.append([*text_key, *digest, anchor, *position, 0, 0])
                    previous, repeat_count = fragment, 0
                repeat_count += 1
                rows[-1][-2:] = repeat_count, repeat_count * occurrences
        yield rows_to_batch(rows, _PLACEMENTS_SCHEMA)


def _fetch_bodies(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "body"):
        texts = batch["body"].to_pylist()
        requests = pa.RecordBatch.from_struct_array(batch["requests"].flatten())
        text_indices = batch["requests"].value_parent_indices().to_pylist()
        bodies = [
            texts[text_index][start : start + num_windows + window - 1]
            for text_index, (start, num_windows) in zip(
                text_indices, iter_rows(requests, "start", "windows")
            )
        ]
        yield requests.append_column("body", pa.array(bodies, pa.binary())).select(
            _BODIES_SCHEMA.names
        )


def _search_collections(
    batches: Iterable[pa.RecordBatch], window: int, folder: str
) -> Iterator[pa.RecordBatch]:
    for collection in _group_into_collections(batches):
        fragment_indices, starts, ends = find_repeated_windows(
            list(collection.values()), window, folder
        )
        digests = [
            pa.array(key_column, pa.int64()).take(fragment_indices)
            for key_column in zip(*collection)
        ]
        yield pa.RecordBatch.from_arrays([*digests, starts, ends], schema=_RUNS_SCHEMA)


def _group_into_collections(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[dict[tuple[int, int], Fragment]]:
    """Yield collections of fragments keyed by digest, keeping each anchor's fragments together."""
    columns = ("anchor", *_FRAGMENT_KEYS, *Fragment._fields)
    rows = (row for batch in batches for row in iter_rows(batch, *columns))
    collection, size_bytes = {}, 0
    for _, anchor_rows in groupby(rows, itemgetter(0)):
        for _, high, low, body, anchor_offset, occurrences in anchor_rows:
            collection[high, low] = Fragment(body, anchor_offset, occurrences)
            size_bytes += len(body)
        if size_bytes >= _COLLECTION_BYTES:
            yield collection
            collection, size_bytes = {}, 0
    if collection:
        yield collection


def _remove_spans(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches):
        rows = []
        for body, runs in iter_rows(batch, "body", "runs"):
            spans = _covered_spans(runs or [], window)
            offsets = [0, *(offset for span in spans for offset in span), len(body)]
            parts = [body[start:end] for start, end in zip(offsets[::2], offsets[1::2])]
            kept_bytes = b"".join(parts)
            kept_text = "".join(part.decode(errors="ignore") for part in parts)
            rows.append(
                (len(body), len(body) - len(kept_bytes), spans, kept_bytes, kept_text)
            )
        yield rows_to_batch(rows, _RESULT_SCHEMA).append_column("row", batch["row"])


def _covered_spans(runs: list[list[int]], window: int) -> list[tuple[int, int]]:
    """Convert disjoint runs of windows to byte ranges, merging overlapping or adjacent ranges."""
    spans: list[tuple[int, int]] = []
    for run_start, run_end in sorted(runs):
        span_start = (
            spans.pop()[0] if spans and run_start <= spans[-1][1] else run_start
        )
        spans.append((span_start, run_end + window - 1))
    return spans
