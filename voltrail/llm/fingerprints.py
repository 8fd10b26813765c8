"""Document fingerprints for paragraph-level diffs, based on invertible Bloom lookup tables.

Each paragraph's digest is added to one cell in each of three tables. Subtracting two sketches
cancels any number of shared paragraphs. A digest can be recovered from a pure cell (one holding a
single digest), and peeling it from its other cells exposes more (Eppstein et al., 2011). If the
documents differ too much for peeling to finish, they are sketched again with more cells.

A paragraph is a non-blank line with normalized whitespace. Order is ignored, and duplicate
paragraphs within a document count once per occurrence.
"""

from __future__ import annotations

import base64
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StringType, StructType

from voltrail.llm.batches import iter_rows, split_batches_by_size, text_bytes
from voltrail.llm.columns import pack_row
from voltrail.llm.words import mix64

DEFAULT_WIDTH = 8
"""Cells per table in a stored fingerprint, enough to decode about a dozen differences."""

_NUM_TABLES = 3
_COUNT_FIELD = 0
_CHANGES_TYPE = pa.struct(
    {
        "fingerprint": pa.string(),
        "likeness": pa.float64(),
        "removed": pa.list_(pa.int64()),
        "added": pa.list_(pa.int64()),
        "cells": pa.int64(),
    }
)


class Difference(NamedTuple):
    removed: list[int]
    added: list[int]
    cells: int

    def likeness(self, num_paragraphs: int) -> float:
        """Return the Jaccard similarity given the old paragraph count, or 1 if both texts are empty."""
        union_size = num_paragraphs + len(self.added)
        return (num_paragraphs - len(self.removed)) / union_size if union_size else 1.0


def compare_versions(
    docs: DataFrame, *version_cols: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Fingerprint each row's ``text`` and compare it with the texts in ``version_cols``.

    ``text`` is replaced by ``fingerprint``. Each version column becomes a struct of its own
    ``fingerprint``, its Jaccard similarity from 0 to 1 (``likeness``), the digests of the
    ``removed`` and ``added`` paragraphs, and the number of ``cells`` needed to decode them. Other
    columns pass through unchanged.

    Null text is treated as empty. Rows are independent, and empty input gives an empty result.
    """
    if width < 1:
        raise ValueError("width must be positive")
    change_cols = [f"changes_{i}" for i in range(len(version_cols))]
    bodies = [text_bytes(name) for name in ("text", *version_cols)]
    packed = docs.select(pack_row(docs, "text", "fingerprint", *version_cols), *bodies)
    schema = StructType([packed.schema["row"]]).add("fingerprint", StringType())
    for name in change_cols:
        schema.add(name, from_arrow_type(_CHANGES_TYPE))
    compared = packed.toDF("row", "body", *change_cols).mapInArrow(
        partial(_compare_batches, width=width), schema
    )
    renamed_cols = (
        F.col(change).alias(version)
        for change, version in zip(change_cols, version_cols)
    )
    return compared.select("row.*", "fingerprint", *renamed_cols)


def fingerprint_similarity(one: Column | str, other: Column | str) -> Column:
    """Compute the Jaccard similarity of two stored fingerprints without the original texts.

    The result is null if either is null, their sizes differ, or they are too small to decode the
    differences. In those cases, use ``compare_versions`` to compute it from the texts.
    """

    @F.arrow_udf("double")
    def similarity_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(_stored_similarity, left.to_pylist(), right.to_pylist()), pa.float64()
        )

    return similarity_udf(one, other)


def paragraph_digests(body: bytes) -> np.ndarray:
    """Hash each paragraph, seeded by its occurrence index so duplicates get distinct digests."""
    counts = Counter(b" ".join(line.split()) for line in body.split(b"\n"))
    del counts[b""]
    digests = [
        xxhash.xxh3_64_intdigest(text, n)
        for text in counts
        for n in range(counts[text])
    ]
    return np.array(digests, np.uint64).view(np.int64)


def build_sketches(documents: Sequence[np.ndarray], width: int) -> np.ndarray:
    """Build one sketch per document. Each cell holds a count, a digest sum and a check hash sum."""
    sketches = np.zeros((len(documents), _NUM_TABLES * width, 3), np.int64)
    sketch_ids = np.repeat(
        np.arange(len(documents)), [len(digests) for digests in documents]
    )
    _update_sketches(
        sketches,
        sketch_ids,
        np.concatenate(documents),
        np.ones(len(sketch_ids), np.int64),
    )
    return sketches


def peel_sketches(differences: np.ndarray) -> list[Difference | None]:
    """Decode a batch of subtracted sketches, returning None for any that cannot be fully peeled."""
    sketches = differences.copy()
    decoded = [Difference([], [], sketches.shape[1]) for _ in sketches]
    while True:
        sketch_ids, cells = np.nonzero(np.abs(sketches[..., _COUNT_FIELD]) == 1)
        signs, digests, check_hashes = sketches[sketch_ids, cells].T
        pure_indices = np.flatnonzero(
            _check_hash(digests * signs) == check_hashes * signs
        )
        pure_entries = set(
            zip(
                *(
                    values[pure_indices].tolist()
                    for values in (sketch_ids, digests * signs, signs)
                )
            )
        )
        if not pure_entries:
            break
        for sketch_id, digest, sign in pure_entries:
            (
                decoded[sketch_id].removed if sign > 0 else decoded[sketch_id].added
            ).append(digest)
        sketch_ids, digests, signs = np.array(list(pure_entries)).T
        _update_sketches(sketches, sketch_ids, digests, -signs)
    return [
        None if failed else Difference(sorted(removed), sorted(added), cells)
        for (removed, added, cells), failed in zip(decoded, sketches.any(axis=(1, 2)))
    ]


def reconcile(
    old_digests: Sequence[np.ndarray],
    new_digests: Sequence[np.ndarray],
    width: int = DEFAULT_WIDTH,
) -> list[Difference]:
    """Diff each pair of digest sets, retrying at double the width for pairs that fail to decode."""
    results: dict[int, Difference] = {}
    while pending := [i for i in range(len(old_digests)) if i not in results]:
        old, new = (
            build_sketches([side[i] for i in pending], width)
            for side in (old_digests, new_digests)
        )
        results.update(
            (i, diff) for i, diff in zip(pending, peel_sketches(old - new)) if diff
        )
        width *= 2
    return [results[i] for i in range(len(old_digests))]


def _update_sketches(
    sketches: np.ndarray, sketch_ids: np.ndarray, digests: np.ndarray, signs: np.ndarray
) -> None:
    width = sketches.shape[1] // _NUM_TABLES
    fields = signs, digests * signs, _check_hash(digests) * signs
    for table in range(_NUM_TABLES):
        cells = table * width + (mix64(digests + table + 1) % np.uint64(width)).view(
            np.int64
        )
        for field, values in enumerate(fields):
            np.add.at(
                sketches.reshape(-1),
                (sketch_ids * _NUM_TABLES * width + cells) * 3 + field,
                values,
            )


def _check_hash(digests: np.ndarray) -> np.ndarray:
    return mix64(digests).view(np.int64)


def _encode_fingerprints(documents: Sequence[np.ndarray], width: int) -> list[str]:
    return [
        base64.b64encode(sketch).decode()
        for sketch in build_sketches(documents, width).astype("<i8")
    ]


def _stored_similarity(one: str | None, other: str | None) -> float | None:
    if not one or not other or len(one) != len(other):
        return None
    old, new = (
        np.frombuffer(base64.b64decode(x), "<i8").reshape(1, -1, 3)
        for x in (one, other)
    )
    (diff,) = peel_sketches(old - new)
    return diff and diff.likeness(old[..., _COUNT_FIELD].sum() // _NUM_TABLES)


def _compare_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "body"):
        old_digests = [paragraph_digests(body) for (body,) in iter_rows(batch, "body")]
        columns = {
            "row": batch["row"],
            "fingerprint": _encode_fingerprints(old_digests, width),
        }
        for name in batch.schema.names[2:]:
            new_digests = [
                paragraph_digests(body) for (body,) in iter_rows(batch, name)
            ]
            results = zip(
                _encode_fingerprints(new_digests, width),
                reconcile(old_digests, new_digests, width),
                map(len, old_digests),
            )
            changes = [
                (fingerprint, diff.likeness(size), *diff)
                for fingerprint, diff, size in results
            ]
            columns[name] = pa.array(changes, _CHANGES_TYPE)
        yield pa.record_batch(columns)
