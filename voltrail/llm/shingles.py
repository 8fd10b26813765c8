"""Word shingle sets and the signatures used to generate candidates for similarity joins."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voltrail.llm.batches import (
    flatten_binary_array,
    lengths_to_offsets,
    iter_rows,
    split_batches_by_size,
)
from voltrail.llm.words import (
    lower_ascii,
    mix64,
    ngram_hashes,
    sorted_distinct,
    split_words,
)

MAX_RARITY = 1023
"""The rarity score of a shingle whose sketch count is at or below the first quartile."""

_SKETCH_SLOTS = 1 << 20
_SKETCH_STRIPES = 256
_STRIPES_SCHEMA = "stripe long, counts binary"


def shingle_sets(bodies: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted hashes of each text's distinct shingles, ignoring ASCII case.

    A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    data, offsets = flatten_binary_array(bodies)
    words = split_words(lower_ascii(data), offsets)
    shingles = ngram_hashes(words.hashes, width)
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            yield sorted_distinct(shingles[start : end - width + 1])
        else:
            yield ngram_hashes(words.hashes[start:end], max(end - start, 1))


def build_rarity_table(texts: DataFrame, width: int) -> np.ndarray:
    """Build a 2 MB hashed lookup table of shingle rarity scores from the ``body`` column.

    Rarity affects only join performance, never the join result.
    """
    stripes = (
        texts.select("body")
        .mapInArrow(partial(_count_shingles, width=width), _STRIPES_SCHEMA)
        .repartition("stripe")
        .mapInArrow(_sum_stripes, _STRIPES_SCHEMA)
    )
    counts = np.ones((_SKETCH_STRIPES, _SKETCH_SLOTS // _SKETCH_STRIPES))
    for stripe, values in stripes.collect():
        counts[stripe] = np.maximum(np.frombuffer(values, np.float32), 1)
    baseline_count = np.quantile(counts, 0.25)
    return (
        np.ceil(MAX_RARITY * np.minimum(baseline_count / counts, 1))
        .astype(np.uint16)
        .ravel()
    )


def lookup_rarities(shingles: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[_sketch_slots(shingles)]


def signatures(
    shingles: np.ndarray, rarity: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return signatures such that sets with Jaccard similarity >= ``threshold`` share at least one.

    If two such sets differ in at most ``d`` shingles, the hash range is split into more than ``d``
    buckets. The sets then match exactly in all but ``d`` buckets, and so in one of the ``d + 1``
    rarest buckets of each. A bucket holds several shingles, which prevents chance matches between
    unrelated texts regardless of corpus size. The larger set of a pair determines the bucket count.
    """
    if not len(shingles):
        return np.zeros(0, np.int64)
    max_diffs = _max_differences(len(shingles), threshold)
    shingle_sums = lengths_to_offsets(shingles.view(np.int64))
    rarity_sums = lengths_to_offsets(rarity)
    size_bounds = len(shingles), len(shingles) + max_diffs
    min_bits, max_bits = (
        (2 * _max_differences(size, threshold) + 2).bit_length() for size in size_bounds
    )
    signature_arrays = []
    for bits in range(min_bits, max_bits + 1):
        bucket_ids = (shingles >> np.uint64(64 - bits)).view(np.int64)
        offsets = lengths_to_offsets(np.bincount(bucket_ids, minlength=1 << bits))
        starts, ends = offsets[:-1], offsets[1:]
        rarest = (rarity_sums[starts] - rarity_sums[ends]).argsort(kind="stable")[
            : max_diffs + 1
        ]
        bucket_sums = shingle_sums[ends[rarest]] - shingle_sums[starts[rarest]]
        signature_arrays.append(mix64(bucket_sums + rarest + (1 << bits)))
    return np.concatenate(signature_arrays).view(np.int64)


def _max_differences(size: int, threshold: Fraction) -> int:
    return size * (threshold.denominator - threshold.numerator) // threshold.numerator


def _sketch_slots(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & _SKETCH_SLOTS - 1


def _count_shingles(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_SKETCH_SLOTS, np.float32)
    for batch in split_batches_by_size(batches, "body"):
        shingles = np.concatenate(list(shingle_sets(batch["body"], width)))
        np.add.at(counts, _sketch_slots(shingles), np.float32(1))
    yield from _stripe_batches(dict(enumerate(counts.reshape(_SKETCH_STRIPES, -1))))


def _sum_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in split_batches_by_size(batches, "counts"):
        for stripe, counts in iter_rows(batch, "stripe", "counts"):
            totals[stripe] = totals.get(stripe, np.float64(0)) + np.frombuffer(
                counts, np.float32
            )
    yield from _stripe_batches(totals)


def _stripe_batches(stripes: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    nonzero_stripes = {
        key: row.astype(np.float32).tobytes()
        for key, row in stripes.items()
        if row.any()
    }
    if nonzero_stripes:
        yield pa.record_batch(
            {"stripe": list(nonzero_stripes), "counts": list(nonzero_stripes.values())}
        )
