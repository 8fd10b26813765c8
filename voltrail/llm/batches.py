"""Convert text data between Spark, Arrow and NumPy in batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 19


def text_bytes(column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``flatten_binary_array``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def bounded_ranges(offsets: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Group values into index ranges of about ``target_size`` items, never splitting a value."""
    start_indices = np.flatnonzero(np.diff(offsets[:-1] // target_size, prepend=-1))
    return pairwise([*start_indices.tolist(), len(offsets) - 1])


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` bytes of ``column`` data each."""
    for batch in batches:
        for start, end in bounded_ranges(
            flatten_binary_array(batch[column])[1], target_bytes
        ):
            yield batch.slice(start, end - start)


def iter_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``row.text`` as a binary ``body`` column (empty if null) and split batches by size."""
    batches_with_body = (
        batch.append_column(
            "body", batch["row"].field("text").cast(pa.binary()).fill_null(b"")
        )
        for batch in batches
    )
    return split_batches_by_size(batches_with_body, "body")


def iter_rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    return zip(*(batch[name].to_pylist() for name in columns))


def rows_to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Expand the ranges ``[start, start + length)`` into one concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
