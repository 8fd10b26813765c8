"""Column-wise Burrows-Wheeler transform (BWT) and LCP array construction for a string collection.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino (2012). Pass ``j`` inserts each string's
suffix of length ``j`` into the sorted suffixes. These are stored in files, which each pass reads
once sequentially while writing the next set. The same scan computes the insert positions and
longest common prefix (LCP) values for the next pass, so suffixes are never compared directly.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np

from voltrail.llm.workspace import resolve_filesystem

START = 0
"""Sentinel that precedes the first symbol of each string. Real symbols are positive."""

CHUNK_ROWS = 1 << 18


class SuffixRows(NamedTuple):
    """Consecutive rows of the suffix array. Ties between equal suffixes are broken by string order."""

    suffix: np.ndarray
    """Start offset of the suffix in the concatenated symbols of all strings."""
    bwt: np.ndarray
    """Symbol preceding the suffix."""
    lcp: np.ndarray
    """Length of the longest common prefix with the previous row."""


class _SuffixColumn(NamedTuple):
    """Suffixes inserted by one pass, in ascending row order."""

    row: np.ndarray
    suffix: np.ndarray
    string_start: np.ndarray
    lcp_above: np.ndarray
    lcp_below: np.ndarray


def build_index(
    symbols: np.ndarray, offsets: np.ndarray, folder: str, chunk_rows: int = CHUNK_ROWS
) -> SuffixRows:
    """Sort the non-empty suffixes of the strings in ``symbols``, delimited by ``offsets``.

    Intermediate files are written to a temporary subfolder of ``folder`` and deleted afterwards.
    """
    num_strings = len(offsets) - 1
    zero_lcp = np.zeros(
        num_strings, np.min_scalar_type(np.diff(offsets).max(initial=0) + 1)
    )
    if not len(symbols):
        return SuffixRows(symbols, symbols, zero_lcp[:0])
    ends = offsets[1:].astype(np.int32)
    column = _SuffixColumn(
        np.arange(num_strings), ends, offsets[:-1], zero_lcp, zero_lcp
    )
    symbol_counts = np.zeros(symbols.max() + 1, np.int32)
    with _PassFiles(
        folder, [ends.dtype, symbols.dtype, zero_lcp.dtype], chunk_rows
    ) as files:
        while len(column.row):
            is_active = column.suffix > column.string_start
            before = np.where(is_active, symbols[column.suffix - 1], START)
            np.add.at(symbol_counts, before[is_active], np.int32(1))
            builder = _NextColumnBuilder(column, before, symbol_counts, num_strings)
            files.rewrite(builder.watch(_merge_column(files.read(), column, before)))
            column = builder.result()
        return SuffixRows(
            *(np.concatenate(parts)[num_strings:] for parts in zip(*files.read()))
        )


def _merge_column(
    chunks: Iterable[SuffixRows], column: _SuffixColumn, before: np.ndarray
) -> Iterator[SuffixRows]:
    """Merge a column into the sorted rows and update the LCP of the row after each insertion."""
    new_rows = SuffixRows(column.suffix, before, column.lcp_above)
    insert_positions = column.row - np.arange(len(column.row))
    num_read = num_inserted = 0
    for chunk in chunks:
        size = len(chunk.bwt)
        insert_slice = slice(
            num_inserted, np.searchsorted(insert_positions, num_read + size)
        )
        rows = column.row[insert_slice] - num_read - num_inserted
        is_old = np.ones(size + len(rows), bool)
        is_old[rows] = False
        merged = SuffixRows(*(np.empty(len(is_old), values.dtype) for values in chunk))
        for target, old_values, new_values in zip(merged, chunk, new_rows):
            target[is_old] = old_values
            target[rows] = new_values[insert_slice]
        merged.lcp[rows + 1] = column.lcp_below[insert_slice]
        yield merged
        num_read, num_inserted = num_read + size, insert_slice.stop
    if num_inserted < len(column.row):
        yield SuffixRows(*(values[num_inserted:] for values in new_rows))


class _NextColumnBuilder:
    """Builds the next column in a single streaming scan of the rows.

    Suffixes with the same first symbol sort by their tails (LF mapping). An extended suffix's rank
    among them is therefore the number of rows above its tail with that BWT symbol. Its LCP with an
    adjacent suffix in that group is one plus the minimum LCP between their two tails.
    """

    def __init__(
        self,
        column: _SuffixColumn,
        before: np.ndarray,
        symbol_counts: np.ndarray,
        num_strings: int,
    ) -> None:
        active_indices = np.flatnonzero(before != START)
        keys = _keys(before[active_indices], column.row[active_indices])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._symbol = before[active_indices[order]]
        self._rests = _SuffixColumn(
            *(values[active_indices[order]] for values in column)
        )
        self._wanted = np.zeros(len(symbol_counts), bool)
        self._wanted[self._symbol] = True
        self._row = (
            np.cumsum(symbol_counts, dtype=np.int32)[self._symbol - 1].astype(np.int64)
            + num_strings
        )
        self._least_above = np.full(len(order), -1)
        self._least_below = np.full(len(order), np.iinfo(np.int32).max)
        self._met_below = np.zeros(len(order), bool)

    def watch(self, chunks: Iterable[SuffixRows]) -> Iterator[SuffixRows]:
        first_row = 0
        for chunk in chunks:
            self._scan(chunk, first_row)
            first_row += len(chunk.bwt)
            yield chunk

    def result(self) -> _SuffixColumn:
        lcp_dtype = self._rests.lcp_above.dtype
        lcp_above = (self._least_above + 1).astype(lcp_dtype)
        lcp_below = np.where(self._met_below, self._least_below + 1, 0).astype(
            lcp_dtype
        )
        return _SuffixColumn(
            self._row,
            self._rests.suffix - 1,
            self._rests.string_start,
            lcp_above,
            lcp_below,
        )

    def _scan(self, chunk: SuffixRows, first_row: int) -> None:
        size = len(chunk.bwt)
        matches = np.flatnonzero(self._wanted.take(chunk.bwt))
        sentinels = [-1, np.iinfo(np.int64).max]
        keys = np.sort(
            np.concatenate([_keys(chunk.bwt[matches], matches + first_row), sentinels])
        )
        positions = np.searchsorted(keys, self._keys)
        self._row += positions - np.searchsorted(keys, _keys(self._symbol, 0))

        key_above = keys[positions - 1]
        key_below = keys[positions + (keys[positions] == self._keys)]
        has_above = key_above >> 32 == self._symbol
        has_below = key_below >> 32 == self._symbol
        start = np.where(has_above, (key_above & 0xFFFFFFFF) + 1 - first_row, 0)
        middle = np.clip(self._rests.row + 1 - first_row, 0, size)
        end = np.where(has_below, (key_below & 0xFFFFFFFF) + 1 - first_row, size)
        range_min = _RangeMinSparseTable(chunk.lcp)
        min_above = range_min.of(start, middle)
        min_below = range_min.of(middle, end)
        self._least_above = np.where(
            has_above, min_above, np.minimum(self._least_above, min_above)
        )
        np.minimum(
            self._least_below, min_below, out=self._least_below, where=~self._met_below
        )
        self._met_below |= has_below


def _keys(symbols: np.ndarray, rows: np.ndarray | int) -> np.ndarray:
    return symbols.astype(np.int64) << 32 | rows


class _RangeMinSparseTable:
    """Sparse table for range minimum queries, precomputed over ranges of power-of-two length."""

    def __init__(self, values: np.ndarray) -> None:
        self._table = np.empty(
            (len(values).bit_length(), len(values) + 1), values.dtype
        )
        self._table[0, :-1] = values
        for level in range(1, len(self._table)):
            half = 1 << level - 1
            count = len(values) - (1 << level) + 1
            prev_level = self._table[level - 1]
            np.minimum(
                prev_level[:count],
                prev_level[half : half + count],
                out=self._table[level, :count],
            )

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return the minimum of each ``[start, end)`` range, or the dtype's maximum if it is empty."""
        length = np.maximum(end - start, 1)
        level = np.frexp(length)[1] - 1
        right_start = start + length - (1 << level)
        minima = np.minimum(self._table[level, start], self._table[level, right_start])
        return np.where(end > start, minima, np.iinfo(minima.dtype).max)


class _PassFiles:
    """Stores the latest pass's rows, one file per array, in a folder unique to this attempt."""

    def __init__(self, parent: str, dtypes: list[np.dtype], chunk_rows: int) -> None:
        self._system, path = resolve_filesystem(parent)
        self._folder = f"{path}/index_{uuid.uuid4().hex}"
        self._types, self._chunk_rows = dtypes, chunk_rows
        self._paths: list[str] = []
        self._rows = 0

    def __enter__(self) -> _PassFiles:
        self._system.create_dir(self._folder)
        return self

    def __exit__(self, *_: object) -> None:
        self._system.delete_dir(self._folder)

    def read(self) -> Iterator[SuffixRows]:
        with ExitStack() as stack:
            sources = [
                stack.enter_context(self._system.open_input_stream(p))
                for p in self._paths
            ]
            for first_row in range(0, self._rows, self._chunk_rows):
                count = min(self._chunk_rows, self._rows - first_row)
                yield SuffixRows._make(
                    np.frombuffer(source.read_buffer(count * dtype.itemsize), dtype)
                    for source, dtype in zip(sources, self._types)
                )

    def rewrite(self, chunks: Iterable[SuffixRows]) -> None:
        paths = [
            f"{self._folder}/{name}_after_{self._rows}" for name in SuffixRows._fields
        ]
        num_rows = 0
        with ExitStack() as stack:
            sinks = [
                stack.enter_context(self._system.open_output_stream(p)) for p in paths
            ]
            for chunk in chunks:
                num_rows += len(chunk.bwt)
                for sink, values in zip(sinks, chunk):
                    sink.write(values)
        for path in self._paths:
            self._system.delete_file(path)
        self._paths, self._rows = paths, num_rows
