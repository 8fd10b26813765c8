"""Split texts into independently indexable fragments and find repeated substrings among them.

A window is a substring of the minimum repeat length. Its anchor (minimizer) is the substring with
the smallest hash, so identical windows have the same anchor at the same offset. A fragment is a run
of consecutive windows that share an anchor. Each window belongs to exactly one fragment, and all of
its occurrences are in fragments with that anchor, so indexing only those fragments finds them all.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from voltrail.llm.batches import expand_ranges, lengths_to_offsets
from voltrail.llm.collection_bwt import build_index

_BLOCK_WINDOWS = 1 << 16
_HASH_BASE = 0xD1342543DE82EF95
_POSITION_BITS = np.uint64((1 << 24) - 1)


class Fragment(NamedTuple):
    body: bytes
    anchor_at: int
    occurrences: int


class FragmentSplitter:
    """Splits texts of any length into fragments, one block of windows at a time."""

    def __init__(self, window: int, anchor_length: int) -> None:
        self._window = window
        self._anchor_length = anchor_length
        size = _BLOCK_WINDOWS + window
        self._powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(size, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._inverses *= np.uint64(_HASH_BASE)
        self._positions = np.arange(size, dtype=np.uint64)

    def cut(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield each fragment's start window, end window (exclusive) and anchor offset."""
        data = np.frombuffer(text, np.uint8)
        for block_start in range(0, len(text) - self._window + 1, _BLOCK_WINDOWS):
            minimizers = self._least_anchors(
                data[block_start : block_start + _BLOCK_WINDOWS + self._window - 1]
            )
            run_starts = np.append(
                0, np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
            )
            anchors = (minimizers[run_starts] & _POSITION_BITS) + np.uint64(block_start)
            starts = (run_starts + block_start).tolist()
            yield from zip(
                starts, [*starts[1:], block_start + len(minimizers)], anchors.tolist()
            )

    def _least_anchors(self, data: np.ndarray) -> np.ndarray:
        """Return each window's minimum hash, with its position in the low bits to break ties leftmost."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        hashes = (
            prefix_sums[self._anchor_length :] - prefix_sums[: -self._anchor_length]
        )
        hashes *= self._inverses[: len(hashes)]
        hashes &= ~_POSITION_BITS
        hashes |= self._positions[: len(hashes)]
        span = 1
        num_candidates = self._window - self._anchor_length + 1
        while span < num_candidates:
            step = min(span, num_candidates - span)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span += step
        return hashes


def find_repeated_windows(
    fragments: Sequence[Fragment], window: int, folder: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fragment index, start and exclusive end of each run of repeated windows.

    Fragments are indexed as strings of symbols of up to eight bytes, aligned to their anchors so
    that identical windows split the same way: a partial head symbol, full symbols and a partial
    tail symbol. Index rows that share the full symbols are adjacent and identified by their LCP,
    and the BWT provides the preceding symbol.
    """
    width = min(8, max(1, window // 8))
    padding = np.array([-fragment.anchor_at % width for fragment in fragments])
    lengths = np.array([len(fragment.body) for fragment in fragments])
    offsets = lengths_to_offsets((padding + lengths) // width + 1)
    byte_offsets = offsets[:-1] * width + padding
    alphabet, symbols = _encode_symbols(fragments, byte_offsets, offsets[-1], width)
    index = build_index(symbols, offsets, folder)

    window_counts = lengths - window + 1
    weights = np.zeros(len(symbols) * width, np.uint8)
    capped_occurrences = np.minimum([fragment.occurrences for fragment in fragments], 2)
    weights[expand_ranges(byte_offsets, window_counts)] = np.repeat(
        capped_occurrences, window_counts
    )
    is_repeated = np.zeros(len(weights), bool)
    for head_bytes in range(width):
        num_full_symbols, tail_bytes = divmod(window - head_bytes, width)
        starts = index.suffix * width - head_bytes
        rows = np.flatnonzero(weights.take(starts))
        keys = (
            np.cumsum(index.lcp < num_full_symbols, dtype=np.int32)[rows],
            alphabet[index.bwt[rows]]
            >> np.uint64(8)
            >> np.uint64(8 * (width - head_bytes - 1)),
            alphabet[symbols[index.suffix[rows] + num_full_symbols]]
            & np.uint64((1 << 8 * tail_bytes) - 1),
        )
        is_repeated[starts[rows]] = (
            _sum_weights_by_key(keys, weights[starts[rows]]) >= 2
        )

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    fragment_ids = np.searchsorted(byte_offsets, run_starts, "right") - 1
    return (
        fragment_ids,
        run_starts - byte_offsets[fragment_ids],
        run_ends - byte_offsets[fragment_ids],
    )


def _encode_symbols(
    fragments: Sequence[Fragment],
    byte_offsets: np.ndarray,
    num_symbols: int,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode fragments, returning the alphabet (little-endian integers) and symbol ids."""
    buffer = bytearray(int(num_symbols) * width)
    for fragment, offset in zip(fragments, byte_offsets.tolist()):
        buffer[offset : offset + len(fragment.body)] = fragment.body
    padded = np.zeros((num_symbols, 8), np.uint8)
    padded[:, :width] = np.frombuffer(buffer, np.uint8).reshape(num_symbols, width)
    alphabet, symbols = np.unique(padded.view("<u8").ravel(), return_inverse=True)
    return np.insert(alphabet, 0, 0), symbols.astype(np.int32) + 1


def _sum_weights_by_key(
    keys: tuple[np.ndarray, ...], weights: np.ndarray
) -> np.ndarray:
    """Return the total weight of each item's composite-key group. ``keys[0]`` must be sorted."""
    totals = weights.astype(np.int64)
    equals_next = keys[0][1:] == keys[0][:-1]
    candidates = np.flatnonzero(
        np.append(equals_next, False) | np.append(False, equals_next)
    )
    order = candidates[np.lexsort([key[candidates] for key in reversed(keys)])]
    is_new_group = np.zeros(len(order), bool)
    for key in keys:
        is_new_group[1:] |= np.diff(key[order]) != 0
    group_ids = np.cumsum(is_new_group)
    totals[order] = np.bincount(group_ids, weights[order])[group_ids]
    return totals
