"""Vectorised tokenisation and 64-bit hashing of words and word n-grams for batches of texts.

Words are delimited by ASCII whitespace: space and the controls from tab to carriage return.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from voltrail.llm.batches import expand_ranges, lengths_to_offsets

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """A tokenised batch of texts. The words of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values.astype(np.uint64) + _ODD_MULTIPLIER
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data | (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Tokenise the texts delimited by ``offsets`` in ``data`` and hash each word."""
    is_word_byte = (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    return Words(
        _hash_ranges(data, starts, lengths), lengths, np.searchsorted(starts, offsets)
    )


def ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash for each sliding window of ``width`` consecutive words."""
    num_ngrams = max(len(word_hashes) - width + 1, 0)
    combined = word_hashes[:num_ngrams]
    for offset in range(1, width):
        combined = (
            combined * _ODD_MULTIPLIER + word_hashes[offset : offset + num_ngrams]
        )
    return mix64(combined)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate like ``np.unique``, but several times faster on short hash arrays."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def _hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte range in 8-byte blocks. Most words fit in a single block."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(
        blocks[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_word_idx = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, tail_counts)
    offsets = 8 * expand_ranges(1, tail_counts)
    tail_blocks = (
        blocks[starts[word_idx] + offsets]
        & _LOW_BYTES[np.minimum(lengths[word_idx] - offsets, 8)]
    )
    hashes[long_word_idx] += np.add.reduceat(
        mix64(tail_blocks ^ mix64(offsets)), lengths_to_offsets(tail_counts)[:-1]
    )
    return mix64(hashes)
