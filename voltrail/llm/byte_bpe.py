"""Byte-level BPE using the tokenizers library: encode text to ids and offsets, and decode it back.

The library operates on characters, so each byte is mapped to a printable character. Encoding splits
a block of texts at guaranteed token boundaries and tokenizes each distinct piece once. Natural text
is repetitive, so this deduplication saves most of the work. Decoding inverts the byte mapping and
concatenates all token bytes before decoding UTF-8, because a character may span several tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import chain
from pathlib import Path
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructType
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from voltrail.llm.batches import (
    SLICE_BYTES,
    build_binary_array,
    bounded_ranges,
    flatten_binary_array,
    lengths_to_offsets,
    split_batches_by_size,
    text_bytes,
)

# Pre-tokenizes into contractions, whitespace, and letter/digit/symbol runs (leading space optional).
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_BLOCK_BYTES = 32 << 20
_PIECES_PER_CALL = 256
_TOKEN_ID_DTYPE = np.dtype("<i4")
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


def byte_characters() -> list[str]:
    """Map each byte to its Latin-1 character if visible, else to the next unused one from U+0100."""
    fallback_chars = map(chr, range(0x100, 0x200))
    return [
        c if c.isprintable() and c != " " else next(fallback_chars)
        for c in map(chr, range(0x100))
    ]


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file. Each line holds a base64 token and its id, which is also its merge rank."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class ByteBpe:
    """Byte-level BPE tokenizer. The vocabulary is broadcast once and needs a token for every byte."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(0x100)):
            raise ValueError("the vocabulary lacks a token for some byte")
        tokenizer = _build_tokenizer(ranks)
        self._definition = spark.sparkContext.broadcast(tokenizer.to_str())
        self._tokens = spark.sparkContext.broadcast(_token_bytes(tokenizer))

    def encode(self, docs: DataFrame, offsets: bool = True) -> DataFrame:
        """Tokenize each row's full ``text`` and return ``doc_id``, ``n_tokens`` and ``ids``.

        If ``offsets`` is set, ``starts`` and ``ends`` give each token's half-open code point range.
        A character split across tokens is included in each of their ranges. No special tokens are
        added. Null text yields no tokens, and invalid UTF-8 is replaced with U+FFFD. ``doc_id`` may
        be null or duplicated, other columns are ignored, and empty input gives an empty result.
        """
        return self._encode(docs, ["ids", "starts", "ends"] if offsets else ["ids"])

    def encode_packed(self, docs: DataFrame) -> DataFrame:
        """Like ``encode``, but return the ids in ``packed_ids`` as little-endian 32-bit integers."""
        return self._encode(docs, ["packed_ids"])

    def count(self, docs: DataFrame) -> DataFrame:
        """Like ``encode``, but return only ``doc_id`` and ``n_tokens``."""
        return self._encode(docs, [])

    def decode_bytes(self, ids: Column | str) -> Column:
        """Decode array or packed ids to bytes. Null input is empty; null or unknown ids give U+FFFD."""
        tokens = self._tokens

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield from _decode_ids(*_flatten_ids(batch), tokens.value)

        return decode(ids)

    def decode(self, ids: Column | str) -> Column:
        """Decode array or packed ids to text. Truncated UTF-8 sequences become U+FFFD."""
        return F.make_valid_utf8(self.decode_bytes(ids).cast("string"))

    def _encode(self, docs: DataFrame, wanted: list[str]) -> DataFrame:
        schema = StructType([docs.schema["doc_id"]]).add("n_tokens", LongType())
        for name in wanted:
            schema.add(
                name, BinaryType() if name == "packed_ids" else ArrayType(IntegerType())
            )
        encode = partial(
            _encode_batches,
            definition=self._definition,
            tokens=self._tokens,
            wanted=wanted,
        )
        texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
        return texts.select("doc_id", text_bytes("text").alias("body")).mapInArrow(
            encode, schema
        )


def _build_tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """Build a tokenizer that merges any pair whose concatenation is a token, at that token's rank."""
    characters = byte_characters()
    token_strings = {
        token: "".join(characters[byte] for byte in token) for token in ranks
    }
    merges = [
        (token_strings[token[:split_at]], token_strings[token[split_at:]])
        for token in sorted(ranks, key=ranks.get)
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    vocabulary = {token_strings[token]: rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    split = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([split, byte_level])
    return tokenizer


def _token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Build the id-to-bytes lookup table, with an extra final entry for unknown ids."""
    char_to_byte = {
        ord(character): byte for byte, character in enumerate(byte_characters())
    }
    vocabulary = tokenizer.get_vocab()
    tokens = [_REPLACEMENT] * (max(vocabulary.values()) + 2)
    for token_string, token_id in vocabulary.items():
        tokens[token_id] = token_string.translate(char_to_byte).encode("latin-1")
    return pa.array(tokens, pa.binary())


def _encode_batches(
    batches: Iterable[pa.RecordBatch],
    definition: Broadcast,
    tokens: Broadcast,
    wanted: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    # Default to single-threaded tokenization, since Spark allocates one core to this task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = None
    token_lengths = np.diff(flatten_binary_array(tokens.value)[1])
    for block in _group_into_blocks(batches):
        tokenizer = tokenizer or Tokenizer.from_str(definition.value)
        pieces = [_split_into_pieces(batch["body"]) for batch in block]
        dict_encoded = pa.chunked_array(
            [batch_pieces.values for batch_pieces in pieces]
        ).dictionary_encode()
        packed_ids = _encode_pieces(
            dict_encoded.chunk(0).dictionary, tokenizer, token_lengths
        )
        for batch, batch_pieces, chunk in zip(
            block, pieces, dict_encoded.chunks, strict=True
        ):
            id_bytes, piece_offsets = flatten_binary_array(
                packed_ids.take(chunk.indices)
            )
            offsets = (
                piece_offsets[batch_pieces.offsets.to_numpy()]
                // _TOKEN_ID_DTYPE.itemsize
            )
            yield _build_result_batch(
                batch, id_bytes.view(_TOKEN_ID_DTYPE), offsets, token_lengths, wanted
            )


def _group_into_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    block, size = [], 0
    for batch in split_batches_by_size(batches, "body"):
        block.append(batch)
        size += batch.nbytes
        if size >= _BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _split_into_pieces(bodies: pa.Array) -> pa.ListArray:
    """Split each text where ``SPLIT_PATTERN`` starts a new match regardless of the wider context.

    These boundaries fall before a space known to be followed by non-whitespace, between an ASCII
    letter and an ASCII non-letter, and before a newline that follows a visible ASCII character.
    """
    data, offsets = flatten_binary_array(bodies)
    is_ascii = data < 0x7F
    is_visible = data > ord(" ")
    is_letter = (data | np.uint8(32)) - np.uint8(ord("a")) < 26
    for lead_byte in _MULTIBYTE_SPACE_LEAD_BYTES:
        is_visible &= data != lead_byte
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_ascii[1:] & ~is_letter[1:]
    is_boundary[1:-1] |= is_ascii[:-1] & is_visible[:-1] & (data[1:] == ord("\n"))
    is_boundary[offsets] = True
    # Append an empty sentinel piece, not part of any text, so Arrow does not drop an empty chunk.
    boundaries = np.append(np.flatnonzero(is_boundary), len(data))
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, offsets), build_binary_array(data, boundaries)
    )


def _encode_pieces(
    pieces: pa.Array, tokenizer: Tokenizer, token_lengths: np.ndarray
) -> pa.Array:
    """Encode each piece to packed ids. Encoding is lossless, so token lengths locate piece ends."""

    def encode_slice(start: int) -> list[int]:
        words = (
            pieces[start : start + _PIECES_PER_CALL]
            .view(pa.string())
            .to_numpy(False)
            .tolist()
        )
        options = {"is_pretokenized": True, "add_special_tokens": False}
        return tokenizer.encode_batch_fast([words], **options)[0].ids

    starts = range(0, len(pieces), _PIECES_PER_CALL)
    ids = np.fromiter(chain.from_iterable(map(encode_slice, starts)), _TOKEN_ID_DTYPE)
    piece_offsets = np.searchsorted(
        lengths_to_offsets(token_lengths[ids]), flatten_binary_array(pieces)[1]
    )
    return build_binary_array(
        ids.view(np.uint8), piece_offsets * _TOKEN_ID_DTYPE.itemsize
    )


def _build_result_batch(
    batch: pa.RecordBatch,
    ids: np.ndarray,
    offsets: np.ndarray,
    token_lengths: np.ndarray,
    wanted: Sequence[str],
) -> pa.RecordBatch:
    columns = {"doc_id": batch["doc_id"], "n_tokens": np.diff(offsets)}
    if "packed_ids" in wanted:
        columns["packed_ids"] = build_binary_array(
            ids.view(np.uint8), offsets * _TOKEN_ID_DTYPE.itemsize
        )
    if "ids" in wanted:
        columns["ids"] = pa.ListArray.from_arrays(offsets, ids)
    if "starts" in wanted:
        data, byte_offsets = flatten_binary_array(batch["body"])
        char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
        token_offsets = lengths_to_offsets(token_lengths[ids])
        doc_starts = np.repeat(char_offsets[byte_offsets[:-1]], np.diff(offsets))
        for name, positions in (
            ("starts", char_offsets[token_offsets[:-1] + 1] - 1),
            ("ends", char_offsets[token_offsets[1:]]),
        ):
            columns[name] = pa.ListArray.from_arrays(
                offsets, (positions - doc_starts).astype(np.int32)
            )
    return pa.record_batch(columns)


def _flatten_ids(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the array or packed ids of all rows, returning the ids and the row offsets."""
    if pa.types.is_list(rows.type):
        lengths = rows.value_lengths().fill_null(0).to_numpy()
        return rows.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(lengths)
    data, offsets = flatten_binary_array(rows)
    if (offsets % _TOKEN_ID_DTYPE.itemsize).any():
        raise ValueError("packed ids have four bytes each")
    return data.view(_TOKEN_ID_DTYPE), offsets // _TOKEN_ID_DTYPE.itemsize


def _decode_ids(
    ids: np.ndarray, offsets: np.ndarray, tokens: pa.Array
) -> Iterator[pa.Array]:
    unknown_id = len(tokens) - 1
    for start, end in bounded_ranges(offsets, SLICE_BYTES // _TOKEN_ID_DTYPE.itemsize):
        slice_ids = ids[offsets[start] : offsets[end]]
        is_known = (slice_ids >= 0) & (slice_ids < unknown_id)
        data, token_offsets = flatten_binary_array(
            tokens.take(np.where(is_known, slice_ids, unknown_id))
        )
        yield build_binary_array(
            data, token_offsets[offsets[start : end + 1] - offsets[start]]
        )
