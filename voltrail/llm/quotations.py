"""Reconstruct conversation threads from the quoted text in email and forum messages.

Replies quote the text they respond to. Each message is parsed into unquoted text and nested quote
levels, and every sentence is normalized and hashed so that line wrapping does not affect matching.
A quoted sentence is joined to the latest earlier message in the channel that contains it unquoted,
and counts as a vote for that message as the parent. Traversing the parent links gives each
message its conversation and turn.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from voltrail.llm.batches import rows_to_batch, split_batches_by_size, text_bytes
from voltrail.llm.columns import pack_row
from voltrail.llm.workspace import Workspace

_QUOTE_MARKS = re.compile(r"(?:[ \t]*>)+")
_ATTRIBUTION = re.compile(
    r".*\b(?:wrote|writes|said|a écrit|schrieb\b.*|escribió) ?:\s*"
)
_FORWARD_RULE = re.compile(r"\s*-{2,} ?Original Message ?-{2,}\s*", re.IGNORECASE)
_FORWARD_HEADER = re.compile(r"\s*(?:From|Sent|Date|To|Cc|Subject):")
_SENTENCE_END = re.compile(r"(?<=[.!?]) |(?<=[。！？])")
_MAX_ATTRIBUTION_CHARS = 200

# To limit skew from very common sentences, partition by slices of 2**_SLICE_BITS message numbers.
_SLICE_BITS = 12

_MESSAGE_KEYS = ["key", "message_no"]
_ADDED_COLUMNS = (
    "conversation_no",
    "turn",
    "parent_no",
    "text",
    "n_quoted",
    "n_traced",
)
_PASSAGE_TYPE = pa.struct(
    {"digest": pa.int64(), "level": pa.int32(), "chars": pa.int64()}
)
_PARSED_SCHEMA = pa.schema({"text": pa.string(), "passages": pa.list_(_PASSAGE_TYPE)})


class Passage(NamedTuple):
    digest: int
    level: int
    """Quote depth: 0 for unquoted text, 1 for a direct quote, 2 for a nested quote, and so on."""
    chars: int


def link_quotations(messages: DataFrame) -> DataFrame:
    """Thread ``(channel, message_no, text)`` rows into conversations and strip their quoted text.

    A channel is a mailing list, forum topic or mailbox whose message numbers ascend in send order.
    Every input row is returned with these columns added or replaced:
    ``conversation_no``, the root message's number; ``turn``, the reply depth from the root;
    ``parent_no``; ``text``, the unquoted text; ``n_quoted``, the count of distinct quoted sentences;
    and ``n_traced``, how many were matched to a source. Replies to the same message share a turn.

    The parent is the source of the most quoted characters at the outermost matched quote level,
    with ties going to the later message. Null text is treated as empty and starts a conversation.
    Null is a valid channel. Rows with the same channel and number count as one message, and rows
    with a null number belong to no conversation. Empty input gives an empty result.
    """
    workspace = Workspace(messages.sparkSession, "quotations")
    packed_df = messages.select(
        pack_row(messages, *_ADDED_COLUMNS), text_bytes("text").alias("body")
    )
    parsed_df = packed_df.mapInArrow(
        _parse_batches, from_arrow_schema(_PARSED_SCHEMA).add(packed_df.schema["row"])
    )
    key_columns = {
        "key": F.struct("row.channel"),
        "message_no": F.col("row.message_no").cast("long"),
    }
    parsed_df = workspace.store(parsed_df.withColumns(key_columns))

    numbered_df = parsed_df.where(F.col("message_no").isNotNull()).select(
        *_MESSAGE_KEYS, "passages"
    )
    parents = workspace.store(
        _select_parents_by_vote(_resolve_quote_sources(numbered_df, workspace))
    )
    linked_df = parsed_df.join(
        _with_roots(parents, workspace), _MESSAGE_KEYS, "left"
    ).select(
        "row.*",
        F.coalesce("root", "message_no").alias("conversation_no"),
        F.coalesce("depth", F.col("message_no") * 0).alias("turn"),
        "parent_no",
        "text",
        F.size(F.array_remove("passages.level", 0)).cast("long").alias("n_quoted"),
        F.coalesce("n_traced", F.lit(0)).alias("n_traced"),
    )
    return workspace.finish(linked_df)


def parse_message(text: str) -> tuple[str, list[Passage]]:
    """Return a message's unquoted text and its distinct unquoted and quoted sentences.

    A sentence quoted at several levels is reported at the outermost one.
    """
    lines = _drop_attributions(list(_parse_quote_levels(text)))
    unquoted_blocks, passages = [], {}
    for level, block in groupby(lines, itemgetter(0)):
        block = [line for _, line in block]
        if not level and any(map(str.strip, block)):
            unquoted_blocks.append("\n".join(block).strip("\n"))
        for sentence in _split_sentences(block):
            digest = xxhash.xxh3_64_intdigest(sentence.encode()) >> 1
            passage = Passage(digest, level, len(sentence))
            passages[digest, level > 0] = min(
                passages.get((digest, level > 0), passage), passage
            )
    return "\n\n".join(unquoted_blocks), list(passages.values())


def _parse_quote_levels(text: str) -> Iterator[tuple[int, str]]:
    """Yield each line with its quote level.

    Quote markers in code fences are ignored. Text below an "Original Message" separator is quoted.
    """
    forward_depth = 0
    in_code = False
    in_headers = False
    for line in text.replace("\r\n", "\n").split("\n"):
        in_code ^= line.startswith("```")
        markers = None if in_code else _QUOTE_MARKS.match(line)
        level, line = (
            (markers[0].count(">"), line[markers.end() :]) if markers else (0, line)
        )
        if not in_code and _FORWARD_RULE.fullmatch(line):
            forward_depth = forward_depth + (not level)
            in_headers = True
        elif not (in_headers := in_headers and bool(_FORWARD_HEADER.match(line))):
            yield level + forward_depth, line


def _drop_attributions(lines: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """Drop attribution lines such as "Kim wrote:" that precede a deeper quote level."""
    filtered_lines, next_level = [], 0
    for level, line in reversed(lines):
        is_candidate = next_level > level and len(line) <= _MAX_ATTRIBUTION_CHARS
        if not (is_candidate and _ATTRIBUTION.fullmatch(line)):
            filtered_lines.append((level, line))
        next_level = level if line.strip() else next_level
    return filtered_lines[::-1]


def _split_sentences(lines: list[str]) -> Iterator[str]:
    """Yield the sentences of each paragraph, normalizing case, whitespace and line breaks."""
    for _, paragraph in groupby(lines, lambda line: bool(line.strip())):
        words = unicodedata.normalize("NFKC", " ".join(paragraph)).casefold().split()
        yield from filter(None, map(str.strip, _SENTENCE_END.split(" ".join(words))))


def _parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "body"):
        rows = [
            parse_message(body.decode(errors="replace"))
            for body in batch["body"].to_pylist()
        ]
        yield rows_to_batch(rows, _PARSED_SCHEMA).append_column("row", batch["row"])


def _resolve_quote_sources(messages: DataFrame, workspace: Workspace) -> DataFrame:
    """Match each quoted sentence to its ``source``, the latest earlier message with it unquoted.

    Search the quote's own slice first, then fall back to one aggregated row per earlier slice. Most
    channels have a single slice, so their sentences are shuffled only once.
    """
    sliced_df = messages.withColumn("slice", F.shiftright("message_no", _SLICE_BITS))
    channels = sliced_df.groupBy("key").agg(
        (F.min("slice") < F.max("slice")).alias("is_long")
    )
    multi_slice_channels = workspace.store(channels.where("is_long"))
    sentence_columns = [*_MESSAGE_KEYS, "slice", F.inline("passages")]
    slice_keys = ["digest", "key", "slice"]
    source_message_no = F.when(F.col("level") == 0, F.col("message_no"))
    preceding_rows = Window.unboundedPreceding, -1
    slice_window = (
        Window.partitionBy(slice_keys)
        .orderBy("message_no", F.desc("level"))
        .rowsBetween(*preceding_rows)
    )
    prior_slices_window = (
        Window.partitionBy("digest", "key")
        .orderBy("slice")
        .rowsBetween(*preceding_rows)
    )
    prior_sources = (
        sliced_df.join(multi_slice_channels, "key", "left_semi")
        .select(sentence_columns)
        .groupBy(slice_keys)
        .agg(F.max(source_message_no).alias("last"))
        .select(*slice_keys, F.max("last").over(prior_slices_window).alias("carried"))
        .where(F.col("carried").isNotNull())
    )
    return (
        sliced_df.select(sentence_columns)
        .withColumn("near", F.max(source_message_no).over(slice_window))
        .where(F.col("level") > 0)
        .join(prior_sources, slice_keys, "left")
        .withColumn("source", F.coalesce("near", "carried"))
        .where(F.col("source").isNotNull())
    )


def _select_parents_by_vote(quotes: DataFrame) -> DataFrame:
    votes = quotes.groupBy(*_MESSAGE_KEYS, "level", "source").agg(
        F.sum("chars").alias("chars"), F.count("*").alias("sentences")
    )
    best_source = F.max(F.struct(-F.col("level"), "chars", "source"))["source"]
    return votes.groupBy(_MESSAGE_KEYS).agg(
        best_source.alias("parent_no"), F.sum("sentences").alias("n_traced")
    )


def _with_roots(parents: DataFrame, workspace: Workspace) -> DataFrame:
    """Add each reply's ``root`` and ``depth`` by pointer jumping, doubling the distance each pass."""
    paths = parents.withColumns(
        {"root": F.col("parent_no"), "depth": F.lit(1).cast("long")}
    )
    max_depth = 1
    while not paths.where(F.col("depth") == max_depth).isEmpty():
        ancestor_paths = paths.select(*_MESSAGE_KEYS, "root", "depth").toDF(
            "key", "root", "beyond", "further"
        )
        updates = {
            "root": F.coalesce("beyond", "root"),
            "depth": F.col("depth") + F.coalesce("further", F.lit(0)),
        }
        joined_df = paths.join(ancestor_paths, ["key", "root"], "left")
        paths = workspace.store(joined_df.withColumns(updates).select(paths.columns))
        max_depth *= 2
    return paths
