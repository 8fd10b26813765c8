"""Best-fit packing of documents into training sequences of several allowed lengths.

A document is split only if it exceeds the maximum sequence length (Ding et al., 2024). The pieces
are hash-partitioned into shards of bounded size, and each shard is solved as a variable-sized
bin-packing problem. Each shard has enough pieces of every length that the extra padding from
packing shards independently is negligible.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltrail.llm.workspace import Workspace

_PLACEMENTS_SCHEMA = (
    "doc_id long, piece_no long, token_start long, n_tokens long, "
    "sequence_id long, sequence_offset long, capacity long"
)


def sequence_costs(
    capacities: Sequence[int], overhead: float = 256, attention_span: float = 32_768
) -> dict[int, float]:
    """Return the training cost, in tokens, of a sequence of each length.

    The cost is the sum of a fixed ``overhead``, the token count, and a quadratic attention term
    that equals the linear term at ``attention_span`` tokens.
    """
    return {size: overhead + size + size * size / attention_span for size in capacities}


DEFAULT_COSTS = sequence_costs((512, 1024, 2048, 4096, 8192))


class Packing(NamedTuple):
    bins: list[int]
    """Bin index of each item."""
    offsets: list[int]
    """Start offset of each item within its bin."""
    capacities: list[int]
    """Final capacity of each bin."""


def best_fit(lengths: Sequence[int], costs: Mapping[int, float]) -> Packing:
    """Pack positive lengths, sorted descending, into bins whose sizes are the keys of ``costs``.

    Each item goes to the open bin with the tightest fit. If none fits, a new bin is opened at the
    size with the lowest cost per token, counting only what the remaining items could fill. Finally,
    each bin shrinks to the cheapest size that holds its contents. Ties go to the smaller size and
    the earlier bin.
    """
    packing = Packing([], [], [])
    bin_loads = []
    open_bins = []
    remaining = sum(lengths)
    for length in lengths:
        index = bisect_left(open_bins, (length, 0))
        if index < len(open_bins):
            free_space, bin_id = open_bins.pop(index)
        else:
            sizes = (size for size in sorted(costs) if size >= length)
            free_space = min(sizes, key=lambda size: costs[size] / min(size, remaining))
            bin_id = len(bin_loads)
            bin_loads.append(0)
        packing.bins.append(bin_id)
        packing.offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += length
        remaining -= length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    for load in bin_loads:
        sizes = (size for size in sorted(costs) if size >= load)
        packing.capacities.append(min(sizes, key=costs.get))
    return packing


def pack_documents(
    lengths: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    shard_pieces: int = 4096,
) -> DataFrame:
    """Assign all tokens of the ``(doc_id, n_tokens)`` rows to sequences. Return one row per piece:

    ``doc_id``; ``piece_no``; ``token_start`` and ``n_tokens``, its range in the document;
    ``sequence_id``; ``sequence_offset``, its start in the sequence; and the sequence ``capacity``.

    A row with a zero or null token count produces one empty piece with no sequence. Duplicate rows
    and null ids are packed like any others. The result is independent of row order and
    partitioning. Other columns are ignored, and empty input produces an empty result.
    """
    if not costs or min(costs) < 1 or shard_pieces < 1:
        raise ValueError(
            "give at least one capacity; capacities and shard_pieces must be positive"
        )
    costs, max_length = dict(costs), max(costs)
    total_tokens = F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("total")
    row_counts = lengths.groupBy(
        F.col("doc_id").cast("long").alias("doc_id"), total_tokens
    ).count()
    documents = Workspace(lengths.sparkSession, "packing").finish(row_counts)

    last_start = F.greatest(F.col("total") - 1, F.lit(0))
    starts = F.sequence(
        F.lit(0).cast("long"), last_start, F.lit(max_length).cast("long")
    )
    pieces = _replicate_rows(documents).select(
        "doc_id", "copy", "total", F.posexplode(starts).alias("piece_no", "token_start")
    )
    n_shards = max(math.ceil(pieces.count() / shard_pieces), 1)
    sharded = pieces.select(
        "doc_id",
        F.col("piece_no").cast("long"),
        "token_start",
        F.least(F.col("total") - F.col("token_start"), F.lit(max_length)).alias(
            "n_tokens"
        ),
        F.pmod(
            F.xxhash64("doc_id", "total", "copy", "piece_no"), F.lit(n_shards)
        ).alias("shard"),
    )
    return sharded.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, costs), _PLACEMENTS_SCHEMA
    )


def assemble_sequences(
    placements: DataFrame, encoded: DataFrame, pad_id: int
) -> DataFrame:
    """Build sequences from the output of ``pack_documents`` and one ``(doc_id, ids)`` row per id.

    Returns ``sequence_id``, the ``ids`` padded to its capacity, and the ``doc_ids`` and ``lengths``
    of its pieces in order, which a trainer uses to mask cross-document attention.
    """
    ids = F.slice(
        "ids", (F.col("token_start") + 1).cast("int"), F.col("n_tokens").cast("int")
    )
    piece = F.struct("sequence_offset", "doc_id", "n_tokens", ids.alias("ids"))
    tokens = encoded.select(F.col("doc_id").alias("owner"), "ids")
    sequences = (
        placements.filter(F.col("sequence_id").isNotNull())
        .join(tokens, F.col("doc_id").eqNullSafe(F.col("owner")))
        .groupBy("sequence_id", "capacity")
        .agg(
            F.sort_array(F.collect_list(piece)).alias("pieces"),
            F.sum("n_tokens").alias("used"),
        )
    )
    padding = F.array_repeat(
        F.lit(pad_id), (F.col("capacity") - F.col("used")).cast("int")
    )
    return sequences.select(
        "sequence_id",
        F.concat(F.flatten("pieces.ids"), padding).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.n_tokens").alias("lengths"),
    )


def _replicate_rows(row_counts: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Repeat each row ``count`` times, with a ``copy`` index to spread duplicates across shards."""
    last_index = F.col("count") - 1
    block_starts = F.sequence(
        F.lit(0).cast("long"), last_index, F.lit(block_size).cast("long")
    )
    blocks = row_counts.select("*", F.explode(block_starts).alias("first"))
    copy_indices = F.sequence(
        "first", F.least(F.col("first") + block_size - 1, last_index)
    )
    return blocks.select("*", F.explode(copy_indices).alias("copy"))


def _pack_shard(pieces: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    sort_keys = [
        ("n_tokens", "descending"),
        ("doc_id", "ascending"),
        ("piece_no", "ascending"),
    ]
    pieces = pieces.sort_by(sort_keys)
    lengths = [length for length in pieces["n_tokens"].to_pylist() if length]
    packing = best_fit(lengths, costs)
    bins = np.array(packing.bins, np.int64)
    placement_columns = {
        "sequence_id": pieces["shard"][0].as_py() << 32 | bins,
        "sequence_offset": np.array(packing.offsets, np.int64),
        "capacity": np.array(packing.capacities, np.int64)[bins],
    }
    null_padding = pa.nulls(len(pieces) - len(lengths), pa.int64())
    for name, values in placement_columns.items():
        pieces = pieces.append_column(
            name, pa.concat_arrays([pa.array(values), null_padding])
        )
    return pieces.drop_columns("shard")
