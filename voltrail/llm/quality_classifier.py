"""Score document quality using boosted trees trained on text statistics."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from voltrail.llm.batches import (
    flatten_binary_array,
    lengths_to_offsets,
    iter_text_batches,
    split_batches_by_size,
    text_bytes,
)
from voltrail.llm.boosted_trees import Forest, fit_forest
from voltrail.llm.columns import pack_row
from voltrail.llm.words import ngram_hashes, sorted_distinct, split_words

_SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = b".,;:"
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": _PUNCTUATION,
    "symbols": _SYMBOLS,
    "other_punctuation": string.punctuation.encode().translate(
        None, _PUNCTUATION + _SYMBOLS
    ),
    "line_ends": b"\n",
    "non_ascii": bytes(range(128, 256)),
}
_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)

STATISTICS = (
    *(f"share_of_{name}" for name in _BYTE_CLASSES),
    "words",
    "mean_word_length",
    "share_of_short_words",
    "share_of_distinct_words",
    "share_of_top_word",
    "share_of_stutters",
    "share_of_repeated_trigrams",
    "share_of_repeated_lines",
    "share_of_finished_lines",
)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 50_000
) -> Forest:
    """Train a model to predict ``labels.quality`` (0 or 1, keyed by ``doc_id``) from text alone.

    At most ``max_rows`` labelled documents are sampled by id hash. Spark computes their features,
    and only those are collected to the driver. Null and conflicting labels are ignored, and
    duplicate documents count once. With no labels, every score is 0.5.
    """
    sample = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    examples = (
        docs.select("doc_id", text_bytes("text").alias("body"))
        .join(F.broadcast(sample), "doc_id")
        .withColumn("doc_id", F.col("doc_id").cast("long"))
        .mapInArrow(
            _compute_batch_statistics,
            "doc_id long, label double, statistics array<double>",
        )
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = examples["statistics"].combine_chunks().flatten().to_numpy()
    return fit_forest(
        features.reshape(-1, len(STATISTICS)), examples["label"].to_numpy()
    )


def score_quality(docs: DataFrame, model: Forest, threshold: float = 0.7) -> DataFrame:
    """Add or replace ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Each row is scored on its full ``text``, without a shuffle. Null text is treated as empty, with
    all features set to 0. Empty input produces an empty result.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            scores = model.probabilities(document_statistics(batch["body"]))
            yield pa.record_batch({"row": batch["row"], "score": scores})

    rows = docs.select(pack_row(docs, "score", "predicted"))
    scored = rows.mapInArrow(
        score_batches, StructType([*rows.schema]).add("score", DoubleType())
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select("row.*", "score", predicted.alias("predicted"))


def document_statistics(bodies: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row of ``STATISTICS`` per UTF-8 text."""
    data, offsets = flatten_binary_array(bodies)
    words = split_words(data, offsets)
    trigrams = ngram_hashes(words.hashes, 3)
    word_bytes = np.diff(lengths_to_offsets(words.lengths)[words.offsets])
    short_word_counts = np.diff(lengths_to_offsets(words.lengths <= 3)[words.offsets])
    features = np.zeros((len(bodies), len(STATISTICS)))
    for row in np.flatnonzero(word_bytes):
        body = data[offsets[row] : offsets[row + 1]]
        start, end = words.offsets[row : row + 2].tolist()
        n_words = end - start
        features[row] = (
            *np.bincount(body, minlength=256) @ _CLASS_MATRIX / len(body),
            n_words,
            word_bytes[row] / n_words,
            short_word_counts[row] / n_words,
            *_repetition_features(
                words.hashes[start:end], trigrams[start : max(start, end - 2)]
            ),
            *_line_features(body.tobytes()),
        )
    return features


def _compute_batch_statistics(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "body"):
        statistics = pa.array(list(document_statistics(batch["body"])))
        yield batch.select(["doc_id", "label"]).append_column("statistics", statistics)


def _repetition_features(words: np.ndarray, trigrams: np.ndarray) -> tuple[float, ...]:
    sorted_words = np.sort(words)
    run_bounds = np.concatenate(
        [[-1], np.flatnonzero(sorted_words[1:] != sorted_words[:-1]), [len(words) - 1]]
    )
    return (
        (len(run_bounds) - 1) / len(words),
        (run_bounds[1:] - run_bounds[:-1]).max() / len(words),
        np.count_nonzero(words[1:] == words[:-1]) / len(words),
        (len(trigrams) - len(sorted_distinct(trigrams))) / max(len(trigrams), 1),
    )


def _line_features(body: bytes) -> tuple[float, float]:
    lines = [line for line in map(bytes.strip, body.split(b"\n")) if line]
    n_punctuated = sum(line.endswith((b".", b"?", b"!", b'"')) for line in lines)
    return 1 - len(set(lines)) / len(lines), n_punctuated / len(lines)
