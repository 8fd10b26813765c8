"""Queries that run the corpus operators on a data directory's tables with production parameters."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltrail.llm.archive_reader import read_packages
from voltrail.llm.archive_writer import extract_page_id, write_packages
from voltrail.llm.boosted_trees import Forest
from voltrail.llm.byte_bpe import ByteBpe, read_ranks
from voltrail.llm.columns import filter_by_doc_ids
from voltrail.llm.html_text import extract_main_text
from voltrail.llm.jaccard_join import similarity_components
from voltrail.llm.packing import pack_documents
from voltrail.llm.quality_classifier import fit_quality_model, score_quality
from voltrail.llm.quality_rules import apply_quality_rules, fit_log_ratios
from voltrail.llm.substring_dedup import remove_duplicate_substrings
from voltrail.llm.workspace import Workspace
from voltrail.sources.tables import table_path
from voltrail.storage.folders import scratch_folder

RANK_FILE = "byte_bpe_50k.tiktoken"

JACCARD_COMPONENTS_SQL = Path(__file__).with_name("jaccard_components.sql").read_text()
ARCHIVE_ROUND_TRIP_SQL = Path(__file__).with_name("archive_round_trip.sql").read_text()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_tokenizer(spark: SparkSession, folder: str | None = None) -> ByteBpe:
    """Load the tokenizer from ``folder`` (default ``TOKENIZER_DIR``) on the submitting machine."""
    return ByteBpe(
        spark, read_ranks(Path(folder or os.environ["TOKENIZER_DIR"]) / RANK_FILE)
    )


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents labelled as high quality."""
    positive_labels = read_table(spark, data_dir, "labels").filter(
        F.col("quality") == 1
    )
    return filter_by_doc_ids(_read_texts(spark, data_dir), positive_labels)


def quality_model(spark: SparkSession, data_dir: str) -> Forest:
    """Train the quality classifier, excluding the labels of the 25% holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(_read_texts(spark, data_dir), train_labels)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, trusted-to-corpus log-ratio and filter result."""
    docs = _read_texts(spark, data_dir)
    log_ratios = fit_log_ratios(trusted_documents(spark, data_dir), docs)
    return apply_quality_rules(docs, log_ratios).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its holdout flag."""
    scored_df = score_quality(
        _read_texts(spark, data_dir), quality_model(spark, data_dir), threshold=0.7
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity of three-word shingles."""
    return similarity_components(_read_texts(spark, data_dir), width=3, threshold=0.9)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to web archives with deduplicated payloads, then read each page's record back."""
    pages = read_table(spark, data_dir, "pages")
    packages = write_packages(
        pages, scratch_folder(spark, "web_archive"), min_revisit_bytes=0
    )
    return read_packages(packages).select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
        "error",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 400+ bytes; return per-document counts and remaining text."""
    return remove_duplicate_substrings(
        _read_texts(spark, data_dir), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "kept_text",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token positions in packed training sequences of 512 to 8,192 tokens."""
    return pack_documents(load_tokenizer(spark).count(_read_texts(spark, data_dir)))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded bytes."""
    tokenizer = load_tokenizer(spark)
    digests = tokenizer.encode_packed(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode_bytes("packed_ids"), 256).alias("decoded_sha256"),
    )
    # Each task runs two Python workers; materializing this step gives them smaller batches.
    return Workspace(spark, "round_trip").finish(digests)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
