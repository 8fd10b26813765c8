"""Turn raw documents into packed training sequences through filtering, deduplication and packing.

Each stage consumes the previous stage's output, and its result is written as Parquet to the
cluster's shared directory. The data directory provides the labelled documents used to fit the two
quality filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltrail.llm.jaccard_join import drop_near_duplicates
from voltrail.llm.packing import pack_documents
from voltrail.llm.quality_classifier import score_quality
from voltrail.llm.quality_rules import apply_quality_rules, fit_log_ratios
from voltrail.llm.queries import (
    load_tokenizer,
    quality_model,
    read_table,
    trusted_documents,
)
from voltrail.llm.substring_dedup import remove_duplicate_substrings
from voltrail.llm.workspace import Workspace

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Low enough to remove a duplicated 50-word passage even if its words are short.
MIN_REPEAT_BYTES = 200


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or dissimilar to the trusted corpus."""
    log_ratios = fit_log_ratios(trusted_documents(spark, sf_dir), docs)
    return (
        apply_quality_rules(docs, log_ratios).filter("kept").select(*DOCUMENT_COLUMNS)
    )


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string."""
    scored_df = score_quality(docs, quality_model(spark, sf_dir))
    return scored_df.filter(F.col("predicted") == 1).select(*DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest doc_id in each connected component.

    Documents match when their five-word shingles have a Jaccard similarity of at least 0.8.
    Duplicate rows are kept once. Documents with no words or a null doc_id never match.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of long duplicate substrings.

    All rows are preserved, and null text becomes an empty string.
    """
    deduped_df = remove_duplicate_substrings(
        docs.select(*DOCUMENT_COLUMNS), MIN_REPEAT_BYTES
    )
    updated_cols = {
        "text": F.col("kept_text"),
        "n_chars": F.length("kept_text").cast("long"),
    }
    return deduped_df.withColumns(updated_cols).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences. Null or empty text yields one unassigned piece."""
    return pack_documents(load_tokenizer(spark).count(docs))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return each piece's sequence placement.

    Columns outside the document schema are ignored. Empty input yields an empty result.
    """
    workspace = Workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = workspace.finish(stage(spark, docs, sf_dir))
    return docs
