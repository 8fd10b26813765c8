"""Helpers for generating small synthetic test corpora."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = ("ba", "de", "fi", "go", "hu", "ké", "lo", "mü", "na", "ri", "su", "ta")


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        num_partitions
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))


def prose(rng: random.Random, count: int) -> str:
    """Generate ``count`` random words with punctuation and line breaks."""
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1], k=count)
    return "".join(random_word(rng) + separator for separator in separators).strip()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_word(rng) + random_word(rng)
    return " ".join(words)


def junk(rng: random.Random, count: int) -> str:
    """Generate low-quality text: all caps, menu-like, symbol-heavy or a single repeated word."""
    words = [random_word(rng) for _ in range(count)]
    texts = (
        "!! ".join(words).upper(),
        " | ".join(words),
        "$$ ".join(words),
        f"{words[0]} " * count,
    )
    return rng.choice(texts)
