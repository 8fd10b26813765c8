"""Quality rules in DataFrame functions alone: plain text statistics and a likelihood ratio.

The ratio is that of importance resampling (Xie et al., 2023). Unigrams and bigrams are hashed into
buckets, and one multinomial is fitted to trusted documents and one to the raw corpus. A document's
score is its mean log-ratio per n-gram, so it does not depend on length, and a fixed threshold
takes the place of random resampling.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Sequence
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.llm.columns import bound, eval_once, pack_row

_ElementFn = Callable[[Column], Column]

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
# The first alternative is a short cut of the second: listed characters need no Unicode lookup.
_TOKEN = "|".join(
    [
        f"[{string.ascii_letters}{string.digits}]+" + r"[\p{L}\p{N}]*",
        r"[\p{L}\p{N}]+",
        r"[^\s\p{L}\p{N}]+",
    ]
)

# Log-ratios are whole numbers of this unit, so their sums are exact in any order.
_UNITS_PER_NAT = 10_000

RULE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "log_ratio",
)


def fit_log_ratios(
    target: DataFrame,
    corpus: DataFrame,
    buckets: int = 16_384,
    prior_weight: float = 3.0,
) -> list[float]:
    """For each bucket, the log of its probability among the ``target`` texts over the ``corpus``'s.

    Every text of both is counted, and only the bucket totals are shuffled. The target is smoothed
    towards the corpus, with ``prior_weight`` n-grams per bucket, so a small target gives weak
    opinions and an empty one gives none.
    """
    if buckets < 1 or buckets.bit_count() != 1 or prior_weight <= 0:
        raise ValueError("buckets must be a power of two, and prior_weight positive")
    trusted = _bucket_counts(target, buckets)
    raw = _bucket_counts(corpus, buckets)
    prior = prior_weight * buckets
    raw_total = sum(raw) + buckets
    trusted_total = sum(trusted)
    return [
        math.log(
            (in_target * raw_total / (in_corpus + 1) + prior) / (trusted_total + prior)
        )
        for in_target, in_corpus in zip(trusted, raw)
    ]


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: Sequence[float],
    min_log_ratio: float = -0.2,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Judges every row by its ``text``, without a shuffle. Adds or replaces these columns:

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, those of ``#*$%&|<>``;
    ``n_dup_lines``, the lines with a word that equal an earlier one; ``n_repeat_words``, the words
    in three-word windows that occur more than once; ``base_failed``, for too few words or too many
    repeated; ``log_ratio``; and ``kept``, if the base rules pass and the ratio is high enough. At a
    ratio of 0 a text is as likely in the target as in the corpus; the default allows for noise.

    A null or empty text has counts and a ratio of 0. Repeated rows are each judged alike, and an
    empty table gives an empty result.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    rows = docs.select(pack_row(docs, *RULE_COLUMNS))
    hashes = F.transform(_tokens(text), lambda token: F.hash(token))
    log_ratio = bound(hashes, lambda each: _mean_log_ratio(each, log_ratios))
    rows = rows.select("row", eval_once(log_ratio, "log_ratio"))
    rows = rows.select("*", eval_once(_split_words(text), "words"))
    rows = _with_repeated_windows(rows)
    rows = rows.select(
        "*", eval_once(F.filter(F.split(text, "\n"), lambda x: x.rlike(_WORD)), "lines")
    )
    covered = F.flatten(F.transform("repeated", lambda at: F.array(at, at + 1, at + 2)))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size(F.array_distinct(covered)),
    }
    figures = F.struct(
        *(value.cast("long").alias(name) for name, value in counts.items())
    )
    rows = rows.select("row", "log_ratio", eval_once(figures, "figures")).select(
        "*", "figures.*"
    )
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    kept = ~failed & (F.col("log_ratio") >= min_log_ratio)
    return rows.withColumns({"base_failed": failed, "kept": kept}).select(
        "row.*", *RULE_COLUMNS
    )


def _split_words(text: Column) -> Column:
    """The matches of ``_WORD``. Splitting at a single character needs no pattern matching."""
    spaced = F.replace(text, F.lit("\n"), F.lit(" "))
    has_others = F.greatest(
        *(F.contains(text, F.lit(space)) for space in "\t\x0b\x0c\r")
    )
    matched = F.regexp_extract_all(text, F.lit(_WORD), 0)
    return F.when(has_others, matched).otherwise(
        F.array_remove(F.split(spaced, " "), "")
    )


def _tokens(text: Column) -> Column:
    """Runs of letters and digits, and runs of punctuation. Case is kept: it tells of quality."""
    return F.regexp_extract_all(text, F.lit(_TOKEN), 0)


def _ngram_buckets(token: Column, following: Column, buckets: int) -> list[Column]:
    """From two hashes, the buckets of a token and of its bigram with the next token or the end.

    Lambdas are interpreted step by step, so a token is hashed once and the rest is bit operations.
    """
    bigram = F.shiftrightunsigned(token, 7).bitwiseXOR(following)
    return [value.bitwiseAND(buckets - 1) for value in (token, bigram)]


def _bucket_counts(docs: DataFrame, buckets: int) -> list[int]:
    tokens = docs.select(eval_once(_tokens(F.col("text")), "tokens"))
    placed = tokens.select("tokens", F.posexplode("tokens").alias("at", "token"))
    both = F.array(
        *_ngram_buckets(
            F.hash("token"), F.hash(F.get("tokens", F.col("at") + 1)), buckets
        )
    )
    found = dict(
        placed.select(F.explode(both).alias("bucket"))
        .groupBy("bucket")
        .count()
        .collect()
    )
    return [found.get(bucket, 0) for bucket in range(buckets)]


def _mean_log_ratio(hashes: Column, log_ratios: Sequence[float]) -> Column:
    # One string reaches the JVM far faster than thousands of literals, and is parsed only once.
    listed = ",".join(str(round(ratio * _UNITS_PER_NAT)) for ratio in log_ratios)
    table = F.split(F.lit(listed), ",").cast("array<long>")

    def weight(token: Column, following: Column) -> Column:
        unigram, bigram = _ngram_buckets(token, following, len(log_ratios))
        return F.get(table, unigram) + F.get(table, bigram)

    shifted = F.slice(F.array_append(hashes, F.hash(F.lit(None))), 2, F.size(hashes))
    weights = F.zip_with(hashes, shifted, weight)
    total = F.aggregate(
        weights, F.lit(0).cast("long"), lambda so_far, each: so_far + each
    )
    return total / (2.0 * _UNITS_PER_NAT * F.greatest(F.size(hashes), F.lit(1)))


def _with_repeated_windows(rows: DataFrame) -> DataFrame:
    """Adds ``repeated``: where the three-word windows start that occur more than once in ``words``.

    Sorting longs, each a hash above a position, finds the few suspects. Their words then decide.
    """

    def spelled_out(item: Column) -> Column:
        at = item.bitwiseAND(0x7FFFFFFF).cast("int")
        words = F.concat_ws(" ", F.slice("words", at + 1, 3))
        return F.struct(words.alias("words"), at.alias("at"))

    word_hashes = F.transform("words", lambda word: F.xxhash64(word))
    rows = rows.select("*", eval_once(bound(word_hashes, _hashed_windows), "unsorted"))
    rows = rows.select("*", eval_once(F.sort_array("unsorted"), "hashes"))
    suspects = _values_with_duplicate_keys(
        F.col("hashes"), lambda item: F.shiftright(item, 32)
    )
    rows = rows.select(
        "*", eval_once(F.sort_array(F.transform(suspects, spelled_out)), "suspects")
    )
    repeated = _values_with_duplicate_keys(
        F.col("suspects"), itemgetter("words"), itemgetter("at")
    )
    return rows.withColumn("repeated", repeated)


def _hashed_windows(word_hashes: Column) -> Column:
    """For each three-word window, 32 bits made from its words' hashes, above its position."""

    def hashed(last: Column, at: Column) -> Column:
        first = F.shiftright(word_hashes[at], 16)
        middle = F.shiftright(word_hashes[at + 1], 32)
        return F.shiftleft(first.bitwiseXOR(middle).bitwiseXOR(last), 32).bitwiseOR(at)

    return F.transform(F.slice(word_hashes, 3, F.size(word_hashes)), hashed)


def _values_with_duplicate_keys(
    ordered: Column, key: _ElementFn, value: _ElementFn = lambda item: item
) -> Column:
    """The distinct values of those items of a sorted array whose key equals a neighbour's."""

    def twins(item: Column, following: Column) -> Column:
        return F.when(
            key(item) == key(following), F.array(value(item), value(following))
        )

    pairs = F.zip_with(ordered, F.slice(ordered, 2, F.size(ordered)), twins)
    return F.array_distinct(F.flatten(F.array_compact(pairs)))
