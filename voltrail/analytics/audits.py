"""Ingestion audits for latency, completeness and consistency across stores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.functions.measures import finite_or_null, has_device_and_time
from voltrail.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    period_start,
    to_seconds,
    utc_date,
)
from voltrail.operators.decode import decode_message_readings
from voltrail.operators.folds import highest, min_fold, total
from voltrail.operators.joins import join_summary
from voltrail.operators.ranks import exact_median, percentile_rank, values_at_ranks
from voltrail.operators.relational import stack, union_labelled
from voltrail.schema import MAX_PLAUSIBLE_DELAY, MEASURES

_BLOCK_BITS = 6
_BLOCK_SIZE = 2**_BLOCK_BITS


def ingest_lag_report(
    readings: DataFrame, late_after: timedelta = 10 * MINUTE
) -> DataFrame:
    """Report row counts and exact ingestion lag percentiles, in seconds, per arrival hour."""
    lags = readings.select(
        period_start("received_at", HOUR).alias("hour_start"),
        micros_between("event_time", "received_at").alias("lag"),
    )
    lag = F.col("lag")
    counts = lags.groupBy("hour_start").agg(
        F.count("*").alias("row_count"),
        F.count(lag).alias("timed_count"),
        F.count_if(lag < 0).alias("early_count"),
        F.count_if(lag > to_micros(late_after)).alias("late_count"),
        F.max(lag).alias("max_lag"),
    )
    ranks = {"median_lag": percentile_rank(50), "p95_lag": percentile_rank(95)}
    percentiles = values_at_ranks(lags, ["hour_start"], "lag", to_micros(SECOND), ranks)
    return counts.join(percentiles, "hour_start", "left").select(
        *counts.columns[:-1],
        *(to_seconds(F.col(name)).alias(name) for name in (*ranks, "max_lag")),
    )


def clock_skew_report(readings: DataFrame) -> DataFrame:
    """Report each device's clock skew as event time minus arrival time, in seconds.

    A reading cannot arrive before it is taken, so a positive median means that the clock is fast.
    ``reset_count`` counts timestamps with a skew large enough to indicate a clock reset.
    """
    skews = readings.filter(has_device_and_time()).select(
        "device_id", micros_between("received_at", "event_time").alias("lead")
    )
    counts = skews.groupBy("device_id").agg(
        F.count("*").alias("timed_count"),
        F.count_if(F.col("lead") > 0).alias("ahead_count"),
        F.count_if(F.abs("lead") > to_micros(MAX_PLAUSIBLE_DELAY)).alias("reset_count"),
    )
    medians = exact_median(skews, ["device_id"], "lead", to_micros(SECOND), "median")
    return counts.join(medians, "device_id").select(
        *counts.columns,
        to_seconds(F.col("median")).alias("median_lead"),
        (F.col("median") > 0).alias("runs_fast"),
    )


def audit_resends(readings: DataFrame) -> DataFrame:
    """Count resent readings, and those whose value changed, per event day and measure.

    This shows the impact of keeping the first versus the last arrival when deduplicating.
    Candidate duplicates are found by a hash of device and event time, so only their measures are
    aggregated. Hash collisions are harmless because candidates are then grouped by the exact key.
    """
    keyed = readings.filter(has_device_and_time()).withColumn(
        "key", F.xxhash64("event_time", "device_id")
    )
    duplicate_keys = (
        keyed.groupBy("key").count().filter(F.col("count") > 1).select("key")
    )
    first, last = F.col("first"), F.col("last")
    agg_funcs = {"first": F.min_by, "last": F.max_by}
    first_last_aggs = [
        agg_func(finite_or_null(name), "reading_id").alias(f"{prefix}_{name}")
        for name in MEASURES
        for prefix, agg_func in agg_funcs.items()
    ]
    resent = (
        join_summary(keyed, duplicate_keys, "key", "left_semi")
        .groupBy("event_time", "device_id")
        .agg(
            (F.min("reading_id") < F.max("reading_id")).alias("is_resent"),
            *first_last_aggs,
        )
        .filter("is_resent")
    )
    by_measure = {
        name: {prefix: F.col(f"{prefix}_{name}") for prefix in agg_funcs}
        for name in MEASURES
    }
    return (
        stack(
            resent,
            [utc_date("event_time").alias("event_day")],
            "measure_name",
            by_measure,
        )
        .groupBy("event_day", "measure_name")
        .agg(
            F.count("*").alias("resent_count"),
            F.count_if(~first.eqNullSafe(last)).alias("revised_count"),
            F.max(F.abs(last - first)).alias("max_revision"),
        )
    )


def audit_topic_offsets(messages: DataFrame) -> DataFrame:
    """Report message volume, offset gaps and duplicate payloads per topic partition.

    Payloads are scanned once. Gap detection reads only ``partition_id`` and ``msg_offset``.
    """
    missing_offsets = (
        F.col("last_offset") - F.col("first_offset") + 1 - F.col("message_count")
    )
    return (
        _compute_partition_stats(messages)
        .join(_count_contiguous_offset_ranges(messages), "partition_id")
        .select(
            "partition_id",
            "message_count",
            "value_bytes",
            "first_offset",
            "last_offset",
            missing_offsets.alias("missing_offsets"),
            (F.col("stretches") - 1).alias("hole_count"),
            (F.col("payloads") - F.col("originals")).alias("repeat_count"),
        )
    )


def reconcile_landing(messages: DataFrame, readings: DataFrame) -> DataFrame:
    """Count readings found only in the topic, only in storage or in both, per event hour.

    ``differing`` counts matched readings whose maximum temperature differs between the sources.
    """
    columns = ["device_id", "event_time", "temperature"]
    topic_readings = decode_message_readings(messages, columns).withColumn(
        "is_sent", F.lit(True)
    )
    is_sent = F.col("is_sent")
    temperature = finite_or_null("temperature")
    values_match = F.max(F.when(is_sent, temperature)).eqNullSafe(
        F.max(F.when(~is_sent, temperature))
    )
    in_topic = F.col("in_topic")
    in_store = F.col("in_store")
    return (
        topic_readings.union(readings.select(*columns, F.lit(False)))
        .filter(has_device_and_time())
        .groupBy("device_id", "event_time")
        .agg(
            F.bool_or(is_sent).alias("in_topic"),
            F.bool_or(~is_sent).alias("in_store"),
            values_match.alias("agrees"),
        )
        .groupBy(period_start("event_time", HOUR).alias("hour_start"))
        .agg(
            F.count_if(~in_store).alias("topic_only"),
            F.count_if(~in_topic).alias("stored_only"),
            F.count_if(in_topic & in_store).alias("in_both"),
            F.count_if(in_topic & in_store & ~F.col("agrees")).alias("differing"),
        )
    )


def archive_inventory(readings: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Summarize the contents of each archive partition."""
    return readings.groupBy(*partition_cols).agg(
        F.count("*").alias("record_count"),
        F.count_distinct("device_id").alias("device_count"),
        F.min("event_time").alias("first_time"),
        *_content_aggregates(),
    )


def compare_stores(stores: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the same per-device aggregates for each store so they can be reconciled."""
    return (
        union_labelled(stores, "store")
        .groupBy("store", "device_id")
        .agg(F.count("*").alias("reading_count"), *_content_aggregates())
    )


def _content_aggregates() -> list[Column]:
    return [
        F.max("event_time").alias("last_time"),
        F.avg("temperature").alias("mean_temperature"),
        F.sum(F.array_size("alerts")).alias("alert_count"),
    ]


def _compute_partition_stats(messages: DataFrame) -> DataFrame:
    """Compute each partition's totals and ``originals``, the count of payloads first seen in it.

    Grouping sets aggregate by partition and by payload in a single pass. Payloads are compared by
    SHA-256 digest, so only 32 bytes are shuffled per payload.
    """
    size = F.col("size")
    folds = {
        "message_count": total(F.lit(1)),
        "value_bytes": total(size),
        "first_offset": min_fold("msg_offset"),
        "last_offset": highest("msg_offset"),
        "payloads": total((size > 0).cast("int")),
    }
    # Pack (time, partition) into one number: unlike a struct, it keeps the aggregation hash-based.
    arrival_key = F.unix_micros("broker_time") * F.lit(Decimal(2**64)) + F.col(
        "partition_id"
    )
    is_partition_group = F.grouping("digest") == 1
    return (
        messages.withColumns(
            {"size": F.zeroifnull(F.length("msg_value")), "arrival": arrival_key}
        )
        .withColumn("digest", F.when(size > 0, F.unhex(F.sha2("msg_value", 256))))
        .groupingSets([["partition_id"], ["digest"]], "partition_id", "digest")
        .agg(
            F.min_by("partition_id", "arrival").alias("first_partition"),
            *(
                F.when(is_partition_group, fold.of_values()).alias(name)
                for name, fold in folds.items()
            ),
        )
        .groupBy(F.col("first_partition").alias("partition_id"))
        .agg(
            F.count("digest").alias("originals"),
            *(fold.aggregate(name).alias(name) for name, fold in folds.items()),
        )
    )


def _count_contiguous_offset_ranges(messages: DataFrame) -> DataFrame:
    """Count the contiguous offset ranges in each partition without sorting it.

    Offsets are packed into 64-bit bitmaps. A range starts at each set bit that follows a clear one.
    A block's last offset also emits a carry to the next block, so a range can span both.
    """
    bit_index = F.pmod("msg_offset", F.lit(_BLOCK_SIZE)).cast("int")
    carries = F.when(bit_index == _BLOCK_SIZE - 1, F.lit([0, 1])).otherwise(F.lit([0]))
    carry, bitmap = F.col("carry"), F.col("bits")
    bit_mask = F.call_function("shiftleft", (1 - carry).cast("bigint"), bit_index)
    follows_set_bit = F.shiftleft(bitmap, 1).bitwiseOR(carry)
    range_count = F.bit_count(bitmap.bitwiseAND(F.bitwise_not(follows_set_bit)))
    return (
        messages.select("partition_id", "msg_offset", F.explode(carries).alias("carry"))
        .groupBy("partition_id", F.shiftright("msg_offset", _BLOCK_BITS) + carry)
        .agg(F.bit_or(bit_mask).alias("bits"), F.max(carry).alias("carry"))
        .groupBy("partition_id")
        .agg(F.sum(range_count).alias("stretches"))
    )
