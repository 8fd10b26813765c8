"""Detect offline devices by inactivity timeout, without waiting for them to reconnect."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltrail.functions.times import MINUTE, period_number, shift_timestamp
from voltrail.streaming.digests import start_stateful_stream
from voltrail.streaming.sinks import DEFAULT_INTERVAL

NOTICE_SCHEMA = (
    "device_id string, last_heard timestamp, offline_at timestamp, last_status string"
)

_CONTACT_COLUMNS = ("received_at", "reading_id", "status")


def emit_offline_notices(
    readings: DataFrame,
    output: str,
    *,
    checkpoint: str,
    silence: timedelta = 15 * MINUTE,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append one notice each time a device is inactive for longer than the ``silence`` timeout.

    Readings arrive in ``received_at`` order, and timeouts are measured against the maximum seen so
    far, so a replay produces the same notices as the live run.
    """
    stream_df = readings.select("device_id", *_CONTACT_COLUMNS)
    return start_stateful_stream(
        stream_df, _LastContactTracker(silence), output, checkpoint, interval
    )


@dataclass(frozen=True)
class _LastContactTracker:
    """Tracks readings with no successor within the timeout, retaining them until they expire."""

    silence: timedelta
    schema = "device_id string, received_at timestamp, reading_id bigint, status string"

    def advance(self, state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("device_id").orderBy("first_heard")
        next_within_timeout = F.lead("first_heard").over(
            window_spec
        ) <= shift_timestamp("last.received_at", self.silence)
        # No gap inside a timeout-sized bucket can time out, so only its first and last rows matter.
        return (
            batch_df.unionByName(state_df.filter(~self._is_overdue(state_df)))
            .groupBy(period_number("received_at", self.silence), "device_id")
            .agg(
                F.min("received_at").alias("first_heard"),
                F.max(F.struct(*_CONTACT_COLUMNS)).alias("last"),
            )
            .withColumn("is_followed", next_within_timeout.eqNullSafe(True))
            .filter("NOT is_followed")
            .select("device_id", "last.*")
        )

    def results(self, state_df: DataFrame) -> DataFrame:
        return state_df.filter(
            F.isnotnull("device_id") & self._is_overdue(state_df)
        ).select(
            "device_id",
            F.col("received_at").alias("last_heard"),
            shift_timestamp("received_at", self.silence).alias("offline_at"),
            F.col("status").alias("last_status"),
        )

    def _is_overdue(self, state_df: DataFrame) -> Column:
        max_received_at = state_df.agg(F.max("received_at")).scalar()
        return shift_timestamp("received_at", self.silence) < max_received_at
