"""Validate messages, quarantine invalid ones, and revalidate them against different limits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltrail.functions.payloads import utf8_text
from voltrail.functions.times import utc_date
from voltrail.operators.decode import decode_readings, message_id_columns
from voltrail.schema import (
    MEASURES,
    MESSAGE_ID_SCHEMA,
    MESSAGE_SCHEMA,
    READING_COLUMNS,
    SOURCE_COLUMN,
    STATUSES,
)
from voltrail.sources.topics import EARLIEST, Topic
from voltrail.storage.batches import BatchFolder, DailyBatchFolder
from voltrail.storage.files import cached
from voltrail.storage.versioned import Version, VersionedTable
from voltrail.streaming import sinks
from voltrail.streaming.sinks import DEFAULT_INTERVAL

Limits = Mapping[str, tuple[float, float]]
"""Inclusive range overrides by measure name. Other measures use their nominal ranges."""

ACCEPTED = "accepted"

_QUARANTINE_SCHEMA = (
    f"{SOURCE_COLUMN} string, {MESSAGE_SCHEMA}, verdict string, batch_id bigint"
)
_REPLAYED_SCHEMA = f"{_QUARANTINE_SCHEMA}, first_verdict string"
_REPLAYS = "replays"


def verdict(limits: Limits | None = None) -> Column:
    """Return a column with the first rejection reason for a decoded message, or 'accepted'."""
    ranges = {name: (measure.low, measure.high) for name, measure in MEASURES.items()}
    if unknown := set(limits or ()) - set(ranges):
        raise ValueError(f"there are no such measures: {', '.join(sorted(unknown))}")
    checks = (
        F.col(name).between(*bounds)
        for name, bounds in {**ranges, **(limits or {})}.items()
    )
    return (
        F.when(~F.col("decodable"), "undecodable")
        .when(F.coalesce("device_id", F.lit("")) == "", "no_device")
        .when(F.isnull("event_time"), "no_time")
        .when(F.greatest(*map(F.isnull, MEASURES)), "missing_measure")
        .when(~F.least(*checks), "out_of_range")
        .when(F.col("status").isin(*STATUSES), ACCEPTED)
        .otherwise("bad_status")
    )


def ingest_validated(
    topic: Topic,
    output: str,
    quarantine: str,
    limits: Limits | None = None,
    *,
    checkpoint: str,
    start: str = EARLIEST,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Write valid readings to ``output`` and quarantine invalid messages with their verdict.

    Readings are typed and partitioned by event day. If the job is interrupted between the two
    writes, it completes the missing write on restart.
    """
    messages_df = topic.subscribe(start, checkpoint)
    is_valid = F.col("verdict") == ACCEPTED
    validated_df = _validate_messages(messages_df, limits).withColumn(
        "msg_value", F.when(~is_valid, F.col("msg_value"))
    )
    output_sink = DailyBatchFolder(messages_df.sparkSession, output)
    quarantine_sink = BatchFolder(messages_df.sparkSession, quarantine)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df, on_disk=True):
            output_sink.append(
                _select_reading_columns(batch_df.filter(is_valid)), batch_id
            )
            quarantine_sink.append(
                batch_df.filter(~is_valid).select(*messages_df.columns, "verdict"),
                batch_id,
            )

    return sinks.for_each_batch(
        validated_df, route_batch, [output, quarantine], checkpoint, interval
    )


class Quarantine:
    """Messages rejected by :func:`ingest_validated` and not yet released by a replay.

    The contents are the last replay's rejected messages plus any later batches, so the stream can
    keep running during a replay.
    """

    def __init__(self, spark: SparkSession, path: str, accepted: str) -> None:
        self._intake = BatchFolder(spark, path)
        self._replayed = VersionedTable(spark, f"{path}/_replayed", _REPLAYED_SCHEMA)
        self._accepted = DailyBatchFolder(spark, accepted)

    def read(self) -> DataFrame:
        """Return quarantined messages with their raw payload and first and latest verdicts."""
        return self._held(self._replayed.current(), self._intake.last_batch())

    def replay(self, replay_no: int, limits: Limits) -> None:
        """Revalidate all quarantined messages and move the valid ones to the accepted readings.

        Verdicts are committed with the replay number first, and the move is derived from that
        commit. Replays are therefore idempotent: a rerun completes an interrupted replay and is
        otherwise a no-op.
        """
        self._move_released()
        base_version = self._replayed.current()
        if replay_no > base_version.notes.get("replay_no", 0):
            last_batch_id = self._intake.last_batch()
            quarantined_df = self._held(base_version, last_batch_id)
            metadata = {"replay_no": replay_no, "last_batch": last_batch_id}
            self._replayed.commit(
                base_version,
                _validate_messages(quarantined_df, limits)[quarantined_df.columns],
                base_version.folders,
                metadata,
            )
            self._move_released()

    def verdicts(self) -> DataFrame:
        """Return the first and latest verdicts for every accepted or quarantined message.

        ``accepted_in`` is the number of the replay that accepted the message, 0 if it was
        accepted at ingestion, or null if it is still quarantined.
        """
        id_schema = f"{SOURCE_COLUMN} string, {MESSAGE_ID_SCHEMA}"
        stored_df = self._accepted.read(
            f"{id_schema}, first_verdict string, accepted_in int"
        )
        accepted_df = stored_df.select(
            *message_id_columns(stored_df),
            F.coalesce("first_verdict", F.lit(ACCEPTED)).alias("first_verdict"),
            F.lit(ACCEPTED).alias("verdict"),
            F.zeroifnull("accepted_in").alias("accepted_in"),
        )
        return accepted_df.unionByName(
            self.read()[accepted_df.columns[:-1]], allowMissingColumns=True
        )

    def _held(self, version: Version, last_batch_id: int) -> DataFrame:
        is_new_batch = F.col("batch_id").between(
            version.notes.get("last_batch", -1) + 1, last_batch_id
        )
        new_df = self._intake.read(_QUARANTINE_SCHEMA).filter(is_new_batch)
        still_invalid_df = self._replayed.read(version.folders).filter(
            F.col("verdict") != ACCEPTED
        )
        return still_invalid_df.unionByName(
            new_df.withColumn("first_verdict", F.col("verdict"))
        )

    def _move_released(self) -> None:
        version = self._replayed.current()
        if replay_no := version.notes.get("replay_no"):
            released_df = self._replayed.read(version.folders).filter(
                F.col("verdict") == ACCEPTED
            )
            audit_columns = (
                "batch_id",
                "first_verdict",
                F.lit(replay_no).alias("accepted_in"),
            )
            readings_df = _select_reading_columns(
                decode_readings(released_df, utf8_text("msg_value")), *audit_columns
            )
            self._accepted.stage(readings_df, replay_no, _REPLAYS)
            self._accepted.complete(_REPLAYS)


def _validate_messages(messages_df: DataFrame, limits: Limits | None) -> DataFrame:
    return decode_readings(messages_df, utf8_text("msg_value")).withColumn(
        "verdict", verdict(limits)
    )


def _select_reading_columns(
    decoded_df: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    event_day = utc_date("event_time").alias("event_day")
    return decoded_df.select(
        *message_id_columns(decoded_df), *READING_COLUMNS, event_day, *extra_columns
    )
