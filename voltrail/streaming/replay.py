"""Replay a stored table through a streaming job for backfills and testing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from voltrail.functions.times import interval_number
from voltrail.session import scoped_settings
from voltrail.sources.topics import FolderTopic
from voltrail.storage.files import write_unsorted
from voltrail.storage.folders import Location, scratch_folder
from voltrail.streaming.sinks import AVAILABLE_NOW

Job = Callable[..., StreamingQuery]

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def run_available_now(job: Job, *args: object, **kwargs: object) -> None:
    """Run a streaming job with the available-now trigger and wait for it to terminate."""
    query = job(*args, interval=AVAILABLE_NOW, **kwargs)
    try:
        query.awaitTermination()
    finally:
        query.stop()


class Replay:
    """Publish a table's rows, unchanged, to a folder topic in arrival order.

    The ``cuts`` timestamps split the table into segments on the ``arrival`` column. Each segment
    is one micro-batch unless it exceeds ``max_batch_bytes``. The ``topic`` and the job's
    ``checkpoint`` and ``output`` are all stored under a new shared scratch directory.
    """

    def __init__(
        self,
        table: DataFrame,
        arrival: str,
        cuts: Sequence[datetime],
        max_batch_bytes: int | None = None,
    ) -> None:
        spark = table.sparkSession
        schema = table.schema.toNullable().toDDL()
        self._folder = Location(spark, scratch_folder(spark, "replay"))
        self.topic = FolderTopic(spark, self.path("topic"), schema, max_batch_bytes)
        self.checkpoint = self.path("checkpoint")
        self.output = self.path("output")

        staging_dir = self._folder / "staged"
        segmented_df = table.withColumn("delivery", interval_number(arrival, cuts))
        write_unsorted(segmented_df, staging_dir.path, "delivery")
        self._pending = [
            staging_dir / f"delivery={i + 1}" for i in range(len(cuts) + 1)
        ]

    def path(self, name: str) -> str:
        """Return a path under the replay directory, e.g. for an additional output."""
        return (self._folder / name).path

    def deliver(self) -> None:
        """Publish the next segment to the topic."""
        segment_dir = self._pending.pop(0)
        if segment_dir.exists():
            self.topic.add_segment(segment_dir)

    def has_more(self) -> bool:
        return bool(self._pending)

    def step(self, job: Job, *args: object, **kwargs: object) -> None:
        """Publish the next segment, start the job, and wait for it to terminate."""
        # State store partitions do not adapt to data size, so default to the number of cores.
        spark = self._folder.spark
        num_partitions = spark.conf.get(
            _SHUFFLE_PARTITIONS_SETTING, str(spark.sparkContext.defaultParallelism)
        )
        self.deliver()
        with scoped_settings(spark, {_SHUFFLE_PARTITIONS_SETTING: num_partitions}):
            run_available_now(job, *args, checkpoint=self.checkpoint, **kwargs)

    def run(self, job: Job, *args: object, **kwargs: object) -> None:
        """Replay the remaining segments, restarting the job from its checkpoint between them."""
        while self.has_more():
            self.step(job, *args, **kwargs)
