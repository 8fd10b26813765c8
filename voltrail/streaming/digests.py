"""Stateful streaming backed by a state table that summarizes all micro-batches processed so far.

``applyInPandasWithState`` would send all of a device's rows in a batch to one Python task for an
in-memory sort, and a single skewed device can account for a third of a backfill. With a state
table, each batch uses ordinary DataFrame operations, which can split a device across many tasks.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from voltrail.sources.topics import require_arrival_order
from voltrail.storage.batches import BatchFolder
from voltrail.storage.versioned import VersionedTable
from voltrail.streaming import sinks


class StatefulBatchProcessor(Protocol):
    @property
    def schema(self) -> str:
        """The DDL schema of the state table."""

    def advance(self, state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Return the state after applying a micro-batch. The initial state is empty."""

    def results(self, state_df: DataFrame) -> DataFrame:
        """Return the rows to append for the micro-batch that produced this state."""


def start_stateful_stream(
    stream_df: DataFrame,
    processor: StatefulBatchProcessor,
    output: str,
    checkpoint: str,
    interval: str,
) -> StreamingQuery:
    """Start a query that stores its state in the checkpoint directory and appends to ``output``.

    The state is committed atomically with the batch ID, and the output is derived from it. Both
    writes are idempotent, so restarting at any point produces the same state and output.
    """
    require_arrival_order(stream_df)
    state_table = VersionedTable(
        stream_df.sparkSession, f"{checkpoint}/digest", processor.schema
    )
    output_store = BatchFolder(stream_df.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = state_table.current()
        if snapshot.notes.get("batch_id") != batch_id:
            new_state_df = processor.advance(
                state_table.read(snapshot.folders), batch_df
            )
            state_table.commit(
                snapshot,
                new_state_df,
                replacing=snapshot.folders,
                notes={"batch_id": batch_id},
            )
        output_store.append(processor.results(state_table.read()), batch_id)

    return sinks.for_each_batch(
        stream_df, process_batch, [output], checkpoint, interval
    )
