"""Merging rows by key in the same shuffle that lays them out as files."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from voltrail.storage.files import collect_day_partitions, count_rows_per_partition

# This many readings take about 300 MB to sort, and make a file of about 40 MB.
FILE_ROWS = 1_500_000

# A day's keys are counted in this many lots. A lot far above the mean gives a hot key away.
_HASH_BUCKETS = 64

_FILE_LAYOUT_SCHEMA = pa.schema(
    dict.fromkeys(("day_no", "files", "files_so_far"), pa.int32())
)


def merge_into_files(
    rows: DataFrame,
    day: str,
    keys: Sequence[str],
    merges: Mapping[str, Callable[[str], Column]],
    *,
    stored: DataFrame | None = None,
    sizes: Mapping[str, Row] | None = None,
) -> DataFrame:
    """One row per ``day`` and key, in partitions that are each one file of one day.

    The rows are counted at once, unless the caller has their ``sizes`` from :func:`day_sizes`, and
    a day gets a partition for every ``FILE_ROWS`` of them, so a task's share grows neither with the
    table nor with the day. ``merges`` has the aggregate of each further column, which must also
    take its own results: where one key would overfill a task, repeats first collapse in a partial
    aggregation, at the price of a second shuffle.

    ``stored`` has the rows of the files that earlier merges made of the same days. None of their
    keys repeats, so their footers tell all that the layout needs, and only the merge reads them.
    """
    aggregates = {name: merge(name).alias(name) for name, merge in merges.items()}
    if sizes is None:
        sizes = collect_day_sizes(rows, day, keys)
    if any(
        size.largest_lot - size.total / _HASH_BUCKETS > FILE_ROWS / 2
        for size in sizes.values()
    ):
        present = (aggregates[name] for name in merges if name in rows.columns)
        rows = rows.groupBy(day, *keys).agg(*present)
        sizes = collect_day_sizes(rows, day, keys)

    held: Mapping[str, int] = {}
    if stored is not None:
        held = count_rows_per_partition(stored)
        rows = rows.unionByName(stored, allowMissingColumns=True)

    files = [
        ceil((size.total + held.get(name, 0)) / FILE_ROWS)
        for name, size in sizes.items()
    ]
    columns = {
        "day_no": [size.day_no for size in sizes.values()],
        "files": files,
        "files_so_far": list(accumulate(files)),
    }
    # The calendar bounds the size of the layout.
    layout = rows.sparkSession.createDataFrame(pa.table(columns, _FILE_LAYOUT_SCHEMA))
    file_no = F.col("files_so_far") - 1 - F.pmod(F.xxhash64(*keys), F.col("files"))
    return (
        rows.join(
            F.broadcast(layout), F.unix_date(day).eqNullSafe(F.col("day_no")), "left"
        )
        .select(day, *keys, *merges, F.zeroifnull(file_no).cast("int").alias("file_no"))
        .repartitionById(max(sum(files), 1), "file_no")
        .groupBy(day, *keys, "file_no")
        .agg(*aggregates.values())
        .drop("file_no")
    )


def collect_day_sizes(rows: DataFrame, day: str, keys: Sequence[str]) -> dict[str, Row]:
    """The names of the days that the rows touch, each with what a merge needs to lay it out."""
    lots = rows.groupBy(day, F.pmod(F.xxhash64(*keys), F.lit(_HASH_BUCKETS))).count()
    return collect_day_partitions(
        lots,
        F.col(day),
        F.first(F.unix_date(day)).alias("day_no"),
        F.sum("count").alias("total"),
        F.max("count").alias("largest_lot"),
    )
