"""Read web archive packages (WACZ) in place, without extracting them.

Reading has three distributed stages: locate the indexes in each package's ZIP directory, parse them
into record byte ranges, and fetch nearby ranges in coalesced reads. Only the ranges are shuffled,
so a single large package is read with the same parallelism as many small ones.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from voltrail.llm import zip_directory as zips
from voltrail.llm.batches import rows_to_batch, iter_rows
from voltrail.llm.warc_records import REVISIT, Capture, parse_index_line, parse_record
from voltrail.llm.workspace import resolve_filesystem
from voltrail.llm.zip_directory import CorruptArchiveError
from voltrail.operators.joins import join_summary
from voltrail.storage.folders import Location

MANIFEST = "manifest"

_INDEX_NAME = re.compile(r"indexes/.+\.cdxj?(\.gz)?")
_CORRUPTION_ERRORS = (CorruptArchiveError, UnicodeDecodeError, zlib.error)
_FETCH_BYTES = 1 << 20
_BATCH_ROWS = 5000

# Each row holds either a byte range (a split of the index ``member``, or one record) or an error.
_RANGE_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "member": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "error": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(Capture._fields, pa.string()),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_NULL_CAPTURE = (None,) * len(Capture._fields)


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List ``package`` URIs from the folder's manifest, falling back to all its WACZ files."""
    root = Location(spark, folder)
    if (root / MANIFEST).exists():
        names = spark.read.schema("name string").parquet((root / MANIFEST).path)
    else:
        files = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.wacz")
            .load(folder)
        )
        names = files.select(F.substring_index("path", "/", -1).alias("name"))
    return names.select(F.concat(F.lit(f"{root.real_uri()}/"), "name").alias("package"))


def read_packages(packages: DataFrame, split_bytes: int = 4 << 20) -> DataFrame:
    """Read the packages at the URIs in the ``package`` column into one row per indexed record.

    Output columns are ``package``, ``offset``, ``record_id``, ``record_type``, ``refers_to``, ``url``,
    ``date``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1), ``payload`` and ``error``.

    A corrupt package, index line or record produces an ``error`` row without affecting the others.
    A file that cannot be opened fails the task, which Spark retries. Null URIs are skipped,
    duplicate URIs are read once, and empty input produces an empty result.
    """
    range_schema = from_arrow_schema(_RANGE_SCHEMA)
    # Range rows are tiny but expensive to process, so AQE must not coalesce their partitions.
    num_partitions = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    uris = (
        packages.select("package")
        .dropna()
        .repartition(num_partitions, "package")
        .distinct()
    )
    index_splits = uris.mapInArrow(
        partial(_split_indexes, split_bytes=split_bytes), range_schema
    )
    record_ranges = index_splits.repartition(num_partitions).mapInArrow(
        _record_ranges, range_schema
    )
    split_id = F.floor(F.col("offset") / split_bytes)
    partitioned_ranges = record_ranges.repartition(num_partitions, "package", split_id)
    sorted_ranges = partitioned_ranges.sortWithinPartitions("package", "offset")
    return sorted_ranges.mapInArrow(_fetch_records, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's ``payload`` from the record it references, if present in ``records``."""
    originals = (
        records.where(F.col("record_type") != REVISIT)
        .groupBy(F.concat("record_id", "payload_digest").alias("target"))
        .agg(F.first("payload").alias("original"))
    )
    keyed_records = records.withColumn(
        "target", F.concat("refers_to", "payload_digest")
    )
    joined = join_summary(keyed_records, originals, "target", "left")
    return joined.withColumn("payload", F.coalesce("payload", "original")).select(
        records.columns
    )


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _split_indexes(
    batches: Iterable[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each uncompressed index into byte ranges. Compressed indexes are not splittable."""
    for (uri,) in (row for batch in batches for row in iter_rows(batch, "package")):
        splits = []
        try:
            with _open(uri) as source:
                members = zips.read_directory(source)
            indexes = {
                name: member
                for name, member in members.items()
                if _INDEX_NAME.fullmatch(name)
            }
            if not indexes:
                raise CorruptArchiveError("the package has no index")
            for name, index in indexes.items():
                split_size = (
                    split_bytes if _is_uncompressed(name, index) else max(index.size, 1)
                )
                splits += [
                    (uri, name, start, split_size, None)
                    for start in range(0, index.size, split_size)
                ]
        except _CORRUPTION_ERRORS as error:
            splits.append((uri, None, None, None, str(error)))
        yield rows_to_batch(splits, _RANGE_SCHEMA)


def _record_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for split in (
        row for batch in batches for row in iter_rows(batch, *_RANGE_SCHEMA.names)
    ):
        for row in [split] if split[-1] else _read_index_split(*split[:-1]):
            rows.append(row)
            if len(rows) == _BATCH_ROWS:
                yield rows_to_batch(rows, _RANGE_SCHEMA)
                rows = []
    yield rows_to_batch(rows, _RANGE_SCHEMA)


def _read_index_split(
    uri: str, index_name: str, start: int, length: int
) -> Iterator[tuple]:
    """Yield the byte range within the package of each record listed in an index split."""
    with _open(uri) as source:
        members = zips.read_directory(source)
        data_offsets = {}

        def resolve_record_range(line: bytes) -> tuple:
            filename, offset, size = parse_index_line(line)
            name = filename if filename in members else f"archive/{filename}"
            warc_member = members.get(name)
            if not warc_member or warc_member.method != zips.STORED:
                raise CorruptArchiveError(f"{name} is not a stored member")
            if not 0 <= offset <= offset + size <= warc_member.size:
                raise CorruptArchiveError(
                    f"{size} bytes at {offset} lie outside {name}"
                )
            if name not in data_offsets:
                data_offsets[name] = zips.data_offset(source, warc_member)
            return uri, name, data_offsets[name] + offset, size, None

        try:
            for line in _read_index_lines(
                source, index_name, members[index_name], start, length
            ):
                try:
                    yield resolve_record_range(line)
                except CorruptArchiveError as error:
                    yield uri, index_name, None, None, str(error)
        except _CORRUPTION_ERRORS as error:
            yield uri, index_name, None, None, str(error)


def _is_uncompressed(name: str, member: zips.Member) -> bool:
    return member.method == zips.STORED and not name.endswith(".gz")


def _read_index_lines(
    source: pa.NativeFile, name: str, member: zips.Member, start: int, length: int
) -> Iterator[bytes]:
    """Yield the index entries that start within the given byte range."""
    if member.method not in (zips.STORED, zips.DEFLATED):
        raise CorruptArchiveError(
            f"{name} has the unknown compression method {member.method}"
        )
    base_offset = zips.data_offset(source, member)
    position = max(start - 1, 0)
    chunks = zips.read_chunks(source, base_offset + position, base_offset + member.size)
    if member.method == zips.DEFLATED:
        chunks = zips.inflate(chunks, gzipped=False)
    if name.endswith(".gz"):
        chunks = zips.inflate(chunks, gzipped=True)
    for line in _iter_lines(chunks):
        if position >= start + length and _is_uncompressed(name, member):
            return
        if position >= start and line.strip() and not line.startswith(b"!"):
            yield line
        position += len(line) + 1


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _fetch_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ranges = iter_rows(batch, "package", "offset", "length", "error")
        for (uri, error), package_ranges in groupby(ranges, itemgetter(0, 3)):
            if error:
                yield rows_to_batch(
                    [(uri, None, *_NULL_CAPTURE, error) for _ in package_ranges],
                    _RECORD_SCHEMA,
                )
                continue
            with _open(uri) as source:
                for _, range_group in groupby(
                    package_ranges, lambda row: row[1] // _FETCH_BYTES
                ):
                    yield rows_to_batch(
                        list(_fetch_coalesced_ranges(source, list(range_group))),
                        _RECORD_SCHEMA,
                    )


def _fetch_coalesced_ranges(
    source: pa.NativeFile, ranges: list[tuple]
) -> Iterator[tuple]:
    """Fetch nearby byte ranges in a single read and yield the parsed records."""
    start = ranges[0][1]
    end = max(offset + length for _, offset, length, _ in ranges)
    data = source.read_at(
        max(min(end, source.size()) - start, 0), min(start, source.size())
    )
    for uri, offset, length, _ in ranges:
        try:
            yield uri, offset, *parse_record(
                data[offset - start : offset - start + length]
            ), None
        except _CORRUPTION_ERRORS as error:
            yield uri, offset, *_NULL_CAPTURE, str(error)
