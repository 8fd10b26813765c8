"""Write pages as web archive packages (WACZ): ZIP files containing WARC records and an index."""

from __future__ import annotations

import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.functions.times import to_utc
from voltrail.llm import warc_records as warc
from voltrail.llm.archive_reader import MANIFEST, list_packages
from voltrail.llm.batches import iter_rows, split_batches_by_size, text_bytes
from voltrail.llm.workspace import Workspace, resolve_filesystem
from voltrail.storage.folders import Location

_WARC_NAME = "data.warc.gz"
_MAX_PACKAGE_RECORDS = 100_000


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    package_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one WARC record per ``(page_id, url, html)`` row to packages in a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID becomes
    a response record and the others become revisits. Each task writes uniquely named packages and
    only those in the manifest are read, so task retries do not introduce duplicate records.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. Pages with
    a null ID and all rows tied for the lowest ID are written as responses. Other columns are
    ignored, and empty input produces no packages.
    """
    spark = pages.sparkSession
    target = Location(spark, folder)
    if not target.is_empty():
        raise FileExistsError(f"{folder} is not empty")
    target.make_folder()
    payloads = pages.select(
        F.col("page_id").cast("long"), "url", text_bytes("html").alias("body")
    )
    payloads = payloads.withColumn("content", F.unhex(F.sha2("body", 256)))
    duplicate_groups = (
        payloads.filter(F.length("body") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .filter(F.col("original") < F.col("last"))
    )
    originals = Workspace(spark, "revisits").finish(duplicate_groups.drop("last"))
    write_partition = partial(
        _write_partition,
        folder=target.real_uri(),
        crawl=uuid.uuid4().hex,
        date=f"{to_utc(captured_at or datetime.now(timezone.utc)):%Y-%m-%dT%H:%M:%SZ}",
        package_bytes=package_bytes,
    )
    records = payloads.join(originals, "content", "left").drop("content")
    records.mapInArrow(write_partition, "name string").write.parquet(
        (target / MANIFEST).path
    )
    return list_packages(spark, folder)


def extract_page_id(record_id_column: str) -> Column:
    """Extract the page ID from record IDs generated by ``write_packages``; null for other IDs."""
    return F.regexp_extract(
        record_id_column, r"^urn:x-crawl:\w+:page:(-?\d+)$", 1
    ).try_cast("long")


def _write_partition(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    crawl: str,
    date: str,
    package_bytes: int,
) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_filesystem(folder)
    captures = _iter_captures(batches, f"urn:x-crawl:{crawl}:page", date)
    for first_capture in captures:
        name = f"part-{uuid.uuid4().hex}.wacz"
        with filesystem.open_output_stream(
            f"{path}/{name}", buffer_size=1 << 20
        ) as sink:
            _write_package(sink, chain([first_capture], captures), package_bytes)
        yield pa.record_batch({"name": [name]})


def _iter_captures(
    batches: Iterable[pa.RecordBatch], id_prefix: str, date: str
) -> Iterator[warc.Capture]:
    for batch in split_batches_by_size(batches, "body"):
        for page_id, url, body, original_id in iter_rows(
            batch, "page_id", "url", "body", "original"
        ):
            is_revisit = None not in (page_id, original_id) and page_id != original_id
            yield warc.Capture(
                record_id=f"{id_prefix}:{uuid.uuid4() if page_id is None else page_id}",
                record_type=warc.REVISIT if is_revisit else warc.RESPONSE,
                refers_to=f"{id_prefix}:{original_id}" if is_revisit else None,
                url=warc.percent_encode_url(url),
                date=date,
                payload_bytes=len(body),
                payload_digest=warc.sha1_base32(body),
                payload=None if is_revisit else body,
            )


def _write_package(
    sink: pa.NativeFile, captures: Iterator[warc.Capture], target_bytes: int
) -> None:
    """Write captures until the package is full, gzipping each separately for random access."""
    index_lines: list[bytes] = []
    page_entries = [{"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}]

    def iter_compressed_records() -> Iterator[bytes]:
        offset = 0
        for capture in captures:
            record = zlib.compress(warc.format_record(capture), 1, zlib.MAX_WBITS | 16)
            index_lines.append(
                warc.format_index_line(capture, _WARC_NAME, offset, len(record))
            )
            page_entries.append({"url": capture.url, "ts": capture.date})
            yield record
            offset += len(record)
            if offset >= target_bytes or len(index_lines) == _MAX_PACKAGE_RECORDS:
                return

    with zipfile.ZipFile(sink, "w", zipfile.ZIP_STORED) as package:
        resources = [
            _add_member(package, f"archive/{_WARC_NAME}", iter_compressed_records())
        ]
        resources.append(
            _add_member(package, "indexes/index.cdxj", sorted(index_lines))
        )
        page_lines = (f"{json.dumps(page)}\n".encode() for page in page_entries)
        resources.append(_add_member(package, "pages/pages.jsonl", page_lines))
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _add_member(package, "datapackage.json", [json.dumps(descriptor).encode()])


def _add_member(
    package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]
) -> dict[str, object]:
    digest, size = hashlib.sha256(), 0
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            size += member.write(chunk)
            digest.update(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }
