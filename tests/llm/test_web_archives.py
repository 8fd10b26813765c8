"""Tests for web archive packages: round trips, zipfile compatibility and corrupt input."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import random
import zipfile
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import prose
from voltrail.llm import zip_directory as zips
from voltrail.llm.archive_reader import list_packages, read_packages, resolve_revisits
from voltrail.llm.archive_writer import extract_page_id, write_packages

SCHEMA = "page_id long, url string, html string"


def build_warc_record(payload: bytes, digest_of: bytes | None = None) -> bytes:
    digest = base64.b32encode(hashlib.sha1(digest_of or payload).digest())
    header = (
        b"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Payload-Digest: sha1:%s\r\n"
        % digest
    )
    return header + b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (len(payload), payload)


def write_test_package(
    path, records, index_name, compression=zipfile.ZIP_STORED, more_lines=()
) -> None:
    lines, offset = [b"!meta 0 {}\n"], 0
    for record in records:
        entry = {
            "filename": "a.warc",
            "offset": str(offset),
            "length": str(len(record)),
        }
        lines.append(f"key 2025 {json.dumps(entry)}\n".encode())
        offset += len(record)
    lines += more_lines
    with zipfile.ZipFile(path, "w") as package:
        index = b"".join(
            map(gzip.compress, lines) if index_name.endswith(".gz") else lines
        )
        package.writestr(f"indexes/{index_name}", index, compression)
        package.writestr("archive/a.warc", b"".join(records))


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 100])
def test_reads_members_written_by_zipfile(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {"first": b"PK\x05\x06" * 90, "dir/é": b"", "last": b"z" * 7}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"PK\x05\x06" + b" " * 30
        for name, content in contents.items():
            package.writestr(name, content)
    assert (b"PK\x06\x06" in buffer.getvalue()) == (zip64_from == 100)
    source = pa.BufferReader(buffer.getvalue())
    assert contents == {
        name: zips.read_range(source, zips.data_offset(source, member), member.size)
        for name, member in zips.read_directory(source).items()
    }


def test_reads_member_at_offset_beyond_4_gib(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as file:
        file.seek(5 << 30)
        with zipfile.ZipFile(file, "w") as package:
            package.writestr("far", b"away")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as source:
        offset = zips.data_offset(source, zips.read_directory(source)["far"])
        assert offset > 5 << 30 and zips.read_range(source, offset, 4) == b"away"


def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    rng = random.Random(0)
    bodies = [
        None,
        "",
        "é\r\n\r\nWARC/1.1\r\n",
        "same",
        "same",
        "same",
        prose(rng, 600_000),
    ]
    bodies += [prose(rng, 80) for _ in range(200)]
    rows = [
        (n - 4, f"https://www.example.org/{n}", html) for n, html in enumerate(bodies)
    ]
    rows += [(None, None, "same"), (-1, "a b\r\nWARC-Type: x", "same")]
    pages = (
        spark.createDataFrame(rows, SCHEMA)
        .withColumn("original", F.lit("mine"))
        .coalesce(2)
    )
    packages = write_packages(pages, str(tmp_path / "a b"), package_bytes=20_000)
    (tmp_path / "a b" / "part-of-a-lost-task.wacz").write_bytes(b"PK")
    records = resolve_revisits(
        read_packages(list_packages(spark, str(tmp_path / "a b")), 1000)
    )
    id_columns = {
        "page": extract_page_id("record_id"),
        "original": extract_page_id("refers_to"),
    }
    actual = records.withColumns(id_columns).collect()

    expected = Counter((page_id, (html or "").encode()) for page_id, _, html in rows)
    assert Counter((row.page, bytes(row.payload)) for row in actual) == expected
    for row in actual:
        digest = base64.b32encode(hashlib.sha1(row.payload).digest()).decode()
        assert (row.payload_bytes, row.payload_digest) == (len(row.payload), digest)
    revisits = {
        row.page: row.original for row in actual if row.record_type != "response"
    }
    assert revisits == {-3: -4, 0: -1, 1: -1}
    assert {"about:blank", "a%20b%0D%0AWARC-Type:%20x"} < {row.url for row in actual}

    paths = [uri.removeprefix("file:") for (uri,) in packages.collect()]
    assert len(paths) > 4
    with zipfile.ZipFile(paths[0]) as package:
        assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
            b"WARC/1.1\r\n"
        )
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
            assert resource["hash"] == f"sha256:{digest}"


def test_small_payloads_are_not_written_as_revisit_records(spark, tmp_path):
    pages = spark.createDataFrame(
        [(n, "u", "ab" + "c" * (n % 2)) for n in range(4)], SCHEMA
    )
    records = read_packages(write_packages(pages, str(tmp_path), min_revisit_bytes=3))
    assert records.filter("record_type = 'revisit'").select(
        "payload_bytes"
    ).collect() == [(3,)]
    with pytest.raises(FileExistsError):
        write_packages(pages, str(tmp_path))


def test_reads_third_party_packages_and_isolates_corrupt_input(spark, tmp_path):
    # The corrupt records and files are synthetic.
    valid_record = build_warc_record(b"good")
    corrupt_records = [
        valid_record[:-9],
        gzip.compress(valid_record)[:-3],
        build_warc_record(b"evil", digest_of=b"good"),
    ]
    invalid_index_lines = [
        b"junk\n",
        b'k 1 {"filename": "b.warc", "offset": 0, "length": 1}\n',
    ]
    write_test_package(
        tmp_path / "1.wacz", [valid_record, gzip.compress(valid_record)], "index.cdx.gz"
    )
    write_test_package(
        tmp_path / "2 é.wacz", [valid_record], "index.cdx", zipfile.ZIP_DEFLATED
    )
    write_test_package(
        tmp_path / "3.wacz",
        [*corrupt_records, valid_record],
        "index.cdxj",
        more_lines=invalid_index_lines,
    )
    (tmp_path / "4.wacz").write_bytes((tmp_path / "1.wacz").read_bytes()[:-5])
    packages = list_packages(spark, str(tmp_path))
    input_packages = packages.union(packages).union(spark.sql("SELECT NULL"))
    actual = read_packages(input_packages).collect()
    assert [(r.record_type, r.payload) for r in actual if not r.error] == [
        ("resource", b"good")
    ] * 4
    assert Counter(row.package[-6:] for row in actual if row.error) == {
        "3.wacz": 5,
        "4.wacz": 1,
    }


def test_empty_table_produces_no_records(spark, tmp_path):
    packages = write_packages(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert read_packages(packages).collect() == []
