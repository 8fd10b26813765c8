"""Read and write individual WARC 1.1 HTTP response records and their CDXJ index lines."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import string
from typing import NamedTuple
from urllib.parse import quote

from voltrail.llm.zip_directory import CorruptArchiveError, inflate

RESPONSE, REVISIT = "response", "revisit"

# Standard WARC profile for a revisit whose payload duplicates an earlier record's.
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"
_HOST_AND_PATH = re.compile(r"(?:[a-z][a-z0-9+.-]*://)?(?:www\.)?([^/?#]*)/?([^#]*)")


class Capture(NamedTuple):
    """A parsed WARC record. Revisits have no ``payload`` but keep the original size and digest."""

    record_id: str | None
    record_type: str | None
    refers_to: str | None
    url: str | None
    date: str | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def percent_encode_url(url: str | None) -> str:
    """Percent-encode spaces, control characters and non-ASCII text to make a URL header-safe."""
    return quote(url or "about:blank", safe=string.punctuation)


def format_record(capture: Capture) -> bytes:
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": capture.payload_bytes,
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (capture.payload or b"")
    warc_headers = {
        "WARC-Type": capture.record_type,
        "WARC-Record-ID": f"<{capture.record_id}>",
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.url,
        "WARC-Payload-Digest": f"sha1:{capture.payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if capture.record_type == REVISIT:
        warc_headers |= {
            "WARC-Refers-To": f"<{capture.refers_to}>",
            "WARC-Profile": _IDENTICAL_PAYLOAD,
        }
    return _format_header("WARC/1.1", warc_headers) + block + _BLANK_LINE


def parse_record(data: bytes) -> Capture:
    """Parse one optionally gzipped record and verify its digest. The payload is not decoded."""
    if data.startswith(_GZIP_MAGIC):
        data = b"".join(inflate([data], gzipped=True))
    warc_headers, block = _split_header(data)
    length = warc_headers.get("content-length", "")
    if (
        not data.startswith(b"WARC/")
        or not length.isdecimal()
        or len(block) < int(length)
    ):
        raise CorruptArchiveError("this is not a whole WARC record")
    block = block[: int(length)]
    is_http = warc_headers.get("content-type", "").startswith("application/http")
    http_headers, payload = _split_header(block) if is_http else ({}, block)

    algorithm, _, expected_digest = warc_headers.get(
        "warc-payload-digest", ""
    ).partition(":")
    expected_digest = (
        expected_digest.upper()
        if algorithm.lower() == "sha1" and len(expected_digest) == 32
        else None
    )
    if warc_headers.get("warc-type") == REVISIT:
        size = http_headers.get("content-length", "")
        payload_fields = (
            int(size) if size.isdecimal() and len(size) < 19 else None,
            expected_digest,
            None,
        )
    else:
        payload_fields = len(payload), sha1_base32(payload), payload
        if expected_digest not in (None, payload_fields[1]):
            raise CorruptArchiveError("the payload does not match its digest")
    names = ("record-id", "type", "refers-to", "target-uri", "date")
    return Capture(
        *(_strip_angle_brackets(warc_headers.get(f"warc-{name}")) for name in names),
        *payload_fields,
    )


def format_index_line(
    capture: Capture, filename: str, offset: int, length: int
) -> bytes:
    """Format a CDXJ line that sorts by reversed host name (SURT order), path and timestamp."""
    host, path = _HOST_AND_PATH.match(capture.url.lower()).groups()
    entry = {
        "url": capture.url,
        "mime": "warc/revisit" if capture.record_type == REVISIT else "text/html",
        "status": "200",
        "digest": f"sha1:{capture.payload_digest}",
        "length": length,
        "offset": offset,
        "filename": filename,
    }
    surt_host = ",".join(reversed(host.split(".")))
    timestamp = re.sub(r"\D", "", capture.date)
    return f"{surt_host})/{path} {timestamp} {json.dumps(entry)}\n".encode()


def parse_index_line(line: bytes) -> tuple[str, int, int]:
    """Return the file name, offset and length of the record referenced by a CDXJ line."""
    try:
        entry = json.loads(line.split(b" ", 2)[2])
        location = str(entry["filename"]), int(entry["offset"]), int(entry["length"])
    except (LookupError, TypeError, ValueError) as error:
        raise CorruptArchiveError(f"unreadable index line: {line[:80]!r}") from error
    return location


def _format_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _split_header(data: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields after the first line, keyed by lower-case name, and the body."""
    header, _, body = data.partition(_BLANK_LINE)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    parts = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in parts}, body


def _strip_angle_brackets(value: str | None) -> str | None:
    return value[1:-1] if value and value[0] + value[-1] == "<>" else value
