"""A ``foreach`` writer that logs messages to a shared directory."""

from __future__ import annotations

import uuid
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Row

_RECORD = pa.struct(
    [
        ("partition_id", pa.int64()),
        ("msg_offset", pa.int64()),
        ("key", pa.large_string()),
        ("value", pa.large_string()),
    ]
)
_BUFFER_CHARACTERS = 32 * 2**20
_ROW_OVERHEAD = 100


class MessageLog:
    """Log each message as one Parquet record.

    Each task attempt writes its own hidden files and renames them once they are complete, so an
    executor failure can leave duplicate records but never exposes a partially written file.
    """

    def __init__(self, uri: str) -> None:
        self._uri = quote(uri.replace("s3a://", "s3://", 1), safe=":/@")
        self._rows: list[Row] = []
        self._characters = 0

    def process(self, message: Row) -> None:
        self._rows.append(message)
        self._characters += _ROW_OVERHEAD + len(message[-1] or "")
        if self._characters >= _BUFFER_CHARACTERS:
            self._flush()

    def close(self, error: BaseException | None) -> None:
        if error is None and self._rows:
            self._flush()

    def _flush(self) -> None:
        fs, log_dir = FileSystem.from_uri(self._uri)
        filename = f"{uuid.uuid4().hex}.parquet"
        table = pa.Table.from_struct_array(pa.array(self._rows, _RECORD))
        pq.write_table(table, f"{log_dir}/_{filename}", filesystem=fs)
        fs.move(f"{log_dir}/_{filename}", f"{log_dir}/{filename}")
        self._rows, self._characters = [], 0
