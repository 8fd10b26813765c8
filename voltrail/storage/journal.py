"""A commit log of sequentially numbered JSON files. The latest entry holds the current state."""

from __future__ import annotations

import json
from typing import Any

from voltrail.storage.folders import Location


class Journal:
    """An append-only log with one file per entry, so entries appear atomically on any store."""

    def __init__(self, folder: Location) -> None:
        self._folder = folder
        self._last_seen = 0

    def latest(self) -> dict[str, Any]:
        """Return the latest entry, or ``{"number": 0}`` if the journal is empty.

        Entry numbers are contiguous, so an exponential search avoids listing the directory.
        """
        step = 1
        while step:
            if self._file(self._last_seen + step).exists():
                self._last_seen += step
                step *= 2
            else:
                step //= 2
        if not self._last_seen:
            return {"number": 0}
        return json.loads(self._file(self._last_seen).read_text())

    def add(self, entry: dict[str, Any]) -> None:
        """Write the entry under its ``number``. Fail if another writer already used that number."""
        self._file(entry["number"]).create_text(json.dumps(entry))

    def _file(self, number: int) -> Location:
        return self._folder / f"{number:010d}.json"
