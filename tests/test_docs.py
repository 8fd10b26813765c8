"""Tests that the documentation stays in sync with the code."""

from __future__ import annotations

import re
from pathlib import Path

from voltrail.plans.registry import all_queries


def test_docs_list_every_registered_query_with_its_description():
    text = (Path(__file__).parent.parent / "docs" / "QUERIES.md").read_text(
        encoding="utf-8"
    )
    documented_queries = dict(
        re.findall(r"^\| `(\w+)` \| (.*?) \|", text, re.MULTILINE)
    )
    assert documented_queries == {
        name: query.__doc__ for name, query in all_queries().items()
    }
