"""Fault injection for crash recovery tests."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest


@contextmanager
def crash_after(owner: type, method: str) -> Iterator[None]:
    """Inject a crash after the first call to ``method`` completes and assert the block raises it."""
    original = getattr(owner, method)

    def call_then_raise(*args, **kwargs):
        original(*args, **kwargs)
        raise RuntimeError("simulated crash")

    with patch.object(owner, method, call_then_raise), pytest.raises(
        Exception, match="simulated"
    ):
        yield
