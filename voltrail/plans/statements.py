"""DuckDB reference SQL that defines each query's expected result, independent of its implementation."""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).parent
_SHARED_SQL_DIR = _ROOT / "shared"
_INCLUDE_PATTERN = re.compile(r"^-- include (\w+)$", re.MULTILINE)


def load_sql_statements() -> dict[str, str]:
    """Load SQL keyed by query name, expanding ``-- include NAME`` with the CTEs in ``shared``."""
    files = sorted(
        path for path in _ROOT.glob("*/*.sql") if path.parent != _SHARED_SQL_DIR
    )
    return {path.stem: _expand_includes(path) for path in files}


def _expand_includes(path: Path) -> str:
    sql = path.read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: _expand_includes(_SHARED_SQL_DIR / f"{match[1]}.sql"), sql
    )
