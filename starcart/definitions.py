"""Reference SQL definitions, in DuckDB's dialect, that query results are tested against.

Each package stores them in its `sql` directory. They specify the expected result as simply as possible,
without regard for scalability, and can include one another as subqueries with `${name}`.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_SQL_FILES)


def load_definition(name: str) -> str:
    """Return a self-contained query over a data directory's tables, expanding `${name}` references recursively."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{load_definition(match[1])})",
        _SQL_FILES[name].read_text(),
    )
