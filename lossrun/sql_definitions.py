"""Reference DuckDB SQL definitions that the queries are tested against.

The definitions live in the ``sql`` directory next to each package's queries. A statement can
include another as a subquery by referencing its name in double braces.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_sql_definitions() -> dict[str, str]:
    """Load the SQL statements by name, expanding includes so they depend only on input tables."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    templates = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def expand_includes(name: str) -> str:
        return _INCLUDE_PATTERN.sub(
            lambda match: f"(\n{expand_includes(match[1])})", templates[name]
        )

    return {name: expand_includes(name) for name in templates}
