"""DuckDB equivalents of the queries expressible in SQL, written for clarity rather than speed.

`NAME.sql` implements the query of that name over views named after the tables, and assumes a UTC
connection time zone. Inside a statement, `$other` expands to the contents of `other.sql` in
parentheses. The files in `parts/` are only used through these placeholders.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files(__name__)


def names() -> list[str]:
    """Return the names of the queries that have a SQL implementation."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_FOLDER.iterdir()
        if file.name.endswith(".sql")
    )


def render_statement(name: str) -> str:
    """Return the named SQL statement with its placeholders expanded recursively."""
    file = _SQL_FOLDER / f"{name}.sql"
    template = (
        file if file.is_file() else _SQL_FOLDER / "parts" / file.name
    ).read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{render_statement(match[1])})", template
    )
