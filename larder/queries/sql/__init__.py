"""Reference implementations of the queries in DuckDB SQL, over the same input tables.

Each file is named for the result it computes, and the tests compare it with the query of the same name.
Within a file, ``$name`` is a placeholder for the result of another file.
"""

from __future__ import annotations

import re
from importlib import resources


def names() -> set[str]:
    """Return the names of the available SQL statements."""
    files = resources.files(__name__).iterdir()
    return {
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    }


def build_statement(name: str) -> str:
    """Return the named SQL statement with its placeholders recursively inlined as subqueries."""
    template = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{build_statement(match[1])})", template
    )
