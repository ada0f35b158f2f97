"""The analysis jobs: citation windows, author roles, impact, links, audits.

Beside the modules lie ``<report>.sql`` files: each states in DuckDB SQL,
over the raw input tables, what the report of that name returns. The
tests compare the Spark plans with them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Report name -> DuckDB SQL giving its expected rows."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
