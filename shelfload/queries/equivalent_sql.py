"""DuckDB SQL equivalents of the built-in jobs, for verifying their results against a second engine.

`sql/<job>.sql` contains one statement per job, which references the standard tables by name.
`sql/shared/<view>.sql` contains the views shared by several statements.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent / "sql"


def equivalent_sql() -> dict[str, str]:
    """Return a mapping of job name to SQL statement for every job that has one."""
    return {
        job_name: get_job_sql(job_name) for job_name in _read_statements(_SQL_FOLDER)
    }


def get_job_sql(job_name: str) -> str:
    return inline_shared_views(_read_statements(_SQL_FOLDER)[job_name])


def inline_shared_views(statement: str) -> str:
    """Return the statement with the shared views it depends on prepended as CTEs."""
    return _prepend_ctes(statement, _read_statements(_SQL_FOLDER / "shared"))


@cache
def _read_statements(folder: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(folder.glob("*.sql"))
    }


def _prepend_ctes(statement: str, views: dict[str, str]) -> str:
    ctes = [
        f"{name} AS (\n{views[name]})"
        for name in dict.fromkeys(_resolve_view_dependencies(statement, views))
    ]
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"
        if ctes
        else statement
    )


def _resolve_view_dependencies(statement: str, views: dict[str, str]) -> list[str]:
    """Return the views a statement depends on, directly or transitively, in dependency order."""
    direct_deps = [
        name
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement)
        if name in views
    ]
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_view_dependencies(views[name], views), name)
    ]
