"""Reference SQL statements that define the expected query results.

They target DuckDB, favor clarity over speed, and read from views named after the input tables.
A first line ``-- uses: a, b as c`` declares dependencies, exposing the result of ``a.sql`` as ``a``
and the result of ``b.sql`` as ``c``.
"""

from __future__ import annotations

from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"
_SQL_FILES = {file.stem: file for file in Path(__file__).parents[1].rglob("*.sql")}


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_SQL_FILES)


def build_sql(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _gather(name, ctes)
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{body}\n)" for cte_name, body in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _gather(name: str, ctes: dict[str, str]) -> None:
    body = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    if body.startswith(_DEPENDENCY_PREFIX):
        for dependency in (
            body.splitlines()[0].removeprefix(_DEPENDENCY_PREFIX).split(",")
        ):
            source, _, alias = dependency.strip().partition(" as ")
            _gather(source, ctes)
            if alias:
                ctes[alias] = f"SELECT * FROM {source}"
    ctes.setdefault(name, body)
