"""Reference implementations of the jobs in plain DuckDB SQL.

Each query is stored next to its job as ``NAME.sql`` and reads the input tables as views. Queries
favour clarity over scalability, and the tests compare each job's output against them. A
``-- Uses: a, b`` line declares dependencies on other queries; widely shared ones are stored here.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.parent.rglob("*.sql")}


def has_query(name: str) -> bool:
    """Return whether the job has a reference SQL query."""
    return name in _find_sql_files()


def build_query(name: str) -> str:
    """Build a self-contained query with all dependencies inlined as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    queries: dict[str, str] = {}
    for line in re.findall(r"^-- Uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            queries.update(_resolve_dependencies(dependency))
    return {**queries, name: sql}
