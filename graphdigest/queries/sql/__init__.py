"""DuckDB reference implementations of the queries, written for clarity and used to test their results.

Each file is a single ``SELECT`` over the input tables and the results of other files, referenced by name.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib import resources


@cache
def _load_sql_files() -> dict[str, str]:
    files = [
        file
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def names() -> list[str]:
    """Return the names of all statements."""
    return sorted(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a statement that needs only the input tables, with its SQL file dependencies included as CTEs."""
    sql_by_name = _load_sql_files()
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            set(re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql_by_name[current]))
            & sql_by_name.keys()
        )
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    ctes = [
        f"{cte} AS MATERIALIZED (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
