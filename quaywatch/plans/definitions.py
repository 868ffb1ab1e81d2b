"""Reference DuckDB SQL for each query, used by the tests to verify the Spark plans.

The statements use naive implementations (range joins, correlated subqueries, full-partition windows)
and share no code with the Spark plans. They read the input tables as views of the same names.

A file's `-- uses:` lines list its dependencies, which are included as CTEs. `a as b` includes file `a`
under the alias `b`, which also applies to the files listed after it.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def names() -> set[str]:
    """Return the names of the queries that have reference SQL."""
    return {
        file.name.removesuffix(".sql")
        for file in _SQL_FOLDER.iterdir()
        if file.is_file()
    }


def statement(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    body = _collect_sql_parts(name, ctes)
    if not ctes:
        return body
    cte_sql = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body})"


def _collect_sql_parts(name: str, ctes: dict[str, str]) -> str:
    sql = (
        (_SQL_FOLDER if name in names() else _SQL_FOLDER / "parts")
        .joinpath(f"{name}.sql")
        .read_text("utf-8")
    )
    directives = re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE)
    for dependency in (
        dependency for directive in directives for dependency in directive.split(", ")
    ):
        source, _, alias = dependency.partition(" as ")
        if (alias or source) not in ctes:
            ctes[alias or source] = _collect_sql_parts(source, ctes)
    return sql
