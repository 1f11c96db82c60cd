"""Reference implementations of the jobs as DuckDB queries over views of the input tables, for cross-checking.

Each file is named for what it computes. A query may reference other queries by name, and
:func:`build_statement` inlines those as common table expressions. The queries favour readability over speed.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _read_sql_files() -> dict[str, str]:
    entries = (
        entry for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in entries
    }


def names() -> list[str]:
    """Return the sorted names of all queries, including shared subqueries."""
    return sorted(_read_sql_files())


def build_statement(name: str) -> str:
    """Build a SQL statement for the named query that depends only on the input tables."""
    *dependencies, _ = _resolve_dependencies(name)
    if not dependencies:
        return _read_sql_files()[name]
    ctes = ",\n".join(f"{dep} AS (\n{_read_sql_files()[dep]})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{_read_sql_files()[name]})"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the query's transitive dependencies in topological order, followed by the query itself."""
    sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _read_sql_files()[name])
    dependencies = [
        dep
        for source in sources
        if source in _read_sql_files()
        for dep in _resolve_dependencies(source)
    ]
    return list(dict.fromkeys([*dependencies, name]))
