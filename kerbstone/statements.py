"""Reference SQL statements that define the expected query results.

A query's ``NAME.sql`` is stored next to its code. It is written for DuckDB, without regard to scale, and the tests
validate the query against it. A ``-- uses: a, b`` line makes the named statements available as tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_statement(name: str) -> bool:
    """Return whether the query has a reference SQL statement."""
    return name in _load_statements()


def get_statement(name: str) -> str:
    """Return a query's self-contained SQL, which references the input tables by name."""
    return inline_dependencies(_load_statements()[name])


def inline_dependencies(sql: str) -> str:
    """Prepend the statement's transitive dependencies as common table expressions."""
    ctes = [
        f"{name} AS (\n{_load_statements()[name]})"
        for name in dict.fromkeys(_find_dependencies(sql))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})" if ctes else sql


def _find_dependencies(sql: str) -> list[str]:
    direct_deps = [
        name.strip() for line in _USES_PATTERN.findall(sql) for name in line.split(",")
    ]
    return [
        dep
        for name in direct_deps
        for dep in (*_find_dependencies(_load_statements()[name]), name)
    ]
