"""Reference SQL for validating query results on another engine.

Statements are stored in each package's `sql` directory, use the DuckDB dialect and run against the
tables in a data directory. A statement can reference another's result by file name if it declares
the dependency on its first line: `-- uses: a, b`.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_sql(name: str) -> bool:
    return name in _load_statements()


def build_standalone_sql(name: str) -> str:
    """Return the named statement as self-contained SQL."""
    return with_dependency_ctes(_load_statements()[name])


def with_dependency_ctes(statement: str) -> str:
    """Prepend the statement's direct and transitive dependencies as CTEs."""
    ctes = [
        f"{name} AS (\n{_load_statements()[name]})"
        for name in dict.fromkeys(_resolve_dependencies(statement))
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )


def _resolve_dependencies(statement: str) -> list[str]:
    """Return the names of the statement's dependencies, each preceded by its own dependencies."""
    names = [
        name for line in _USES_PATTERN.findall(statement) for name in line.split(", ")
    ]
    return [
        dep
        for name in names
        for dep in (*_resolve_dependencies(_load_statements()[name]), name)
    ]
