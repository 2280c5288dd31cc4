"""Reference SQL implementations of the plans, in DuckDB's dialect.

Each is stored next to its plan as `<name>.sql` and is written for simplicity rather than scalability. The tests
compare plan output against them. A file can declare dependencies on other files with a `-- uses: a, b` line.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def names() -> list[str]:
    return list(_find_sql_files())


def _load_with_dependencies(name: str) -> dict[str, str]:
    query = _find_sql_files()[name].read_text(encoding="utf-8")
    dependencies = {}
    for line in query.splitlines():
        if line.startswith(_USES_PREFIX):
            for dependency_name in line.removeprefix(_USES_PREFIX).split(","):
                dependencies |= _load_with_dependencies(dependency_name.strip())
    return dependencies | {name: query}


def sql(name: str) -> str:
    """Build a single query with its dependencies inlined as CTEs. It reads views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{query})"
        for cte_name, query in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
