"""Reference implementations of the jobs in DuckDB SQL, used by the tests to verify results.

A job's query is in `sql/<job>.sql` next to its module. It references the input tables by name and
may also use the shared CTEs in `plans/sql/shared` as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_statements() -> dict[str, str]:
    """Return the complete SQL statement for each job that has one."""
    return {
        name: with_shared_ctes(sql)
        for name, sql in _read_sql_files("*/sql/*.sql").items()
    }


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that a statement references, in dependency order."""
    shared_ctes = _read_sql_files("plans/sql/shared/*.sql")
    required_ctes = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in shared_ctes and name not in required_ctes:
                collect_dependencies(shared_ctes[name])
                required_ctes[name] = f"{name} AS (\n{shared_ctes[name]})"

    collect_dependencies(statement)
    if not required_ctes:
        return statement
    return (
        "WITH "
        + ",\n".join(required_ctes.values())
        + f"\nSELECT * FROM (\n{statement})"
    )


def _read_sql_files(pattern: str) -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(_PACKAGE_DIR.glob(pattern))
    }
