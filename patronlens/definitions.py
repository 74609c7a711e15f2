"""Reference SQL definitions that document the results and serve as test oracles for the Spark plans.

Each is a DuckDB query in a ``sql`` directory next to the code it describes, written for clarity
rather than scale. Queries reference source tables and other definitions by name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def list_definition_names() -> set[str]:
    return set(_load_sql_files())


def get_sql_definition(name: str) -> str:
    """Return the named definition as a single SQL statement over the source tables."""
    return prepend_definitions(f"SELECT * FROM {name}")


def prepend_definitions(query: str) -> str:
    """Prepend the definitions that ``query`` depends on as CTEs, in dependency order."""
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for name in _TABLE_NAME.findall(sql):
            if name in _load_sql_files() and name not in ctes:
                add_dependencies(_load_sql_files()[name])
                ctes[name] = f"{name} AS MATERIALIZED (\n{_load_sql_files()[name]})"

    add_dependencies(query)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM ({query})"
