"""Independent DuckDB SQL reference implementations of the predefined queries.

Each `.sql` file is one SELECT, named for what it computes. It may reference the exported tables and
the other files by name. `$white_space` is a placeholder for a string of all Unicode whitespace characters.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

from tillhouse.functions.text import WHITE_SPACE


@cache
def _load_statements() -> dict[str, str]:
    sql_files = (
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def _resolve_dependencies(query: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
        if name in _load_statements() and name not in dependencies:
            dependencies |= {
                **_resolve_dependencies(_load_statements()[name]),
                name: _load_statements()[name],
            }
    return dependencies


def with_ctes(query: str) -> str:
    """Build a runnable statement from `query`, including every SQL file it depends on as a CTE."""
    ctes = {**_resolve_dependencies(query), "result": query}
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM result".replace(
        "$white_space", f"'{WHITE_SPACE}'"
    )


def expected_sql(name: str) -> str:
    return with_ctes(_load_statements()[name])
