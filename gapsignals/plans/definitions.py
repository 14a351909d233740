"""Reference SQL definitions that tests use to verify query results. Not optimized for scale.

Each file in `sql/` is one DuckDB query over the input tables. It can reference the results of other
files as tables by declaring them in a `-- uses:` line. The name `a_over_b` refers to query `a` with
the result of `b` substituted for the bronze table.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def _read_statement(name: str) -> str:
    query_name, _, bronze_override = name.partition("_over_")
    if bronze_override:
        return build_sql_definition(query_name).replace("bronze_bars", bronze_override)
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return `name` and its transitive dependencies in topological order."""
    bronze_override = name.partition("_over_")[2]
    uses_match = re.search(r"^-- uses: (.*)$", _read_statement(name), re.MULTILINE)
    direct_deps = (
        [bronze_override]
        if bronze_override
        else uses_match[1].split(", ") if uses_match else []
    )
    return [
        *dict.fromkeys(
            cte for dep in direct_deps for cte in _resolve_dependencies(dep)
        ),
        name,
    ]


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for a definition, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_statement(cte)})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}\n"


def has_sql_definition(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()
