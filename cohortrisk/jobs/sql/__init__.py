"""Reference implementations of the deterministic jobs in DuckDB SQL.

These queries are written for clarity, not for scale, and share no code with the jobs. Each
file holds one query over the raw tables and may reference any other file by name as a table.
"""

import re
from importlib.resources import files

_QUERIES = {
    path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
    for path in files(__name__).iterdir()
    if path.name.endswith(".sql")
}


def names() -> list[str]:
    return sorted(_QUERIES)


def _resolve_dependencies(name: str) -> list[str]:
    table_refs = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _QUERIES[name])
    dependencies = (
        dep
        for table in table_refs
        if table in _QUERIES
        for dep in _resolve_dependencies(table)
    )
    return list(dict.fromkeys([*dependencies, name]))


def build_statement(name: str) -> str:
    """Build a complete SQL statement for the named query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_QUERIES[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
