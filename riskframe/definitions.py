"""Reference SQL definitions of the queries, used to validate their results with DuckDB.

Each package keeps its definitions in a ``sql`` directory, one file per result. A definition can
reference the input tables, or another definition by its file name.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def list_definitions() -> list[str]:
    """Return the names accepted by ``get_definition``."""
    return list(_SQL_FILES)


def get_definition(name: str) -> str:
    """Return the SQL for ``name``, with all of its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for relation in _RELATION_PATTERN.findall(sql):
        if relation in _SQL_FILES:
            ctes |= _resolve_dependencies(relation)
    return ctes | {name: sql}
