"""Reference implementations of the queries in DuckDB SQL.

These statements favour easy verification over speed: they compare all pairs of positions and build
the gold rows in full. Each file lists its dependencies on a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_SEPARATION_CALL = re.compile(
    r"great_circle\(([^(),]+), ([^(),]+), ([^(),]+), ([^(),]+)\)"
)


def load_sql(name: str, *extra_dirs: Path) -> str:
    """Load the named SQL file as a self-contained statement, with its dependencies as CTEs."""
    sql_dirs = [*extra_dirs, _SQL_DIR]
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql = next(
            p for d in sql_dirs if (p := d / f"{cte_name}.sql").exists()
        ).read_text("utf-8")
        for dependencies in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    statement = f"WITH {definitions}\nSELECT * FROM {name}"
    formula = (_SQL_DIR / "great_circle.sql").read_text("utf-8")
    return _SEPARATION_CALL.sub(
        lambda match: f"(\n{formula.format(*match.groups())})", statement
    )
