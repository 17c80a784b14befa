"""Reference SQL definitions of the queries, used to validate results in DuckDB.

Each ``<name>.sql`` file is stored next to its Spark implementation and reads the study tables
through views of the same names. A ``-- uses: a, b`` line declares dependencies, making the
statements in ``a.sql`` and ``b.sql`` available as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_definition(name: str, *extra_dirs: Path) -> str:
    """Return the query in ``<name>.sql`` with its transitive dependencies included as CTEs."""
    search_dirs = [Path(__file__).parent, *extra_dirs]
    sql_files = {
        path.stem: path
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }
    statements: dict[str, str] = {}

    def add_with_dependencies(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_with_dependencies(dependency)
        statements.setdefault(cte_name, sql)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
