"""Reference implementations of the queries in plain DuckDB SQL.

The SQL favours clarity over speed, and the tests validate the Spark results against it. Each
file is a single ``SELECT`` over the service's tables and other SQL files, referenced as views.
"""

import re
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def find_sql_files(*extra_dirs: Path) -> dict[str, Path]:
    """Return the paths of the SQL files in this package and ``extra_dirs``, keyed by file stem."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    return {
        path.stem: path for directory in search_dirs for path in directory.glob("*.sql")
    }


def build_statement(name: str, *extra_dirs: Path) -> str:
    """Build a single statement for SQL file ``name``, with its dependencies included as CTEs."""
    paths = find_sql_files(*extra_dirs)
    sql_by_view: dict[str, str] = {}

    def add_view(view: str) -> None:
        sql = paths[view].read_text(encoding="utf-8")
        for relation in _RELATION_PATTERN.findall(sql):
            if relation in paths and relation not in sql_by_view:
                add_view(relation)
        sql_by_view[view] = sql

    add_view(name)
    ctes = ",\n".join(f"{view} AS (\n{sql})" for view, sql in sql_by_view.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"
