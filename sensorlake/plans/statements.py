"""DuckDB SQL equivalents of the named queries with default arguments. Tests compare the results of both.

Statements reference tables by name. A `${name}` placeholder expands to the query or expression in `name.sql`.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

SQL_FOLDER = Path(__file__).parent / "sql"


def list_statement_names(sql_dir: Path = SQL_FOLDER) -> list[str]:
    """Return the sorted names of the queries that have a SQL file in `sql_dir`."""
    return sorted(path.stem for path in sql_dir.glob("*.sql"))


def statement(name: str, sql_dir: Path = SQL_FOLDER) -> str:
    """Load the named SQL statement and recursively expand its placeholders."""
    candidate_paths = (
        directory / f"{name}.sql"
        for directory in (sql_dir, SQL_FOLDER, SQL_FOLDER / "shared")
    )
    template = Template(
        next(path for path in candidate_paths if path.exists()).read_text()
    )
    return template.safe_substitute(
        {key: f"({statement(key)})" for key in template.get_identifiers()}
    )
