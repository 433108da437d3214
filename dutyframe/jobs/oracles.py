"""Reference SQL for the queries, gathered by query name.

Each statement lives beside its query as ``<query>.sql`` in this package.  It
states in plain SQL (DuckDB dialect) what the query returns, reading the
input tables as views named after the tables, and the tests compare every
query with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def load_sql(folder: Path = SQL_DIR) -> dict[str, str]:
    """Every ``<name>.sql`` file of ``folder`` as {name: statement}."""
    return {p.stem: p.read_text() for p in sorted(folder.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = load_sql()
