"""DuckDB reference SQL for the jobs, one ``<query>.sql`` file per query in this folder.

Each file states what its query returns over the landed tables registered as
views under their own names; the tests run both and compare the bags of rows.
Queries whose result is open (free-text reasons, JSON text layout) have no file.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def query_sql(name: str) -> str:
    """The reference SQL of one query."""
    return (SQL_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    """Every reference SQL file, keyed by query name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
