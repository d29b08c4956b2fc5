"""Plain SQL statements of what each report returns, for checking the Spark jobs.

The statements run on any SQL engine that has the raw tables as views under
their own names (they are written in the DuckDB dialect). Each lives in
``sql/<report>.sql`` and may use the shared definitions of the current tables
in ``sql/current_tables.sql``.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")
_SHARED = "current_tables"


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql") if p.stem != _SHARED)


def reference_sql(name: str) -> str:
    """The full statement for one report: shared definitions, then the report's own part."""
    shared = (_DIR / f"{_SHARED}.sql").read_text()
    body = (_DIR / f"{name}.sql").read_text().strip()
    return f"WITH {shared.strip()}\n{body}"
