"""End-to-end jobs. Each takes ``(spark, root)``, reads the tables under ``root`` and
returns a DataFrame; parameters have the shop's defaults and can be overridden.

Some jobs have a plain-SQL statement of the same result beside them (``<name>.sql``),
written for DuckDB over the same tables; the test suite compares the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def sql_statement(name: str) -> str:
    """The SQL statement stored beside the jobs as ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def sql_statements() -> dict[str, str]:
    """All stored SQL statements by job name."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
