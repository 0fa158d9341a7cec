"""SQL statements of what the named jobs return, for checking them with another engine.

Each ``sql/<job>.sql`` file states one job's result over the corpus tables registered as
views under their table names. The statements are plain SQL (DuckDB dialect) and are used
by the tests; the jobs themselves never run them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Job name to SQL text, one entry per ``.sql`` file."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
