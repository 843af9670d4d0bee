"""SQL statements of what the jobs return, as DuckDB queries over the input tables.

Each ``sql/<job>.sql`` file beside this module (and beside the streaming jobs) states what the job of that name returns,
with the input tables registered as views under their names. They serve as independent
checks of the Spark jobs in the tests.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIRS = [Path(__file__).with_name("sql"), Path(__file__).parent.parent / "streaming" / "sql"]


def oracle_queries() -> dict[str, str]:
    """``{job name: SQL}`` for every job with a SQL statement."""
    return {p.stem: p.read_text() for d in SQL_DIRS for p in sorted(d.glob("*.sql"))}
