"""Reference SQL for DuckDB, kept beside the jobs as ``plans/*.sql``.

Each file states, over the input tables registered as views under their own
names, what one job returns.  Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "plans"


def oracle_queries() -> dict[str, str]:
    """Map job name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
