"""Reference SQL definitions of the jobs' results, in DuckDB's dialect.

Each job that can be expressed in SQL has a ``<job name>.sql`` file next to its module. The queries are written
for clarity rather than scale, and read from views named after the sheets and the shared CTEs in ``terms.sql``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def get_job_sql(job: Callable) -> str | None:
    """Return the job's reference SQL as one self-contained query, or None if it has no SQL file."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not sql_path.exists():
        return None
    return with_shared_ctes(sql_path.read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs so that the query can reference them."""
    ctes = Path(__file__).with_name("terms.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{query}\n)"
