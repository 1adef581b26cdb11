"""Reference implementations of the jobs, written as plain DuckDB SQL over the input tables.

The queries favour clarity over speed. Tests compare job output against their results. A ``-- uses: a, b``
directive includes the named queries from ``shared`` as common table expressions (CTEs).
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def load_job_sql(job_name: str) -> str:
    """Return a self-contained reference query for a job with its default parameters."""
    shared_queries: dict[str, str] = {}

    def read_sql(*path_parts: str) -> str:
        sql = _SQL_DIR.joinpath(*path_parts).read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
            for name in dependencies.split(", "):
                if name not in shared_queries:
                    shared_queries[name] = read_sql("shared", f"{name}.sql")
        return sql

    main_query = read_sql(f"{job_name}.sql")
    if not shared_queries:
        return main_query
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in shared_queries.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{main_query})"
