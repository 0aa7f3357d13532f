"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

Reference SQL for DuckDB sits beside the jobs as ``<job>.sql`` files and is
loaded with :func:`reference_sql`; it states the expected result of a job
over the same tables registered as views under their names.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB SQL stating what job ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
