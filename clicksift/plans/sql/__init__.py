"""Plain SQL statements of what some jobs return, for checking them in tests.

Each ``<job>.sql`` file states, over the input tables registered as views
under their own names, the rows the job of that name must return. The SQL
is written for DuckDB so that tests can compare the Spark job with an
independent engine.
"""

from __future__ import annotations

from importlib import resources


def statement(job_name: str) -> str:
    """The SQL statement for ``job_name``."""
    return resources.files(__package__).joinpath(f"{job_name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
