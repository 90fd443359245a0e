"""Reference SQL of the jobs, one ``<job>.sql`` file each.

The files state each job's result over the input tables (registered as views
under their table names) in plain SQL, with the same default parameters as
:mod:`tickerlake.batch`. Tests run them on an independent engine and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str:
    """The reference SQL text of ``job``."""
    return resources.files(__package__).joinpath(f"{job}.sql").read_text(encoding="utf-8")


def jobs_with_reference_sql() -> list[str]:
    """Names of the jobs that have a reference SQL file."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
