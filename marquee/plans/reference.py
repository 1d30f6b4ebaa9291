"""Reference SQL stating what a job returns, for checking jobs with another engine.

Each ``sql/<job>.sql`` file is a standalone query over views named after the
raw tables (``movies``, ``credits``, ``price_index_monthly``,
``score_requests``, ``predictions``, ``runs``).
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files("marquee.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("marquee.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
