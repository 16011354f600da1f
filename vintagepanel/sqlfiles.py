"""Access to the reference SQL kept beside the jobs.

Each ``*.sql`` file under ``plans/sql`` states, in plain SQL over tables
named ``rate_history``, ``raw_extract`` and ``rate_mart``, what one job
returns. The test suite runs it in DuckDB and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``plans/sql/<name>.sql``."""
    return resources.files("vintagepanel.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of all reference SQL files."""
    folder = resources.files("vintagepanel.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
