"""Reference SQL for the exact reports, one ``<report>.sql`` file each.

Each file states in plain SQL (DuckDB dialect, tables as views under their
own names) what the report of the same name returns. The tests run both
and compare; the Spark reports are the product, these are their
specification.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(report: str) -> str:
    """The reference SQL of ``report``."""
    return resources.files(__name__).joinpath(f"{report}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
