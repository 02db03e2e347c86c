"""Expected results of the analyses, stated as SQL in DuckDB's dialect.

Each ``<name>.sql`` states, over the exported tables registered as views
under their own names, what the job ``forumlens.jobs.<name>`` returns.  The
tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The SQL stating what job ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def expected_names() -> list[str]:
    """Jobs whose result is stated as SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
