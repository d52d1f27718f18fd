"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file is named for what it computes and runs over views named after the
input tables (``bronze_breweries``, ``brewery_pages``, ``layer_runs``).  The
test suite runs them in DuckDB and compares the rows with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The text of ``<name>.sql`` in this folder."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
