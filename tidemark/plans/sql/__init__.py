"""Reference SQL (DuckDB dialect) stating the expected result of some jobs.

Each ``<job>.sql`` file reads the input tables as views named after them and
returns the job's columns; the tests compare both results row for row.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
