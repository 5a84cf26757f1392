"""DuckDB SQL stating what several jobs return.

Each ``<name>.sql`` file beside :mod:`tablemart.plans.jobs` computes the result of the job of
the same name over the raw tables, registered as views under their names.
The test suite compares the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for entry in resources.files("tablemart.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
