"""Reference SQL for the jobs whose result plain SQL can state, for testing.

Each ``<job>.sql`` file beside this module is DuckDB SQL over the input tables,
registered as views under their table names, and computes what the job of the
same name in :mod:`starloom.plans.jobs` returns.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files("starloom.plans.sql").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
