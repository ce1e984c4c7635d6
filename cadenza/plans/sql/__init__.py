"""Reference SQL for reports whose result plain SQL can state.

Each ``<report>.sql`` file computes, with the report's default parameters,
the same rows as the report function of that name, over views named after the
store tables.  The test suite runs them in DuckDB as an independent check.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
