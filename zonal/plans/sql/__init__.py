"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file reads the landed tables as views named after them.
The zone statements also read a ``crosswalk`` view (GEOID, nta_code,
nta_name) of tract-zone containment pairs, which plain SQL cannot compute.
The test suite runs these statements next to the Spark jobs and compares.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
