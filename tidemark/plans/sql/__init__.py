"""Reference SQL for the jobs whose result can be stated exactly.

Each ``<job>.sql`` file computes the same rows as the job of that name,
written for DuckDB over the raw feeds registered as views under their feed
names.  They are independent formulations (direct window fan-out, correlated
lookups) used to check the Spark jobs.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
