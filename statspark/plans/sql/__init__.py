"""DuckDB statements that state what a job returns, one ``<job name>.sql`` per job.

They read views named like the tables (``banknote_measures``,
``occupancy_readings``, ``face_images``, ``trial_runs``, ``coin_trials``) and
serve as an independent check of the Spark jobs on small inputs.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def load(name: str) -> str:
    """The statement for job ``name``."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql() -> dict[str, str]:
    """Every statement, keyed by job name."""
    return {f[:-4]: load(f[:-4]) for f in sorted(os.listdir(_HERE)) if f.endswith(".sql")}
