"""Oracle SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file beside the job modules is a query over the landed
tables registered as views under their own names.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def load(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def load_all() -> dict[str, str]:
    if not os.path.isdir(SQL_DIR):
        return {}
    return {f[:-4]: load(f[:-4]) for f in sorted(os.listdir(SQL_DIR)) if f.endswith(".sql")}
