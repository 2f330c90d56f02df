"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each file ``sql/<query>.sql`` computes the same rows as the query of that name
from the input tables registered as views under their table names; tests compare
the two.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def oracle_queries() -> dict[str, str]:
    out = {}
    if os.path.isdir(SQL_DIR):
        for name in sorted(os.listdir(SQL_DIR)):
            if name.endswith(".sql"):
                with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                    out[name[:-4]] = fh.read()
    return out
