"""SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``sql/<job>.sql`` file beside this module is one job's result over the
input tables registered as views under their names.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def oracle_queries() -> dict[str, str]:
    """Job name to SQL text, for every SQL file present."""
    out = {}
    if os.path.isdir(SQL_DIR):
        for name in sorted(os.listdir(SQL_DIR)):
            if name.endswith(".sql"):
                with open(os.path.join(SQL_DIR, name)) as f:
                    out[name[:-4]] = f.read()
    return out
