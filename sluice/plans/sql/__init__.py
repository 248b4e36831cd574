"""DuckDB SQL stating what some queries return, used to check them.

Each ``<query>.sql`` file reads the raw tables, registered as views under
their own names, and computes the query's result independently of Spark.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(__file__)

# Jobs that reach the result of another one in their own way.
SAME_RESULT = {"indicator_refresh": "indicator_report", "payments_upsert": "payments_current"}


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text: every ``.sql`` file here, and the queries that share one."""
    out = {}
    for name in sorted(os.listdir(HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(HERE, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out | {name: out[base] for name, base in SAME_RESULT.items()}
