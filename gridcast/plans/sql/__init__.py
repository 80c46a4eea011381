"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``.sql`` file beside this module computes one query over the raw tables,
registered as views under their table names. Tests run them with DuckDB and
compare with the Spark jobs.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(__file__)


def oracle_queries() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(HERE, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out
