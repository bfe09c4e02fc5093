"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them."""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))

# Jobs whose result a reference SQL file beside this module states exactly.
REFERENCE_SQL_JOBS = ("latest_retrieval", "check_batch_structure", "row_count_drift")


def reference_sql(job: str) -> str:
    with open(os.path.join(_HERE, f"{job}.sql"), encoding="utf-8") as f:
        return f.read()
