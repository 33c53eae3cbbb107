"""Complete jobs: each takes a SparkSession and the folder of input tables.

These are the entry points a scheduler runs. They read the tables they need,
apply the operators with the fleet's standard parameters and return the
result; jobs that land files write them under the session's shared working
folder.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources

# Standard parameters of the scheduled jobs.
AS_OF = dt.date(2026, 12, 31)
OBSERVED_START = dt.date(2026, 9, 1)
OBSERVED_END = dt.date(2026, 12, 31)
BUSIEST_SERVER = "ledger_core-prd-db01"
STACK_GROUP = "LEDGER"


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns, over tables registered as views."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
