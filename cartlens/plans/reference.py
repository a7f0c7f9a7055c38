"""Reference SQL of the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes what the job of the same name returns,
over the landed tables as views (shop_orders, prior_lines, train_lines,
products, aisles, departments).  ``{other_job}`` stands for the result of another
job.  The tests run it on an independent SQL engine and compare the rows with the
Spark job.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return re.sub(r"\{(\w+)\}", lambda other: f"(\n{reference_sql(other[1])}\n)", text)
