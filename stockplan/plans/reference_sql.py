"""Reference SQL of the jobs, for DuckDB over the raw tables.

Each job with a closed-form result has a `.sql` file in `sql/` holding its
final SELECT; shared steps (cleaning, monthly units, the moving-average
forecast) are CTEs composed in front of it.  The test suite runs these
statements in DuckDB over the same raw tables and compares them with the
Spark jobs.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Shared steps, in dependency order: CTE name -> file holding its SELECT.
SHARED_STEPS = (
    ("inventory", "clean_inventory"),
    ("sales", "clean_sales"),
    ("monthly", "monthly_units"),
    ("filled", "filled_months"),
    ("forecast_ma", "monthly_ma"),
    ("forecast_rows", "ma_forecast_rows"),
    ("risk", "risk_rows"),
    ("low_rot", "low_rotation_rows"),
    ("plan", "replenishment_rows"),
    ("replay_rows", "replay_rows"),
)


@lru_cache(maxsize=None)
def read_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def compose(name: str) -> str:
    """The full statement of job `name`: shared CTEs, then its own SELECT."""
    ctes = ",\n".join(f"{cte} AS (\n{read_sql(file)}\n)" for cte, file in SHARED_STEPS)
    return f"WITH {ctes}\n{read_sql(name)}"


def available() -> list[str]:
    """Jobs that have reference SQL."""
    shared = {file for _, file in SHARED_STEPS}
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in shared)
