"""Expected SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file beside this module is written independently of the
Spark plans, over the raw tables registered as views under their own names.
``warehouse.sql`` holds the common table expressions of the conformed
warehouse; ``expected_sql`` puts them in front of a query's SQL.  The test
suite runs both and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def expected_sql(name: str) -> str:
    body = (HERE / f"{name}.sql").read_text()
    ctes = (HERE / "warehouse.sql").read_text()
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS expected"


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "warehouse")
