"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file computes one job's result directly from the input tables,
registered as views under their table names. Tests compare the Spark job
with it.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()
