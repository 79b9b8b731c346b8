"""Reference SQL (DuckDB dialect) stating what each job returns, written independently
of the Spark plans (correlated subqueries and EXISTS instead of windows and chains).
The tests run each statement over the same tables and compare."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
