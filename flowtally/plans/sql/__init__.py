"""Reference SQL for DuckDB, one file per query, stating what each query returns.

The statements run over the input tables registered as views under their
table names and are used to check the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    """The reference SQL of query ``name``."""
    return (_HERE / f"{name}.sql").read_text()
