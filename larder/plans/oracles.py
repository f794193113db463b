"""Result SQL: the queries whose result plain SQL can state, written as SQL.

Each ``<query>.sql`` file beside this module is DuckDB SQL over views named
after the stored tables.  The tests run it next to the Spark job and compare
the two results as bags of rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql"


def oracle_queries() -> dict[str, str]:
    """query name -> DuckDB SQL text."""
    if not _HERE.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
