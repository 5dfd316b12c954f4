"""DataFrame-to-DataFrame operators of the commission system.

Operators are lazy, except for those that count a small side or number rows of a
whole table; their docstrings say so. Each module covers one
concern: cleaning, joins, incentives, reconciliation, quality, anomalies,
ranking and report views, and synthetic data.
"""

from pathlib import Path

from payline.functions.sqlfiles import load_sql

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """DuckDB statement of what the operator behind ``name`` returns."""
    return load_sql(SQL_DIR, name)
