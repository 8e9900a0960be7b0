"""Named jobs and queries. Each takes ``(spark, data_dir)``, reads the tables of
that folder and returns a DataFrame; jobs that write tables put them below the
shared folder named by ``spark.checkpoint.dir``.

Beside the code, ``<name>.sql`` files state in plain SQL (DuckDB dialect, over
views named after the tables) what a query returns, wherever that can be
stated; the test suite compares each query with its SQL.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(name: str) -> str:
    """The SQL statement of ``<name>.sql`` beside the plans."""
    return (_HERE / f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
