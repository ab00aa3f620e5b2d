"""Reference SQL (DuckDB dialect) stating what a job returns, independently of its Spark code.

Each ``sql/<name>.sql`` file sits beside the jobs and reads the input tables registered as views under their
own names (``patient_history``, ``fhir_pages`` ...), with the session time zone set to UTC.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
