"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each job with a reference has ``sql/<job>.sql`` beside this module; the
tests run it in DuckDB over the same Parquet data sets, registered as views
under their data set names, and compare the rows with the Spark job's.
A line ``-- include: <fragment>`` is replaced by ``sql/<fragment>.sql``.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

_INCLUDE = re.compile(r"^-- include: (\w+)\s*$", re.M)


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def reference_sql(job: str) -> str:
    """The reference SQL of ``job`` with its fragments included."""
    text = _read(job)
    while _INCLUDE.search(text):
        text = _INCLUDE.sub(lambda m: _read(m.group(1)), text)
    return text


FRAGMENTS = {"decoded_readings", "parsed_alerts", "refused_readings", "window_incidents"}


def jobs_with_reference() -> list[str]:
    """Names of the jobs that have reference SQL."""
    names = [f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql")]
    return sorted(n for n in names if n not in FRAGMENTS)
