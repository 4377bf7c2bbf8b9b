"""End-to-end jobs and reports over a folder of tables.

Each report function takes ``(spark, tables_dir)`` plus keyword parameters
and returns a DataFrame. Reports that can be stated in plain SQL ship a
reference query (``<report>.sql`` in this folder, written for DuckDB over
views named after the tables); :func:`reference_sql` returns it with its
``{{other_report}}`` includes expanded, and the test suite compares both.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    """The DuckDB reference query of report ``name``, includes expanded."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + reference_sql(m.group(1)) + ")", text)


def reference_sql_names() -> list[str]:
    """Names of all reports that have a reference query."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
