"""Each job's result stated as plain SQL, in DuckDB's dialect, one ``<job>.sql`` per job.

Each file states in plain SQL what its job returns over views named after
the input tables. A file may use another job's result as a subquery by
writing ``{{other_job}}``; files whose name starts with ``_`` are shared
parts, not jobs. The tests run both and compare the rows.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _raw(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load(name: str) -> str:
    """The SQL statement of job ``name``, with included jobs expanded as subqueries."""
    sql = _raw(name)
    return _INCLUDE.sub(lambda m: "(" + load(m.group(1)) + ")", sql)


def load_all() -> dict[str, str]:
    """Every job name with a SQL statement, mapped to its SQL."""
    names = sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))
    return {name: load(name) for name in names}
