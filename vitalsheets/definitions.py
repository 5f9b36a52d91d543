"""Reference SQL queries that define each job's expected result for one set of example parameters.

Each query is stored next to its job as ``NAME.sql``. The queries target DuckDB, favour clarity over
scalability and share no logic with the Spark code. The tests compare the two implementations.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

_INCLUDE = re.compile(r"^-- include (\S+)$", re.MULTILINE)


def has_definition(job: Callable) -> bool:
    """Return whether the job has reference SQL. SQL cannot express samples, estimates or most models."""
    return _get_sql_file(job).is_file()


def load_job_sql(job: Callable) -> str:
    """Load the job's reference query, ready to run against views named after the source tables."""
    return expand(_get_sql_file(job).read_text(encoding="utf-8"))


def expand(query: str) -> str:
    """Prepend the common views to a query and resolve its ``-- include PATH`` directives."""
    return _expand_includes(
        f"WITH\n-- include sources/common_views.sql\nSELECT * FROM (\n{query}\n)"
    )


def _expand_includes(sql: str) -> str:
    package_root = files("vitalsheets")
    return _INCLUDE.sub(
        lambda match: _expand_includes((package_root / match[1]).read_text("utf-8")),
        sql,
    )


def _get_sql_file(job: Callable) -> Traversable:
    return files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
