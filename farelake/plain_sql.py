"""Reference SQL that defines the jobs' expected results.

Each job with an exact result has a DuckDB query of the same name in its package's ``sql`` folder.
The query reads the input tables directly, uses no stored state and is not designed to scale. It
serves as both a compact specification and the test oracle for the Spark job.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_reference_sql(job: Callable) -> str | None:
    """Return the reference SQL for ``job``, or None if its result is approximate."""
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None
