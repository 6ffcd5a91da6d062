"""Load the DuckDB SQL reference implementations of the jobs.

The queries live in a ``sql`` directory next to the jobs. They define each job's expected output for
the tests and are not written to scale. In a query, ``{{name}}`` includes another query, and
``{{name(column)}}`` includes an expression with that column substituted for ``:text``.
"""

import re
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)(?:\((\w+)\))?\}\}")


def load_sql(name: str) -> str:
    """Load the named SQL file and recursively expand its includes."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return _INCLUDE.sub(_expand_include, path.read_text(encoding="utf-8"))


def _expand_include(match: re.Match[str]) -> str:
    name, column = match.groups()
    sql = load_sql(name)
    return f"(\n{sql.replace(':text', column) if column else sql})"
