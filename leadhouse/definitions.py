"""Reference SQL definitions of the named queries.

A query whose result can be expressed exactly in SQL has a `sql/<name>.sql` file in its package. The file is a
straightforward reference implementation in DuckDB's dialect, over views named after the source tables, and the
tests compare the Spark job's output against it. `${name}` expands to a shared table expression in `leadhouse/sql`.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def _get_sql_file(query: Callable) -> Traversable:
    return files(query.__module__.rpartition(".")[0]) / "sql" / f"{query.__name__}.sql"


def has_sql_definition(query: Callable) -> bool:
    """Return whether a named query has a reference SQL file."""
    return _get_sql_file(query).is_file()


def load_sql_definition(query: Callable) -> str:
    """Load a named query's reference SQL, with shared table expressions expanded."""
    return expand_shared_tables(_get_sql_file(query).read_text("utf-8"))


def expand_shared_tables(sql: str) -> str:
    """Replace each `${name}` placeholder with the shared table expression of that name."""
    shared_sql_dir = files("leadhouse") / "sql"
    return re.sub(
        r"\$\{(\w+)}",
        lambda match: (shared_sql_dir / f"{match[1]}.sql").read_text("utf-8").strip(),
        sql,
    )
