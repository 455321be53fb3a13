"""Reference SQL queries for validating job results against a second engine.

Most jobs have a ``.sql`` file of the same name next to them. It contains a straightforward DuckDB
implementation over views named after the input tables. The placeholder ``${other}`` expands to the
statement in ``other.sql`` as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_statement_names() -> set[str]:
    """Return the names of all statements, including shared subqueries."""
    return set(_find_sql_files())


def load_statement(name: str) -> str:
    """Load the SQL statement ``name`` with all placeholders expanded."""
    return expand_placeholders(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_placeholders(sql: str) -> str:
    """Replace each ``${name}`` in ``sql`` with the named statement as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)
