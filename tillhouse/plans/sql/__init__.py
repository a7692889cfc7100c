"""DuckDB reference queries for the job outputs, written independently of the Spark code.

The queries read each table in a data directory through a view of the same name. A `${part}`
placeholder expands to the matching shared SQL fragment in `parts/`, wrapped in parentheses.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def list_statement_names() -> list[str]:
    """Return the sorted names of the jobs that have a SQL statement."""
    names = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def load_statement(name: str) -> str:
    """Load a job's SQL statement and expand its shared fragments."""
    return expand_fragments(
        _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_fragments(sql: str) -> str:
    """Replace each `${part}` placeholder in `sql` with its parenthesized fragment."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_statement('parts/' + match[1])})", sql
    )
