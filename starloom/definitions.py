"""Reference SQL definitions of the queries.

Each package stores them in its ``sql`` folder. They use the DuckDB dialect and reference the input
tables by name. They favour clarity over scalability, and the tests check query results against
them. A definition can include another as a subquery with ``${name}``.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_sql_definition(name: str) -> str:
    """Load ``<name>.sql`` and recursively expand its includes."""
    sql = list_definition_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )


def list_definition_files() -> dict[str, Path]:
    """Return the paths of all SQL definitions, keyed by name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
