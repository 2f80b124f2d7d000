"""Reference SQL for the queries, in the DuckDB dialect, used to validate results on small datasets.

Each statement is stored next to its query's code as ``<name>.sql``. An ``{{other}}`` placeholder expands to the
statement of that name as a subquery.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_statement_names() -> list[str]:
    return sorted(path.stem for path in _SQL_DIR.glob("*/*.sql"))


def load_statement(name: str) -> str:
    """Load a statement and expand its placeholders into a self-contained query over views named after the input tables."""
    (path,) = _SQL_DIR.glob(f"*/{name}.sql")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_statement(match[1])})",
        path.read_text(encoding="utf-8"),
    )
