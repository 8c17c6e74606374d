"""Load the DuckDB reference queries that are stored alongside the jobs and independently define their results."""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_plain_sql(name: str) -> bool:
    return name in _find_sql_files()


def plain_sql(name: str) -> str:
    """Return the query in `<name>.sql` over the input table views, expanding each `{{other}}` into a subquery."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{plain_sql(match[1])})", template
    )
