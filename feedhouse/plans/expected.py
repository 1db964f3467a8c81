"""DuckDB reference queries that define the jobs' expected results independently of Spark."""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def has_expected_sql(name: str) -> bool:
    """Return whether `<name>.sql` exists in any job package."""
    return name in _files()


def load_expected_sql(name: str) -> str:
    """Load the query in `<name>.sql`, which references the snapshot's tables by name.

    Each `{{other}}` placeholder is recursively expanded to a subquery from `other.sql`.
    """
    template = _files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_expected_sql(match[1])})", template
    )


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
