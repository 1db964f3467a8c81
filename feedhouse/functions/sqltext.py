"""Identifier quoting and literal escaping for SQL expressions generated from configuration.

Projections with several expressions per mapped column are passed to Spark as SQL strings, which
takes one JVM call instead of hundreds. Every identifier and value in these strings is escaped by
this module to prevent SQL injection from the control tables.
"""

from collections.abc import Iterable
from datetime import datetime


def quote(name: str) -> str:
    """Return `name` as a quoted identifier, valid in SQL and wherever Spark accepts a column name."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    """Return `names` as quoted identifiers."""
    return [quote(name) for name in names]


def text_literal(value: str) -> str:
    """Return `value` as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def time_literal(value: datetime) -> str:
    """Return `value` as a timestamp literal without time zone."""
    return f"TIMESTAMP_NTZ'{value.isoformat(' ')}'"
