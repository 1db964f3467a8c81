"""Exact decimal arithmetic for monetary amounts and quantities."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_sum(amount: Column | str, scale: int = 2) -> Column:
    """Sum `amount` as a maximum-precision decimal to avoid overflow and precision loss on large tables."""
    column = F.col(amount) if isinstance(amount, str) else amount
    return F.sum(column.cast(f"decimal(38,{scale})"))
