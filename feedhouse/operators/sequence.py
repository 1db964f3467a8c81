"""Distributed global sorting, row numbering and ranking."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.frames import create_local_df
from feedhouse.functions.clock import DateRange
from feedhouse.functions.sqltext import quote, quote_all
from feedhouse.scratch import materialize

# monotonically_increasing_id uses this many low bits for the row number, the rest for partition ID.
_ROW_BITS = 33


def skew_aware_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort ascending, nulls first, allowing a hot key to span multiple partitions.

    Ties are broken by source partition ID, which is deterministic across task retries.
    """
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    return tagged_df.orderBy(*quote_all(order_by), "_origin").drop("_origin")


def with_sequence(
    df: DataFrame, name: str, order_by: Sequence[str], offset: int = 0
) -> DataFrame:
    """Prepend a column of consecutive IDs in sort order, starting at `offset + 1`.

    Each sorted partition numbers its own rows and adds the row count of the preceding partitions.
    The sorted rows are materialized first, so that executor loss cannot change them between
    counting and numbering. Only one count per partition is collected to the driver.
    """
    indexed_df = skew_aware_sort(df, order_by).withColumn(
        "_place", F.monotonically_increasing_id()
    )
    materialized_df = materialize(indexed_df, "sequence").withColumn(
        "_part", F.shiftright("_place", _ROW_BITS)
    )
    index_in_partition = F.col("_place") % (1 << _ROW_BITS)
    sequence_id = (F.col("_before") + index_in_partition + (offset + 1)).alias(name)
    return _with_preceding_row_count(materialized_df, "_part").select(
        sequence_id, *quote_all(df.columns)
    )


def with_day_rank(
    df: DataFrame, name: str, date_column: str, date_range: DateRange
) -> DataFrame:
    """Filter to rows within `date_range` and prepend their rank by `date_column`.

    A row's rank is 1 plus the number of rows on earlier days. Only one count per day is collected.
    """
    ranked_df = _with_preceding_row_count(
        df.filter(date_range.holds(date_column)), date_column
    )
    return ranked_df.select((F.col("_before") + 1).alias(name), *quote_all(df.columns))


def _with_preceding_row_count(df: DataFrame, column: str) -> DataFrame:
    """Add `_before`, the number of rows with a lower `column`, which must have low cardinality."""
    counts = sorted(df.groupBy(quote(column)).count().collect())
    offsets = accumulate((count for _, count in counts), initial=0)
    schema = f"{quote(column)} {dict(df.dtypes)[column]}, _before bigint"
    offsets_df = create_local_df(
        df.sparkSession, zip((value for value, _ in counts), offsets), schema
    )
    return df.join(F.broadcast(offsets_df), column)
