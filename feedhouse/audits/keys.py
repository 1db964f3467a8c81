"""Key checks for raw tables: change-tracking consistency, uniqueness and referential integrity."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.frames import create_local_df, union_all
from feedhouse.functions.sqltext import quote, quote_all
from feedhouse.models.raw_tables import ForeignKey
from feedhouse.operators.joins import has_non_null_keys
from feedhouse.operators.tracking import get_business_columns

_INCONSISTENT_TRACKING_SQL = """
    current_flag IS NULL OR current_flag = (end_date IS NOT NULL) OR end_date < start_date
"""


def find_tracking_violations(tracked_df: DataFrame, key: str) -> DataFrame:
    """Find keys that do not have exactly one current row, or have inconsistent flags or effective dates."""
    return (
        tracked_df.filter(has_non_null_keys([key]))
        .groupBy(F.col(quote(key)).alias("key_value"))
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_if("current_flag").alias("current_rows"),
            F.count_if(F.expr(_INCONSISTENT_TRACKING_SQL)).alias("contradicting_rows"),
        )
        .filter("current_rows <> 1 OR contradicting_rows > 0")
    )


def summarize_key_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a single-row summary of duplicate keys and keys with conflicting values."""
    variants_df = df.groupBy(*quote_all(get_business_columns(df))).agg(
        F.count("*").alias("_copies")
    )
    key_counts_df = variants_df.groupBy(*quote_all(keys)).agg(
        F.sum("_copies").alias("_rows"), F.count("*").alias("_variants")
    )
    return key_counts_df.withColumn("_keyed", has_non_null_keys(keys)).selectExpr(
        "coalesce(sum(_rows), 0) AS total_rows",
        "coalesce(sum(_rows) FILTER (WHERE NOT _keyed), 0) AS null_key_rows",
        "count_if(_keyed) AS distinct_keys",
        "count_if(_keyed AND _rows > 1) AS repeated_keys",
        "count_if(_keyed AND _variants > 1) AS conflicting_keys",
        "coalesce(max(_rows) FILTER (WHERE _keyed), 0) AS most_rows_per_key",
    )


def count_orphan_rows(
    read_table: Callable[[str], DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count, per foreign key column, the rows that an inner join to the parent table would drop.

    `read_table` returns a raw table by name. Both sides are reduced to distinct keys before the join.
    """
    tables = {
        t: read_table(t.name)
        for t in {t for fk in foreign_keys for t in (fk.child, fk.parent)}
    }
    child_keys_df = union_all(
        tables[child].select(
            F.lit(column).alias("child_column"),
            F.lit(parent.name).alias("parent"),
            F.col(column).alias("key"),
        )
        for child, column, parent in foreign_keys
    )
    parent_keys_df = union_all(
        tables[parent].select(
            F.lit(parent.name).alias("parent"), F.col(parent.keys[0]).alias("key")
        )
        for parent in dict.fromkeys(fk.parent for fk in foreign_keys)
    )
    is_orphan = "key IS NOT NULL AND found IS NULL"
    counts_df = (
        child_keys_df.groupBy("child_column", "parent", "key")
        .agg(F.count("*").alias("times"))
        .join(
            parent_keys_df.distinct().withColumn("found", F.lit(True)),
            ["parent", "key"],
            "left",
        )
        .groupBy("child_column")
        .agg(
            F.expr("sum(times) AS child_rows"),
            F.expr("sum(if(key IS NULL, times, 0)) AS null_rows"),
            F.expr(f"sum(if({is_orphan}, times, 0)) AS orphan_rows"),
            F.expr(f"count_if({is_orphan}) AS orphan_keys"),
        )
    )
    column_rows = [(fk.column,) for fk in foreign_keys]
    columns_df = create_local_df(
        child_keys_df.sparkSession, column_rows, "child_column string"
    )
    return columns_df.join(counts_df, "child_column", "left").fillna(0)
