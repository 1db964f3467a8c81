"""Column profiling with mergeable sketches, in one scan that shuffles a few kilobytes per task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.sqltext import quote

# 2 ** 14 registers give distinct counts a standard error below 1%.
_REGISTER_BITS = 14

# A frequent-items sketch's error is at most a small multiple of rows / tracked items, so this many
# counters per potential hot key keep the error well below the requested threshold.
_COUNTERS_PER_HOT_KEY = 50


def build_hll_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column of any type into a HyperLogLog sketch."""
    # Hash values first because the sketch supports only a few types and ignores empty strings.
    hash_sql = f"if({quote(column)} IS NULL, NULL, xxhash64({quote(column)}))"
    return F.expr(f"hll_sketch_agg({hash_sql}, {_REGISTER_BITS})")


def estimate_column_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each column."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr("count(*)").alias("total_rows"),
            F.expr(f"count_if({quote(name)} IS NULL)").alias("null_rows"),
            F.hll_sketch_estimate(build_hll_sketch(name)).alias("approx_distinct"),
        )
        for name in columns
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_fraction: float = 0.01
) -> DataFrame:
    """Find values in at least `min_fraction` of a column's non-null rows, with approximate counts.

    The reporting threshold is 75% of `min_fraction`, so that estimation error cannot hide a hot
    key. All columns must have the same type.
    """
    threshold = 0.75 * min_fraction
    top_k = math.ceil(1 / threshold) + 1
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(quote(name)).alias("filled_rows"),
            F.expr(
                f"approx_top_k({quote(name)}, {top_k}, {top_k * _COUNTERS_PER_HOT_KEY}) AS top"
            ),
        )
        for name in columns
    ]
    return (
        df.agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .select("column_name", "filled_rows", F.inline("top"))
        .filter(
            F.isnotnull("item") & (F.col("count") >= threshold * F.col("filled_rows"))
        )
        .selectExpr("column_name", "item AS key_value", "count AS approx_rows")
    )
