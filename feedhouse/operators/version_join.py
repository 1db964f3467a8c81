"""Point-in-time join of facts to the dimension version that was valid on each fact's date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.functions.sqltext import quote, quote_all
from feedhouse.operators.dedup import get_ranking_columns
from feedhouse.operators.joins import skew_aware_join

RECENT_VERSIONS = 16

# Epoch days are 32-bit, so blocks of 2 ** level days, up to this level, cover any interval.
_MAX_TREE_LEVEL = 31


def join_version_as_of(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    join_keys: tuple[str, str],
    date_column: str,
    columns: Sequence[str],
    recent_versions: int = RECENT_VERSIONS,
) -> DataFrame:
    """Add a `version` struct to each fact, with `start_date` and `columns` of its dimension row.

    The match is the latest row of `dimension_df` valid at the start of the day in `date_column`, or
    null if there is none. `join_keys` is the pair (fact key, dimension key). Validity intervals may
    overlap or have gaps, and every fact appears exactly once.

    A plain equi-join would pair each fact with every version of its key. Instead, each fact is
    checked against its key's latest `recent_versions` versions, which resolves nearly all facts.
    Unresolved facts whose keys have longer histories fall back to `_get_latest_version_by_day`.
    """
    fact_key, dimension_key = join_keys
    ranking_columns = [
        name
        for name in get_ranking_columns(dimension_df, columns)
        if name != "start_date"
    ]
    versions_df = dimension_df.filter(f"{quote(dimension_key)} IS NOT NULL").selectExpr(
        f"{quote(dimension_key)} AS _key",
        f"struct(start_date, {', '.join(quote_all(ranking_columns))}) AS version",
        f"coalesce({_ceil_day_sql('start_date')}, {-(2**_MAX_TREE_LEVEL)}L) AS first_day",
        f"coalesce({_ceil_day_sql('end_date')}, {2**_MAX_TREE_LEVEL}L) AS end_day",
    )

    # Spark applies the row_number limit in each task before the shuffle.
    recency_window = Window.partitionBy("_key").orderBy(F.desc("version"))
    recent_df = (
        versions_df.withColumn("age", F.row_number().over(recency_window))
        .filter(F.col("age") <= recent_versions)
        .groupBy("_key")
        .agg(
            F.collect_list(F.struct("version", "first_day", "end_day")).alias("_recent")
        )
    )
    dated_facts_df = fact_df.withColumn(
        "_day", F.unix_date(quote(date_column)).cast("long")
    )
    valid_versions_sql = (
        "filter(_recent, v -> v.first_day <= _day AND _day < v.end_day)"
    )
    joined_df = skew_aware_join(
        dated_facts_df, recent_df, {fact_key: "_key"}, "left"
    ).withColumn("version", F.expr(f"array_max({valid_versions_sql}).version"))

    at_version_limit = F.array_size("_recent") == recent_versions
    needs_fallback = at_version_limit & F.isnull("version") & F.isnotnull("_day")
    unresolved_df = joined_df.filter(needs_fallback).drop("version", "_recent")
    long_histories_df = skew_aware_join(
        versions_df, recent_df.filter(at_version_limit), ["_key"], "left_semi"
    )
    fallback_df = _get_latest_version_by_day(
        long_histories_df, unresolved_df.select("_key", "_day").distinct()
    )

    output_columns = [*quote_all(fact_df.columns), "version"]
    resolved_df = joined_df.filter(~needs_fallback.eqNullSafe(True)).select(
        *output_columns
    )
    return resolved_df.unionByName(
        skew_aware_join(unresolved_df, fallback_df, ["_key", "_day"], "left").select(
            *output_columns
        )
    )


def _get_latest_version_by_day(versions_df: DataFrame, days_df: DataFrame) -> DataFrame:
    """Find the latest valid version for each key and day, at a cost linear in both inputs.

    As in a segment tree, each validity interval is split into aligned blocks of 1, 2, 4, ... days,
    at most two of each size, and each block keeps its latest version. A day falls in exactly one
    block of each size.
    """
    levels_sql = f"explode(sequence(0, {_MAX_TREE_LEVEL})) AS level"
    boundary_blocks_sql = (
        "array(if(low % 2 <> 0, low, NULL), if(high % 2 <> 0, high - 1, NULL))"
    )
    blocks_df = (
        versions_df.selectExpr("*", levels_sql)
        .selectExpr(
            "*",
            "-shiftright(-first_day, level) AS low",
            "shiftright(end_day, level) AS high",
        )
        .filter("low < high")
        .selectExpr(
            "_key",
            "level",
            f"explode(array_compact({boundary_blocks_sql})) AS block",
            "version",
        )
        .groupBy("_key", "level", "block")
        .agg(F.max("version").alias("version"))
    )
    probes_df = days_df.selectExpr("*", levels_sql).selectExpr(
        "*", "shiftright(_day, level) AS block"
    )
    matched_df = probes_df.join(blocks_df, ["_key", "level", "block"])
    return matched_df.groupBy("_key", "_day").agg(F.max("version").alias("version"))


def _ceil_day_sql(timestamp: str) -> str:
    """Build SQL for the first epoch day that starts at or after `timestamp`."""
    return f"unix_date(CAST({timestamp} - INTERVAL '0.000001' SECOND AS date)) + 1L"
