"""Skew-aware window operations over each key's rows in time order.

By default these use a window partitioned by key. If there is a hot key, all rows are instead range
partitioned into slices of consecutive rows, so that no single task processes the whole key. Only
the first and last result of each slice go through the per-key window, so its size depends on the
number of slices rather than the key's row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.functions.sqltext import quote, quote_all
from feedhouse.scratch import materialize

MAX_WINDOW_ROWS = 100_000


def with_lag(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    column: str,
    name: str,
) -> DataFrame:
    """Add `name` with the value of `column` in the key's previous row, or null for its first row.

    `order_by` must uniquely identify each row within a key.
    """
    key_columns = quote_all(keys)
    sort_columns = quote_all(order_by)
    slice_window = Window.partitionBy(*key_columns, "_slice").orderBy(*sort_columns)
    key_window = Window.partitionBy(*key_columns).orderBy(*sort_columns)
    if not _has_hot_key(rows, keys):
        return rows.withColumn(name, F.lag(quote(column)).over(key_window))
    flagged_df = _with_sorted_partition_id(
        rows, [*key_columns, *sort_columns]
    ).withColumns(
        {
            name: F.lag(quote(column)).over(slice_window),
            "_opens": F.lag(F.lit(False), default=True).over(slice_window),
            "_closes": F.lead(F.lit(False), default=True).over(slice_window),
        }
    )
    boundary_df = flagged_df.filter("_opens OR _closes").withColumn(
        name, F.lag(quote(column)).over(key_window)
    )
    result_df = flagged_df.filter("NOT _opens").unionByName(
        boundary_df.filter("_opens")
    )
    return result_df.drop("_slice", "_opens", "_closes")


def collapse_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Collapse a key's consecutive rows with equal `value_columns` into one (gaps and islands).

    `order_by` must uniquely identify each row within a key. The result has `keys`, `value_columns`
    and a struct `_run` with the run's `length` and the `order_by` columns of its `first` row, its
    `last` row and the `next` row after it, which is null for a key's last run.
    """
    key_columns = quote_all(keys)
    sort_key = F.struct(*quote_all(order_by))
    initial_runs_df = rows.select(
        *key_columns,
        F.struct(*quote_all(value_columns)).alias("_values"),
        sort_key.alias("_first"),
        sort_key.alias("_last"),
        F.when(F.lit(False), sort_key).alias("_next"),
        F.lit(1).cast("long").alias("_length"),
        F.lit(True).alias("_opens"),
    )
    if _has_hot_key(rows, keys):
        slice_runs_df = _merge_adjacent_runs(
            _with_sorted_partition_id(initial_runs_df, [*key_columns, "_first"]),
            [*key_columns, "_slice"],
        )
        is_boundary = F.col("_opens") | F.isnull("_next")
        runs_df = slice_runs_df.filter(~is_boundary).unionByName(
            _merge_adjacent_runs(slice_runs_df.filter(is_boundary), key_columns)
        )
    else:
        runs_df = _merge_adjacent_runs(initial_runs_df, key_columns)
    run_sql = "struct(_length AS length, _first AS first, _last AS last, _next AS next) AS _run"
    return runs_df.selectExpr(*key_columns, "_values.*", run_sql)


def _merge_adjacent_runs(runs_df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Merge each run flagged `_opens` into the previous run if their values are equal.

    In the result, `_opens` is true only for the first run of each window partition.
    """
    window = Window.partitionBy(*partition_by).orderBy("_first")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_end = F.struct("_last", "_next")
    run_starts_df = runs_df.withColumns(
        {
            "_continues": F.col("_opens")
            & F.lag("_values").over(window).eqNullSafe(F.col("_values")),
            "_before": F.sum("_length").over(cumulative_window) - F.col("_length"),
            "_previous_ending": F.lag(run_end).over(window),
            "_total": F.sum("_length").over(unbounded_window),
            "_final_ending": F.last(run_end).over(unbounded_window),
        }
    ).filter("NOT _continues")

    # A merged run ends just before the next one starts, or at the end of the partition.
    next_run = F.lead(F.struct("_first", "_before", "_previous_ending")).over(window)
    merged_end_sql = "coalesce(_following._previous_ending, _final_ending)"
    merged_df = run_starts_df.withColumn("_following", next_run).withColumns(
        {
            "_last": F.expr(f"{merged_end_sql}._last"),
            "_next": F.expr(f"coalesce({merged_end_sql}._next, _following._first)"),
            "_length": F.expr("coalesce(_following._before, _total) - _before"),
            "_opens": F.expr("_before = 0"),
        }
    )
    return merged_df.select(*quote_all(runs_df.columns))


def _has_hot_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    key_counts_df = rows.groupBy(*quote_all(keys)).agg(F.count("*").alias("_size"))
    return not key_counts_df.filter(F.col("_size") > MAX_WINDOW_ROWS).isEmpty()


def _with_sorted_partition_id(
    rows: DataFrame, sort_columns: Sequence[str]
) -> DataFrame:
    """Add the range partition ID as `_slice`, and materialize the result to keep it stable."""
    return materialize(
        rows.repartitionByRange(*sort_columns).withColumn(
            "_slice", F.spark_partition_id()
        ),
        "slices",
    )
