"""Merge incoming rows into a tracked table, for a single load or a backlog of loads.

A batch has the target's business columns plus `LOAD_AT`, the row's load timestamp, with at most
one row per key and load. Keys are matched with `=`, so a key containing a null never matches and
is inserted by every load. Values are compared with exact, null-safe equality. A key may have
multiple target rows, and each is evaluated independently.

Existing rows and new keys are computed with two joins rather than one full outer join, for which
Spark can neither broadcast a side nor split skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.frames import union_all
from feedhouse.functions.sqltext import quote_all
from feedhouse.operators.joins import skew_aware_join, has_non_null_keys
from feedhouse.operators.tracking import TRACKING_COLUMNS, Mode, get_business_columns

LOAD_AT = "_load_at"

# Merge output column: the index of the batch that inserted the row, or null for existing rows.
INSERTED_BY = "_inserted_by"

_NULL_INSERTED_BY = f"CAST(NULL AS int) AS {INSERTED_BY}"


def merge_batches(
    target: DataFrame,
    batches: Sequence[tuple[Mode, DataFrame]],
    keys: Sequence[str],
    *,
    single_load: bool = False,
) -> DataFrame:
    """Apply FULL, INCREMENTAL and BULK batches to `target` and return the full merged table.

    Loads are applied in timestamp order, with ties broken by position in `batches`. To avoid
    rewriting the table once per load, each key's incoming rows (at most one per load) are collected
    into an array and applied in order to each row with that key. Set `single_load` only when there
    is exactly one load; it saves a shuffle.
    """
    data_sql = _data(target)
    source_df = union_all(
        batch.selectExpr(
            *quote_all(keys),
            f"""struct({LOAD_AT} AS at, {batch_index} AS turn, '{mode.value}' AS mode, {data_sql} AS data)
                AS _first""",
        )
        for batch_index, (mode, batch) in enumerate(batches)
    )
    keyed_df = source_df.filter(has_non_null_keys(keys))
    if single_load:
        existing_result_sql = _merged_row_sql("_row", "_first")
        new_result_sql = "_row"
    else:
        keyed_df = _collect_deliveries_by_key(keyed_df, keys)
        merge_lambda = f"(so_far, delivery) -> {_merged_row_sql('so_far', 'delivery')}"
        existing_result_sql = (
            f"if(_queue IS NULL, _row, aggregate(_queue, _row, {merge_lambda}))"
        )
        new_result_sql = (
            f"aggregate(slice(_queue, 2, size(_queue)), _row, {merge_lambda})"
        )

    new_row_sql = _row("_first.data", "true", "_first.at", "NULL")
    inserted_by_sql = f"_first.turn AS {INSERTED_BY}"
    existing_df = (
        skew_aware_join(target, keyed_df, keys, "left")
        .selectExpr("*", f"{_row(data_sql, *TRACKING_COLUMNS)} AS _row")
        .selectExpr(f"{existing_result_sql} AS result", _NULL_INSERTED_BY)
    )
    new_df = (
        keyed_df.join(
            target.select(*quote_all(keys)).distinct(), list(keys), "left_anti"
        )
        .selectExpr("*", f"{new_row_sql} AS _row")
        .selectExpr(f"{new_result_sql} AS result", inserted_by_sql)
    )
    null_key_df = source_df.filter(~has_non_null_keys(keys)).selectExpr(
        f"{new_row_sql} AS result", inserted_by_sql
    )
    tracking_fields = [f"result.{name}" for name in TRACKING_COLUMNS]
    return union_all([existing_df, new_df, null_key_df]).selectExpr(
        "result.data.*", *tracking_fields, INSERTED_BY
    )


def merge_history(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    *,
    single_load: bool = False,
) -> DataFrame:
    """Apply a batch to `target` as an SCD Type 2 merge and return the full merged table.

    A current row is closed, with its values preserved, by the first load with different values. An
    incoming row is inserted unless its key has a current row with the same values.
    """
    data_sql = _data(target)
    key_columns = quote_all(keys)
    source_df = batch.selectExpr(
        *key_columns,
        f"{data_sql} AS _data",
        f"{LOAD_AT} AS _since",
        "CAST(NULL AS timestamp_ntz) AS _until",
        "true AS _is_first",
    )
    versions_df = source_df.filter(has_non_null_keys(keys))
    if not single_load:
        versions_df = _drop_unchanged_versions(versions_df, keys)

    joined_df = skew_aware_join(target, versions_df.filter("_is_first"), keys, "left")
    closed_at_sql = (
        f"CASE WHEN current_flag THEN if({data_sql} = _data, _until, _since) END"
    )
    existing_df = joined_df.selectExpr(
        "*", f"{closed_at_sql} AS _closed_at"
    ).selectExpr(
        *quote_all(get_business_columns(target)),
        "if(_closed_at IS NULL, current_flag, false) AS current_flag",
        "start_date",
        "coalesce(_closed_at, end_date) AS end_date",
        _NULL_INSERTED_BY,
    )

    # Skip a key's first incoming version if a current row already has the same values.
    unchanged_keys_df = (
        joined_df.filter(f"current_flag AND {data_sql} = _data")
        .select(*key_columns)
        .distinct()
    )
    to_insert_df = (
        versions_df.join(
            unchanged_keys_df.withColumn("_confirmed", F.lit(True)), list(keys), "left"
        )
        .filter("NOT _is_first OR _confirmed IS NULL")
        .drop("_confirmed")
    )
    new_df = to_insert_df.unionByName(
        source_df.filter(~has_non_null_keys(keys))
    ).selectExpr(
        "_data.*",
        "_until IS NULL AS current_flag",
        "_since AS start_date",
        "_until AS end_date",
        f"0 AS {INSERTED_BY}",
    )
    return existing_df.unionByName(new_df)


def count_merge_effects(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], mode: Mode
) -> DataFrame:
    """Return one row of counts for a load: `known_keys` it would not insert, and `updated_rows`."""
    data_sql = _data(target)
    key_columns = quote_all(keys)
    source_row_sql = f"struct('{mode.value}' AS mode, {data_sql} AS data) AS _delivery"
    matched_df = skew_aware_join(
        target, batch.selectExpr(*key_columns, source_row_sql), keys
    )
    skip_insert_sql = (
        "current_flag AND _row.data = _delivery.data"
        if mode is Mode.HISTORY
        else "true"
    )
    return matched_df.selectExpr(
        "*", f"{_row(data_sql, *TRACKING_COLUMNS)} AS _row"
    ).selectExpr(
        f"count(DISTINCT {', '.join(key_columns)}, nullif({skip_insert_sql}, false)) AS known_keys",
        f"count_if({_closes('_row', '_delivery')}) AS updated_rows",
    )


def _closes(target_row: str, source_row: str) -> str:
    """Build a SQL predicate for whether a source row closes a matching target row."""
    changed_sql = f"{target_row}.data <> {source_row}.data"
    return f"""CASE {source_row}.mode
        WHEN 'FULL' THEN {changed_sql}
        WHEN 'BULK' THEN {target_row}.current_flag
        ELSE {target_row}.current_flag AND {changed_sql} END"""


def _merged_row_sql(target_row: str, source_row: str) -> str:
    """Build SQL that applies a source row to a target row, leaving unmatched rows unchanged."""
    data_sql = f"if({source_row}.mode = 'BULK', {target_row}.data, {source_row}.data)"
    closed_row_sql = _row(
        data_sql, "false", f"{target_row}.start_date", f"{source_row}.at"
    )
    return f"if({_closes(target_row, source_row)}, {closed_row_sql}, {target_row})"


def _row(data: str, current_flag: str, start_date: str, end_date: str) -> str:
    return f"""struct({data} AS data, {current_flag} AS current_flag, {start_date} AS start_date,
        CAST({end_date} AS timestamp_ntz) AS end_date)"""


def _data(target: DataFrame) -> str:
    return f"struct({', '.join(quote_all(get_business_columns(target)))})"


def _collect_deliveries_by_key(source_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each key's incoming rows, at most one per load, into the sorted array `_queue`."""
    return (
        source_df.groupBy(*quote_all(keys))
        .agg(F.sort_array(F.collect_list("_first")).alias("_queue"))
        .selectExpr("*", "_queue[0] AS _first")
    )


def _drop_unchanged_versions(versions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop consecutive duplicate versions and end each remaining one at the start of the next.

    A key has at most one row per load, which bounds the window partition size.
    """
    key_window = Window.partitionBy(*quote_all(keys)).orderBy("_since")
    return (
        versions_df.withColumn("_previous", F.lag("_data").over(key_window))
        .filter("_previous IS NULL OR _previous <> _data")
        .withColumns(
            {
                "_is_first": F.isnull("_previous"),
                "_until": F.lead("_since").over(key_window),
            }
        )
        .drop("_previous")
    )
