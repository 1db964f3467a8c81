"""Deterministic deduplication by key. Results depend only on row values, never on read order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.sqltext import quote, quote_all
from feedhouse.operators.joins import has_non_null_keys
from feedhouse.operators.tracking import get_business_columns

# Source file metadata columns on staged rows.
FILE_PATH = "_file_path"
MODIFIED_AT = "_modified_at"


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Keep the row with the greatest `order_by` per key. Nulls sort lowest, and null keys are grouped too.

    The remaining columns break ties in column order. `aggregates` are computed over all rows of a key
    and appended as the last columns. Partial aggregation runs before the shuffle, so a hot key
    shuffles only one row per task.
    """
    ranking_columns = [
        *order_by,
        *[c for c in df.columns if c not in keys and c not in order_by],
    ]
    max_row = F.expr(f"max(struct({', '.join(quote_all(ranking_columns))})) AS _winner")
    aggregated_df = df.groupBy(*quote_all(keys)).agg(max_row, *aggregates)
    select_exprs = [
        quote(c) if c in keys else f"_winner.{quote(c)}" for c in df.columns
    ]
    return aggregated_df.selectExpr(
        *select_exprs, *quote_all(aggregated_df.columns[len(keys) + 1 :])
    )


def deduplicate_staged(
    staged_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Keep each key's staged row from the most recently modified file, breaking ties by greatest path."""
    return deduplicate_by_key(staged_df, keys, [MODIFIED_AT, FILE_PATH], *aggregates)


def get_ranking_columns(
    tracked_df: DataFrame, output_columns: Sequence[str]
) -> list[str]:
    """Return the minimal columns of a tracked table that determine the latest values of `output_columns`.

    Columns after the last output column only break ties between rows with identical output
    values, so they can be pruned from the scan and the shuffle.
    """
    business_columns = get_business_columns(tracked_df)
    return [
        *business_columns[: max(map(business_columns.index, output_columns)) + 1],
        "start_date",
    ]


def get_latest_rows(
    tracked_df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the keys and `columns` (all business columns by default) of each key's latest row.

    The latest row has the greatest `start_date`, then the greatest values in column order. It is not
    always current, since loads can close a row without inserting a new version. Null keys compare equal.
    """
    output_columns = (
        get_business_columns(tracked_df) if columns is None else [*keys, *columns]
    )
    candidates_df = tracked_df.select(
        *quote_all(get_ranking_columns(tracked_df, output_columns))
    )
    return deduplicate_by_key(candidates_df, keys, ["start_date"]).select(
        *quote_all(output_columns)
    )


def get_latest_keyed_rows(
    tracked_df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Like `get_latest_rows`, but exclude rows with a null in any key column."""
    return get_latest_rows(tracked_df.filter(has_non_null_keys(keys)), keys, columns)


def prepare_merge_source(tracked_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a merge source from a tracked table: the latest row per key, plus all rows with a null key.

    A table without `start_date` is unversioned and is returned unchanged.
    """
    if "start_date" not in tracked_df.columns:
        return tracked_df
    null_key_df = tracked_df.filter(~has_non_null_keys(keys)).select(
        *quote_all(get_business_columns(tracked_df))
    )
    return get_latest_keyed_rows(tracked_df, keys).unionByName(null_key_df)


def collapse_duplicates(tracked_df: DataFrame) -> DataFrame:
    """Deduplicate on the business columns, adding the row count and the first and last load times."""
    return tracked_df.groupBy(*quote_all(get_business_columns(tracked_df))).agg(
        F.count("*").alias("copies"),
        F.min("start_date").alias("first_loaded"),
        F.max("start_date").alias("last_loaded"),
    )
