"""Query and repair the history in tracked tables.

A row is *valid* at time t if its `start_date` is null or <= t, and its `end_date` is null or > t.
If several rows of a key are valid, the latest is used.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.clock import moment
from feedhouse.functions.sqltext import quote_all
from feedhouse.operators.dedup import deduplicate_by_key
from feedhouse.operators.joins import skew_aware_join, has_non_null_keys
from feedhouse.operators.ordered import collapse_runs
from feedhouse.operators.tracking import mark_as_current, get_business_columns


def as_of(tracked_df: DataFrame, keys: Sequence[str], timestamp: datetime) -> DataFrame:
    """Return a point-in-time snapshot with the row of each key that was valid at `timestamp`."""
    has_started = F.isnull("start_date") | (F.col("start_date") <= moment(timestamp))
    has_not_ended = F.isnull("end_date") | (F.col("end_date") > moment(timestamp))
    valid_df = tracked_df.filter(
        has_non_null_keys(keys) & has_started & has_not_ended
    ).drop("current_flag")
    return deduplicate_by_key(valid_df, keys, ["start_date"])


def build_scd2_history(
    source_df: DataFrame, keys: Sequence[str], prefer: Sequence[str] = ()
) -> DataFrame:
    """Build SCD Type 2 history without gaps or overlaps from rows with a `start_date`.

    Each change in a key's business values starts a version, which ends when the next one starts;
    the last version is current. Rows with the same key and `start_date` are deduplicated by greatest
    `prefer` columns, then by greatest values. The `prefer` columns are dropped from the result.
    Rows with a null key and any existing flags and end dates are ignored.
    """
    columns = [name for name in get_business_columns(source_df) if name not in prefer]
    keyed_df = source_df.filter(has_non_null_keys(keys)).select(
        *quote_all([*columns, *prefer]), "start_date"
    )
    deduplicated_df = deduplicate_by_key(keyed_df, [*keys, "start_date"], prefer)
    value_columns = [name for name in columns if name not in keys]
    return collapse_runs(
        deduplicated_df, keys, ["start_date"], value_columns
    ).selectExpr(
        *quote_all(columns),
        "_run.next IS NULL AS current_flag",
        "_run.first.start_date AS start_date",
        "_run.next.start_date AS end_date",
    )


def build_missing_current_rows(
    tracked_df: DataFrame, keys: Sequence[str], default_start: datetime
) -> DataFrame:
    """Return a current row for each key that has none.

    The new row copies the key's latest row and starts at its `end_date`, or at `default_start` if that
    is null. Without a current row, INCREMENTAL and BULK loads would never update the key again.
    """
    keyed_df = tracked_df.filter(has_non_null_keys(keys))
    latest_closed_df = deduplicate_by_key(
        keyed_df.filter("current_flag IS NOT TRUE"), keys, ["start_date"]
    )
    current_keys_df = (
        keyed_df.filter("current_flag").select(*quote_all(keys)).distinct()
    )
    missing_current_df = skew_aware_join(
        latest_closed_df, current_keys_df, keys, "left_anti"
    )
    return mark_as_current(
        missing_current_df, F.coalesce("end_date", moment(default_start))
    )
