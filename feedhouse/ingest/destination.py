"""Prepare the write that applies a group of loads to their destination table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from feedhouse.frames import create_empty_df, union_all
from feedhouse.functions.clock import moment
from feedhouse.functions.sqltext import quote_all, time_literal
from feedhouse.ingest.loads import RecordProvider, Load, Outcome
from feedhouse.ingest.staging import (
    RecordCounts,
    ObservedRecords,
    copy_to_staging,
    get_staging_table,
)
from feedhouse.operators.conform import cast_to_schema
from feedhouse.operators.dedup import FILE_PATH, MODIFIED_AT, deduplicate_staged
from feedhouse.operators.joins import BatchKeys
from feedhouse.operators.load_merge import (
    INSERTED_BY,
    LOAD_AT,
    merge_batches,
    merge_history,
)
from feedhouse.operators.tracking import (
    TRACKING_COLUMNS,
    Mode,
    mark_as_current,
    get_business_columns,
    with_tracking,
)
from feedhouse.sources.feeds import Feed
from feedhouse.storage.ranges import AffectedRanges
from feedhouse.storage.table import Draft, CommitMetadata, Table
from feedhouse.storage.warehouse import Warehouse

NO_ROWS_ERROR = "No rows loaded into staging table."

# Commit metadata key for a destination's total and current row counts.
_ROW_COUNTS_KEY = "rows_and_current"


@dataclass(frozen=True)
class PendingWrite:
    """Load outcomes and the uncommitted drafts that must be published for them to take effect."""

    outcomes: list[Outcome]
    drafts: tuple[Draft, ...] = ()
    append: bool = False
    totals: CommitMetadata | None = None


def get_column_mismatch(feed: Feed, table_columns: Sequence[str] | None) -> str | None:
    """Return an error message if the feed's columns differ from the table's business columns.

    Pass None for `table_columns` if the table does not exist yet.
    """
    column_names = feed.column_names if table_columns is None else table_columns
    business_columns = {name.lower() for name in column_names} - set(TRACKING_COLUMNS)
    mismatched = sorted(business_columns ^ set(feed.column_names))
    if mismatched:
        return f"The mapping and the destination's business columns differ in {', '.join(mismatched)}."
    return None


def get_rejection_reason(mode: Mode, counts: RecordCounts) -> str | None:
    """Return the reason to reject a load with these record counts, or None if it is valid."""
    if counts.damaged_file is not None:
        return f"The file {counts.damaged_file} is damaged or gone."
    if mode is Mode.APPEND and counts.bad:
        return f"{counts.bad} of {counts.good + counts.bad} records are bad, so none was appended."
    if mode in (Mode.INCREMENTAL, Mode.BULK) and not counts.good:
        return NO_ROWS_ERROR
    return None


def read_with_tracking_columns(table: Table, feed: Feed) -> DataFrame:
    """Read the destination with tracking columns. The result is empty if the table does not exist."""
    if not table.exists():
        return with_tracking(create_empty_df(table.spark, feed.schema))
    existing_df = table.read()
    return with_tracking(
        existing_df.toDF(*[name.lower() for name in existing_df.columns])
    )


def add_tracking(table: Table) -> Table:
    """Add missing tracking columns to an existing table, skipping the write if none are missing."""
    existing_df = table.read()
    tracked_df = with_tracking(existing_df)
    return (
        table
        if tracked_df.columns == existing_df.columns
        else table.replace(tracked_df)
    )


def deduplicate_staged_rows(
    df: DataFrame, feed: Feed, target_df: DataFrame, single_load: bool = True
) -> DataFrame:
    """Cast staged rows to the types of `target_df` and deduplicate to one row per key and load."""
    schema = target_df.select(*quote_all(get_business_columns(target_df))).schema
    typed_df = cast_to_schema(df, schema, keep=[FILE_PATH, MODIFIED_AT, LOAD_AT])
    # Group by the keys alone when possible, so the merge can reuse the partitioning.
    return deduplicate_staged(
        typed_df, feed.keys if single_load else [*feed.keys, LOAD_AT]
    )


def prepare_append(
    table: Table, loads: Sequence[Load], provider: RecordProvider
) -> PendingWrite:
    """Write the records of one feed's APPEND loads in a single pass, without a shuffle.

    Invalid records are rare, so the draft is written first and the loads are validated afterwards.
    """
    feed = loads[0].feed
    load_times = [load.at for load in loads]
    target_df = read_with_tracking_columns(table, feed)
    observed = ObservedRecords(provider(feed, load_times), load_times)
    draft = table.draft(
        cast_to_schema(mark_as_current(observed.rows, F.col(LOAD_AT)), target_df.schema)
    )
    counts_by_load = dict(zip(loads, observed.counts().values()))
    accepted, failures = _split_accepted_and_rejected(counts_by_load)
    if not accepted:
        table.discard(draft)
        return PendingWrite(failures)
    if failures:
        is_accepted = F.col("start_date").isin(*[moment(load.at) for load in accepted])
        draft = table.draft(table.read(draft).filter(is_accepted))

    total, current = _get_stored_counts(table) or (
        _count_total_and_current_rows(target_df) if table.has_files() else (0, 0)
    )
    successes = []
    for load in accepted:
        appended = counts_by_load[load].good
        total = total + appended
        current = current + appended
        successes.append(Outcome(load, appended, total, current))
    totals = {_ROW_COUNTS_KEY: (total, current)}
    if table.has_files() and not _has_same_columns(table, target_df):
        return PendingWrite(
            failures + successes, (table.draft(target_df), draft), totals=totals
        )
    return PendingWrite(failures + successes, (draft,), append=True, totals=totals)


def stage_loads(
    warehouse: Warehouse, loads: Sequence[Load], provider: RecordProvider
) -> dict[Load, RecordCounts]:
    """Copy the records of one feed's keyed loads to its staging table."""
    counts = copy_to_staging(
        warehouse, loads[0].feed, [load.at for load in loads], provider
    )
    return {load: counts[load.at] for load in loads}


def prepare_merge(
    warehouse: Warehouse, table: Table, counts_by_load: dict[Load, RecordCounts]
) -> PendingWrite:
    """Merge staged loads with the same key columns into the table in a single write."""
    accepted, failures = _split_accepted_and_rejected(counts_by_load)
    if not accepted:
        return PendingWrite(failures)
    feeds = sorted({load.feed for load in accepted}, key=lambda feed: feed.id)
    target_df = read_with_tracking_columns(table, feeds[0])
    staged_dfs = {feed: _read_staged_rows(warehouse, feed, failures) for feed in feeds}
    merged_df, affected = _build_merged_rows(
        table, target_df, staged_dfs, [counts_by_load[load] for load in accepted]
    )

    insert_count_exprs = [
        f"""count_if({INSERTED_BY} = {feeds.index(load.feed)}
            AND start_date = {time_literal(load.at)}) AS inserted_{i}"""
        for i, load in enumerate(accepted)
    ]
    observation = Observation()
    metric_exprs = map(
        F.expr,
        ["count(*) AS total", "count_if(current_flag) AS current", *insert_count_exprs],
    )

    def observe_counts(df: DataFrame) -> DataFrame:
        return df.observe(observation, *metric_exprs).drop(INSERTED_BY)

    result_df = cast_to_schema(merged_df, target_df.schema, keep=[INSERTED_BY])
    drafts = (
        (affected.spared, affected.replacement(result_df, observe_counts))
        if affected
        else (table.draft(observe_counts(result_df)),)
    )

    metrics = observation.get
    total, current = (
        _count_untouched_rows(table, affected)
        if affected and affected.spared.folders
        else (0, 0)
    )
    total = total + metrics["total"]
    current = current + metrics["current"]
    successes = []
    totals = {_ROW_COUNTS_KEY: (total, current)}
    for i, load in reversed(list(enumerate(accepted))):
        successes.append(
            Outcome(
                load,
                counts_by_load[load].good,
                total,
                current,
                counts_by_load[load].bad,
            )
        )
        total = total - metrics[f"inserted_{i}"]
        current = None
    return PendingWrite(failures + successes, drafts, totals=totals)


def _read_staged_rows(
    warehouse: Warehouse, feed: Feed, failures: Sequence[Outcome]
) -> DataFrame:
    """Read a feed's staging table, excluding rows from failed loads."""
    staged_df = get_staging_table(warehouse, feed).read()
    failed_times = [
        moment(outcome.load.at) for outcome in failures if outcome.load.feed == feed
    ]
    return (
        staged_df.filter(~F.col(LOAD_AT).isin(*failed_times))
        if failed_times
        else staged_df
    )


def _build_merged_rows(
    table: Table,
    target_df: DataFrame,
    staged_dfs: dict[Feed, DataFrame],
    load_counts: Sequence[RecordCounts],
) -> tuple[DataFrame, AffectedRanges | None]:
    """Return the merged rows and the key ranges they replace (None for a full table rewrite)."""
    first_feed = next(iter(staged_dfs))
    keys = first_feed.keys
    single_load = len(load_counts) == 1
    batches = [
        (feed.mode, deduplicate_staged_rows(df, feed, target_df, single_load))
        for feed, df in staged_dfs.items()
    ]

    def merge_into(existing_df: DataFrame) -> DataFrame:
        if first_feed.mode is Mode.HISTORY:
            return merge_history(
                existing_df, batches[0][1], keys, single_load=single_load
            )
        return merge_batches(existing_df, batches, keys, single_load=single_load)

    if single_load and not table.has_files():
        return (
            mark_as_current(batches[0][1], F.col(LOAD_AT)).withColumn(
                INSERTED_BY, F.lit(0)
            ),
            None,
        )
    if not table.has_files() or not _has_same_columns(table, target_df):
        return merge_into(target_df), None

    key_schema = target_df.select(*quote_all(keys)).schema
    keys_df = union_all(cast_to_schema(df, key_schema) for df in staged_dfs.values())
    batch_keys = BatchKeys(keys_df, keys, sum(counts.good for counts in load_counts))
    affected = AffectedRanges(table, keys_df, keys[0])
    if not batch_keys.is_small:
        return merge_into(affected.stored), affected
    # Rows in an affected range that match no incoming key bypass the merge joins.
    unmatched_df = batch_keys.unconcerned(affected.stored)
    matched_df = batch_keys.concerned(affected.stored)
    return (
        unmatched_df.unionByName(merge_into(matched_df), allowMissingColumns=True),
        affected,
    )


def _has_same_columns(table: Table, target_df: DataFrame) -> bool:
    return table.schema.names == target_df.columns


def _get_stored_counts(table: Table) -> Sequence[int] | None:
    return table.totals.get(_ROW_COUNTS_KEY)


def _count_untouched_rows(table: Table, affected: AffectedRanges) -> Sequence[int]:
    """Count rows outside the affected ranges, without scanning them if stored counts are available."""
    if stored_counts := _get_stored_counts(table):
        return [
            count - affected_count
            for count, affected_count in zip(
                stored_counts, _count_total_and_current_rows(affected.stored)
            )
        ]
    return _count_total_and_current_rows(table.read(affected.spared))


def _count_total_and_current_rows(tracked_df: DataFrame) -> tuple[int, int]:
    return tuple(tracked_df.selectExpr("count(*)", "count_if(current_flag)").first())


def _split_accepted_and_rejected(
    counts_by_load: dict[Load, RecordCounts],
) -> tuple[list[Load], list[Outcome]]:
    """Return the accepted loads, sorted by time and feed id, and the outcomes of the rejected loads."""
    errors = {
        load: get_rejection_reason(load.feed.mode, counts_by_load[load])
        for load in counts_by_load
    }
    accepted = [load for load, error in errors.items() if error is None]
    failures = [
        Outcome(load, error=error, damaged_file=counts_by_load[load].damaged_file)
        for load, error in errors.items()
        if error
    ]
    return sorted(accepted, key=lambda load: (load.at, load.feed.id)), failures
