"""Parse a feed's data records into typed rows.

A record is *well-formed* if it is correctly quoted and has one field per mapped column. It is
*valid* if every non-null field can also be cast to its column's type. Any other record is *invalid*.
All transformations are row-level and support both batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame

from feedhouse.functions.delimited import split_record
from feedhouse.functions.sqltext import quote
from feedhouse.operators.dedup import FILE_PATH, MODIFIED_AT
from feedhouse.sources.feeds import Feed
from feedhouse.sources.stages import raise_unreadable_file_sql

IS_VALID = "_good"


def parse_well_formed_records(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the source file metadata and `fields` array of each well-formed record. Fail on unreadable files."""
    is_well_formed = f"if(is_read, array_size(fields) = {len(feed.columns)}, {raise_unreadable_file_sql(FILE_PATH)})"
    return _with_fields(df, feed).filter(is_well_formed).drop("is_read")


def bind_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Map the fields of well-formed records to column names by position, keeping them as strings."""
    field_exprs = [
        f"fields[{i}] AS {quote(name)}" for i, name in enumerate(feed.column_names)
    ]
    return parse_well_formed_records(df, feed).selectExpr(
        FILE_PATH, MODIFIED_AT, *field_exprs
    )


def cast_records(df: DataFrame, feed: Feed) -> DataFrame:
    """Cast each record to the feed's schema, with source file metadata and an `IS_VALID` flag.

    `IS_VALID` is null in the placeholder row for the unread remainder of a corrupt file.
    """
    positions = range(len(feed.columns))
    casts_sql = ", ".join(
        f"{column.type.from_field(f'get(fields, {i})')} AS value_{i}"
        for i, column in enumerate(feed.columns)
    )
    checks = [f"array_size(fields) <=> {len(feed.columns)}"]
    checks += [
        f"(value_{i} IS NOT NULL OR get(fields, {i}) IS NULL)" for i in positions
    ]
    return (
        _with_fields(df, feed)
        .selectExpr("*", pushdown_barrier_sql(casts_sql))
        .selectExpr(
            *[
                f"value_{i} AS {quote(name)}"
                for i, name in enumerate(feed.column_names)
            ],
            FILE_PATH,
            MODIFIED_AT,
            f"if(is_read, {' AND '.join(checks)}, NULL) AS {IS_VALID}",
        )
    )


def get_valid_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the typed columns and source file metadata of valid records. Fail on unreadable files."""
    return (
        cast_records(df, feed)
        .filter(f"coalesce({IS_VALID}, {raise_unreadable_file_sql(FILE_PATH)})")
        .drop(IS_VALID)
    )


def pushdown_barrier_sql(named_expressions: str) -> str:
    """Return SQL that projects `x AS a, y AS b` while blocking predicate pushdown.

    Catalyst pushes a filter below a plain projection by inlining the projected expressions, which
    would parse each record again for every validated column. A generator prevents this.
    """
    return f"inline(array(struct({named_expressions})))"


def _with_fields(df: DataFrame, feed: Feed) -> DataFrame:
    fields_sql = split_record("record_text", feed.format.delimiter, feed.format.quoted)
    return df.selectExpr(
        f"file_path AS {FILE_PATH}",
        f"modified_at AS {MODIFIED_AT}",
        pushdown_barrier_sql(
            f"record_text IS NOT NULL AS is_read, {fields_sql} AS fields"
        ),
    )
