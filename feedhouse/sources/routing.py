"""Match files to feeds and validate the records of multiple feeds in a single scan."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.frames import create_local_df
from feedhouse.functions.delimited import is_empty, is_valid_fast_path, split_record
from feedhouse.sources.feeds import Feed
from feedhouse.sources.records import pushdown_barrier_sql

IS_DATA = f"NOT ({is_empty('record_text')} OR (skip_header AND record_no = 1))"
_IS_WELL_FORMED = "(array_size(fields) <=> array_size(column_types))"


def join_feeds(
    files_df: DataFrame, feeds_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to every feed that reads its file, matching on `stage_name` and `file_path` prefix.

    `feeds_df` must have `stage_name` and `source_path`. Its other columns are included in the result.
    """
    feeds_df = feeds_df.withColumnRenamed("stage_name", "feed_stage")
    join_condition = F.expr(
        "stage_name = feed_stage AND startswith(file_path, source_path)"
    )
    return files_df.join(feeds_df, join_condition, how).drop(
        "feed_stage", "source_path"
    )


class FeedRouter:
    """Routes archived records to the readable feeds in `feeds`.

    Each record is joined with its feed's settings, then processed using one expression per distinct
    dialect, record layout and declared type. The archive is scanned once regardless of the number of feeds.
    """

    def __init__(self, feeds: Iterable[Feed]):
        self.feeds = [feed for feed in feeds if feed.readable]
        self._dialects = _index_distinct_values(
            (f.format.delimiter, f.format.quoted) for f in self.feeds
        )
        self._layouts = _index_distinct_values(map(_get_record_layout, self.feeds))
        self._types = _index_distinct_values(
            column.type for feed in self.feeds for column in feed.columns
        )

    def settings(self, spark: SparkSession) -> DataFrame:
        """Return one row per feed. `dialect`, `layout` and `column_types` hold indexes local to this router."""
        rows = [
            (
                feed.id,
                feed.stage_name,
                feed.source_path,
                self._dialects[feed.format.delimiter, feed.format.quoted],
                self._layouts[_get_record_layout(feed)],
                feed.format.delimiter,
                feed.format.skip_header,
                feed.column_names,
                [self._types[column.type] for column in feed.columns],
            )
            for feed in self.feeds
        ]
        schema = (
            "data_ingestion_id bigint, stage_name string, source_path string, dialect int, "
            "layout int, delimiter string, skip_header boolean, column_names array<string>, "
            "column_types array<int>"
        )
        return create_local_df(spark, rows, schema)

    def route(self, archive_df: DataFrame) -> DataFrame:
        """Return one row per record and matching feed, with that feed's settings."""
        return join_feeds(
            archive_df, F.broadcast(self.settings(archive_df.sparkSession))
        )

    def split(self, archive_df: DataFrame) -> DataFrame:
        """Route and parse the records, adding `fields`, `is_data` and `well_shaped`."""
        return (
            self.route(archive_df)
            .selectExpr("*", pushdown_barrier_sql(f"{self._fields()} AS fields"))
            .selectExpr(
                "*", f"{IS_DATA} AS is_data", f"{_IS_WELL_FORMED} AS well_shaped"
            )
        )

    def check(self, archive_df: DataFrame) -> DataFrame:
        """Route and validate the records, adding `is_data`, `good`, `bad` and `fault`.

        `fault` is the 1-based position of the first field that fails to cast, or 0 for a malformed record.
        """
        fast_checks = {
            i: is_valid_fast_path("record_text", *layout)
            for layout, i in self._layouts.items()
        }
        fields_sql = f"if(plainly_good, NULL, {self._fields()})"
        cast_failures_sql = f"zip_with(fields, column_types, (field, type) -> {self.misfit('field', 'type')})"
        error_position_sql = f"""CASE WHEN plainly_good THEN NULL WHEN NOT {_IS_WELL_FORMED} THEN 0
            ELSE nullif(CAST(array_position({cast_failures_sql}, true) AS int), 0) END"""
        return (
            self.route(archive_df)
            .selectExpr(
                "*",
                pushdown_barrier_sql(
                    f"{_build_case_sql('layout', fast_checks, 'false')} AS plainly_good"
                ),
            )
            .selectExpr("*", pushdown_barrier_sql(f"{fields_sql} AS fields"))
            .selectExpr(
                "*",
                pushdown_barrier_sql(
                    f"{IS_DATA} AS is_data, {error_position_sql} AS fault"
                ),
            )
            .selectExpr(
                "*",
                "is_data AND fault IS NULL AS good",
                "is_data AND fault IS NOT NULL AS bad",
            )
            .drop("plainly_good", "fields")
        )

    def by_dialect(
        self, build_sql: Callable[[str, str, bool], str], otherwise: str
    ) -> str:
        """Return SQL that applies `build_sql(record, delimiter, quoted)` using each routed record's dialect."""
        cases = {
            i: build_sql("record_text", *dialect)
            for dialect, i in self._dialects.items()
        }
        return _build_case_sql("dialect", cases, otherwise)

    def misfit(self, field: str, type_index: str) -> str:
        """Return SQL that checks whether `field` is non-null and fails to cast to the type at `type_index`."""
        cases = {
            i: f"{declared_type.from_field(field)} IS NULL"
            for declared_type, i in self._types.items()
        }
        return f"{field} IS NOT NULL AND {_build_case_sql(type_index, cases, 'false')}"

    def is_text(self, type_index: str) -> str:
        """Return SQL that checks whether the type at `type_index` is a text type."""
        cases = {
            i: "true"
            for declared_type, i in self._types.items()
            if declared_type.is_text
        }
        return _build_case_sql(type_index, cases, "false")

    def _fields(self) -> str:
        return self.by_dialect(split_record, otherwise="CAST(NULL AS array<string>)")


def _get_record_layout(feed: Feed) -> tuple:
    return (
        feed.format.delimiter,
        feed.format.quoted,
        tuple(column.type for column in feed.columns),
    )


def _index_distinct_values(values: Iterable) -> dict:
    return {value: index for index, value in enumerate(dict.fromkeys(values))}


def _build_case_sql(selector: str, cases: dict[int, str], otherwise: str) -> str:
    branches = " ".join(f"WHEN {index} THEN {sql}" for index, sql in cases.items())
    return f"CASE {selector} {branches} ELSE {otherwise} END" if cases else otherwise
