"""Record-level checks on a stage archive. Each check covers all readable feeds in a single scan."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.operators.joins import skew_aware_join
from feedhouse.scratch import materialize
from feedhouse.sources.feeds import Feed
from feedhouse.sources.routing import FeedRouter


def find_rejected_records(archive_df: DataFrame, feeds: Iterable[Feed]) -> DataFrame:
    """Return every record that a load would reject, with its location and rejection reason.

    `reason` is "shape" for malformed quoting or an incorrect field count. Otherwise it is "length"
    or "type", and `column_name` is the first column that fails validation.
    """
    router = FeedRouter(feeds)
    is_length_error = router.is_text("get(column_types, fault - 1)")
    return (
        router.check(archive_df)
        .filter("bad")
        .selectExpr(
            "data_ingestion_id",
            "file_path",
            "record_no",
            f"CASE WHEN fault = 0 THEN 'shape' WHEN {is_length_error} THEN 'length' ELSE 'type' END AS reason",
            "get(column_names, fault - 1) AS column_name",
            "record_text",
        )
    )


def file_counts(archive_df: DataFrame, feeds: Iterable[Feed]) -> DataFrame:
    """Count valid and invalid data records per feed and file, along with total valid records per feed."""
    counts_df = (
        FeedRouter(feeds)
        .check(archive_df)
        .groupBy("data_ingestion_id", "file_path")
        .agg(
            F.count_if("is_data").alias("data_records"),
            F.count_if("good").alias("good_records"),
            F.count_if("bad").alias("bad_records"),
            F.min(F.when(F.col("bad"), F.col("record_no"))).alias(
                "first_bad_record_no"
            ),
        )
    )
    files_df = materialize(counts_df, "file-counts")
    feed_totals_df = files_df.groupBy("data_ingestion_id").agg(
        F.sum("good_records").alias("feed_good_records")
    )
    return skew_aware_join(files_df, feed_totals_df, ["data_ingestion_id"])


def detect_header_drift(archive_df: DataFrame, feeds: Iterable[Feed]) -> DataFrame:
    """Find header fields that differ from the mapped column names, ignoring case and surrounding spaces.

    Fields are loaded by position, so a load would not detect reordered columns.
    """
    headers_df = (
        FeedRouter(feeds)
        .split(archive_df.filter("record_no = 1"))
        .filter("skip_header")
    )
    name_pairs_sql = """zip_with(column_names, coalesce(fields, array()),
        (expected, found) -> struct(expected AS expected_name, found AS found_name))"""
    return (
        headers_df.selectExpr(
            "data_ingestion_id",
            "file_path",
            f"posexplode({name_pairs_sql}) AS (place, pair)",
        )
        .selectExpr("data_ingestion_id", "file_path", "place + 1 AS field_no", "pair.*")
        .filter("NOT trim(expected_name) <=> lower(trim(found_name))")
    )


def profile_columns(archive_df: DataFrame, feeds: Iterable[Feed]) -> DataFrame:
    """Profile each mapped column over its feed's well-formed records to identify type mismatches."""
    router = FeedRouter(feeds)
    join_keys = ["data_ingestion_id", "place"]
    columns_df = router.settings(archive_df.sparkSession).selectExpr(
        "*", "posexplode(column_names) AS (place, column_name)"
    )
    types_df = columns_df.selectExpr(*join_keys, "column_types[place] AS type")

    # Pre-aggregate by value so that each distinct value is type-checked only once.
    value_counts_df = (
        router.split(archive_df)
        .filter("is_data AND well_shaped")
        .selectExpr("data_ingestion_id", "posexplode(fields) AS (place, field)")
        .groupBy(*join_keys, "field")
        .agg(F.count("*").alias("times"))
    )
    count_metrics = {
        "records": "sum(times)",
        "null_fields": "sum(if(field IS NULL, times, 0))",
        "misfit_fields": f"sum(if({router.misfit('field', 'type')}, times, 0))",
        "distinct_texts": "count(field)",
    }
    agg_exprs = [F.expr(sql).alias(name) for name, sql in count_metrics.items()]
    profile_df = (
        value_counts_df.join(F.broadcast(types_df), join_keys)
        .groupBy(*join_keys)
        .agg(*agg_exprs, F.max(F.length("field")).alias("longest"))
    )
    column_names_df = columns_df.select(*join_keys, "column_name")
    return (
        column_names_df.join(profile_df, join_keys, "left")
        .fillna(0, list(count_metrics))
        .drop("place")
    )
