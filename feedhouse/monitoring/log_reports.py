"""Operational reports built from the load log.

Log rows can arrive late, so loads are ordered by start time, with the log ID as a tiebreaker.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.clock import seconds_between
from feedhouse.operators.joins import skew_aware_join
from feedhouse.operators.ordered import collapse_runs, with_lag

IS_SUCCESS = "load_status = 'SUCCESS'"
FAILED = "load_status = 'FAILED'"

_FEED_ID_COLUMN = "data_ingestion_id"
_SORT_COLUMNS = ("load_start_time", "data_ingestion_log_id")
_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}


def load_seconds() -> Column:
    """Return the duration of a logged load in seconds."""
    return seconds_between(F.col("load_start_time"), F.col("load_end_time")).cast(
        "double"
    )


def summarize_daily_loads(log_df: DataFrame) -> DataFrame:
    """Aggregate load counts by status, rows loaded and maximum duration per feed and day."""
    return (
        log_df.withColumn("seconds", load_seconds())
        .groupBy(
            _FEED_ID_COLUMN, F.col("load_start_time").cast("date").alias("load_day")
        )
        .agg(
            F.expr("count(*) AS loads"),
            F.expr(f"count_if({IS_SUCCESS}) AS succeeded"),
            F.expr(f"count_if({FAILED}) AS failed"),
            F.expr(
                f"coalesce(sum(source_count) FILTER (WHERE {IS_SUCCESS}), 0) AS rows_loaded"
            ),
            F.expr("max(seconds) FILTER (WHERE seconds >= 0) AS longest_seconds"),
        )
    )


def compute_feed_freshness(log_df: DataFrame, header_df: DataFrame) -> DataFrame:
    """Return each active feed's last run, last success and failure count since that success."""
    active_feeds_df = header_df.filter("is_active").select(_FEED_ID_COLUMN)
    runs_df = log_df.filter("load_start_time IS NOT NULL").withColumn(
        "turn", F.struct(*_SORT_COLUMNS)
    )
    latest_df = runs_df.groupBy(_FEED_ID_COLUMN).agg(
        F.expr("max(struct(turn, load_status)) AS run"),
        F.expr(
            f"max(struct(turn, destination_count)) FILTER (WHERE {IS_SUCCESS}) AS success"
        ),
    )
    failure_counts_df = (
        skew_aware_join(runs_df.filter(FAILED), latest_df, [_FEED_ID_COLUMN])
        .filter("success IS NULL OR turn > success.turn")
        .groupBy(_FEED_ID_COLUMN)
        .agg(F.count("*").alias("failures"))
    )
    return (
        active_feeds_df.join(latest_df, _FEED_ID_COLUMN, "left")
        .join(failure_counts_df, _FEED_ID_COLUMN, "left")
        .selectExpr(
            _FEED_ID_COLUMN,
            "run.turn.load_start_time AS last_run_at",
            "run.load_status AS last_status",
            "success.turn.load_start_time AS last_success_at",
            "success.destination_count AS last_destination_count",
            "coalesce(failures, 0) AS failures_since",
        )
    )


def find_failure_streaks(log_df: DataFrame) -> DataFrame:
    """Find streaks of consecutive failed loads per feed, with the start time of the next successful load."""
    finished_df = log_df.filter(f"{IS_SUCCESS} OR {FAILED}").dropna(
        subset=[_FEED_ID_COLUMN, "load_start_time"]
    )
    return (
        collapse_runs(finished_df, [_FEED_ID_COLUMN], _SORT_COLUMNS, ["load_status"])
        .filter(FAILED)
        .selectExpr(
            _FEED_ID_COLUMN,
            "_run.first.data_ingestion_log_id AS first_log_id",
            "_run.first.load_start_time AS first_failed_at",
            "_run.last.load_start_time AS last_failed_at",
            "_run.length AS failures",
            "_run.next.load_start_time AS recovered_at",
        )
    )


def find_row_count_mismatches(log_df: DataFrame) -> DataFrame:
    """Find loads after which a table lost rows ("shrank") or gained more rows than were read ("excess").

    No load mode can cause either, so the table was modified externally or the log is incorrect.
    """
    required_columns = [
        "destination",
        "load_start_time",
        "source_count",
        "destination_count",
    ]
    loads_df = (
        log_df.filter(IS_SUCCESS)
        .dropna(subset=required_columns)
        .select("data_ingestion_log_id", *required_columns)
    )
    loads_df = loads_df.withColumn("destination", F.upper("destination"))
    growth_sql = "CAST(destination_count AS decimal(20,0)) - previous_count"
    problem_sql = f"CASE WHEN {growth_sql} < 0 THEN 'shrank' WHEN {growth_sql} > source_count THEN 'excess' END"
    return (
        with_lag(
            loads_df,
            ["destination"],
            _SORT_COLUMNS,
            "destination_count",
            "previous_count",
        )
        .selectExpr(
            "data_ingestion_log_id",
            "destination",
            "source_count",
            "previous_count",
            "destination_count",
            f"{problem_sql} AS problem",
        )
        .filter("problem IS NOT NULL")
    )


def estimate_duration_quantiles(log_df: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 load durations per feed, with a rank error of at most 0.01%."""
    quantiles = F.percentile_approx(
        "seconds", list(_QUANTILES.values()), accuracy=10_000
    )
    return (
        log_df.withColumn("seconds", load_seconds())
        .filter(f"{IS_SUCCESS} AND {_FEED_ID_COLUMN} IS NOT NULL AND seconds >= 0")
        .groupBy(_FEED_ID_COLUMN)
        .agg(
            F.count("*").alias("loads"),
            *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
        )
    )
