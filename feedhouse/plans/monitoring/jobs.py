"""Jobs that build monitoring reports from the load log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedhouse.monitoring import log_reports
from feedhouse.monitoring.durations import backtest_durations
from feedhouse.monitoring.volumes import detect_volume_anomalies
from feedhouse.storage.snapshot import read_table

# The duration model is trained on loads before this cutoff and evaluated on the rest.
TRAINING_CUTOFF = datetime(1997, 12, 1)


def load_log_daily(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report loads, failures, loaded rows and the longest load per feed and day."""
    return log_reports.summarize_daily_loads(_log(spark, snapshot))


def feed_freshness(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report each active feed's last run, last success and failures since that success."""
    return log_reports.compute_feed_freshness(
        _log(spark, snapshot), read_table(spark, snapshot, "feed_header")
    )


def load_failure_streaks(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find each feed's streaks of consecutive failures and when it recovered."""
    return log_reports.find_failure_streaks(_log(spark, snapshot))


def load_count_reconciliation(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find loads where the destination row count decreased, or grew by more than the source row count."""
    return log_reports.find_row_count_mismatches(_log(spark, snapshot))


def load_duration_quantiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate load duration quantiles for each feed."""
    return log_reports.estimate_duration_quantiles(_log(spark, snapshot))


def load_duration_model(spark: SparkSession, snapshot: str) -> DataFrame:
    """Train a duration model on earlier loads and return its predictions alongside the later loads."""
    return backtest_durations(_log(spark, snapshot), TRAINING_CUTOFF)


def load_volume_anomalies(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the loads with an unusually low or high volume for their feed."""
    return detect_volume_anomalies(_log(spark, snapshot))


def _log(spark: SparkSession, snapshot: str) -> DataFrame:
    return read_table(spark, snapshot, "load_log")
