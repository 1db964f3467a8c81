"""Detect anomalies in load volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.monitoring.log_reports import IS_SUCCESS
from feedhouse.operators.joins import skew_aware_join

ANOMALY_THRESHOLD = 3.5

_MIN_LOADS = 12

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

# Allow about 10% variation even for a feed whose row count has always been constant.
_MIN_STDDEV = 0.1


def detect_volume_anomalies(
    log_df: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return successful loads whose row count is far below or above their feed's baseline.

    Row counts vary multiplicatively, so they are compared on a log scale. `score` is a robust z-score:
    the distance from the feed's median in standard deviations, estimated from the IQR so that outliers
    do not inflate the estimate. Weekends and weekdays get separate baselines if they have enough
    loads. Every feed is scored: those with few loads use their own median and the deviation pooled
    across all feeds. `baseline_loads` is the number of loads used to compute the median.
    """
    loads_df = log_df.filter(
        f"{IS_SUCCESS} AND data_ingestion_id IS NOT NULL AND source_count >= 0"
    )
    loads_df = loads_df.selectExpr(
        "*",
        "log1p(source_count) AS size",
        "weekday(CAST(load_start_time AS date)) >= 5 AS on_weekend",
    )
    day_keys = ["data_ingestion_id", "on_weekend"]
    feed_keys = ["data_ingestion_id"]
    has_min_loads = F.col("loads") >= _MIN_LOADS
    feed_stats_df = _compute_baselines(loads_df, feed_keys)
    pooled_stddev = feed_stats_df.agg(
        F.percentile(F.round("deviation", 2), 0.5, F.col("loads") - 1)
    ).scalar()
    feed_stats_df = feed_stats_df.withColumn(
        "deviation", F.coalesce(F.when(~has_min_loads, pooled_stddev), "deviation")
    )
    day_stats_df = _compute_baselines(loads_df, day_keys).filter(has_min_loads)

    baseline = F.struct("median", "deviation", "loads")
    joined_df = skew_aware_join(
        loads_df, feed_stats_df.select(*feed_keys, baseline.alias("any_day")), feed_keys
    )
    joined_df = skew_aware_join(
        joined_df,
        day_stats_df.select(*day_keys, baseline.alias("such_days")),
        day_keys,
        "left",
    )
    baseline_sql = "coalesce(such_days, any_day)"
    return joined_df.selectExpr(
        "data_ingestion_log_id",
        "data_ingestion_id",
        "load_start_time",
        "source_count",
        f"try_cast(round(expm1({baseline_sql}.median)) AS bigint) AS usual_count",
        f"round((size - {baseline_sql}.median) / {baseline_sql}.deviation, 2) AS score",
        f"if(size < {baseline_sql}.median, 'small', 'large') AS anomaly",
        f"{baseline_sql}.loads AS baseline_loads",
    ).filter(F.abs("score") > threshold)


def _compute_baselines(loads_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Rounding to 1% steps bounds the cardinality, and therefore the memory used by exact quartiles.
    quartiles = F.percentile(F.round("size", 2), [0.25, 0.5, 0.75]).alias("quartiles")
    stddev_sql = (
        f"greatest((quartiles[2] - quartiles[0]) / {_IQR_PER_STDDEV}, {_MIN_STDDEV})"
    )
    return (
        loads_df.groupBy(*keys)
        .agg(quartiles, F.count("*").alias("loads"))
        .selectExpr(
            *keys, "quartiles[1] AS median", f"{stddev_sql} AS deviation", "loads"
        )
    )
