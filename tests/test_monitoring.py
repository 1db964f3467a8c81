"""Tests for the duration prediction and volume anomaly models trained on the load log."""

import random
from datetime import datetime, timedelta
from statistics import median

import pytest
from pyspark.sql import functions as F

from feedhouse.frames import create_local_df
from feedhouse.ingest.load_log import LOG_SCHEMA
from feedhouse.monitoring.durations import backtest_durations, get_load_durations
from feedhouse.monitoring.volumes import detect_volume_anomalies
from feedhouse.plans.monitoring.jobs import TRAINING_CUTOFF
from feedhouse.storage.snapshot import read_table

BEFORE_TRAINING_CUTOFF = datetime(1997, 11, 3)


def create_load_log(spark, loads: list[tuple[int, datetime, int, float]]):
    """Build a log of successful loads from (feed ID, start time, row count, seconds) tuples. Log IDs start at 0."""
    rows = [
        (
            i,
            feed_id,
            *[None] * 6,
            "FULL",
            start,
            start + timedelta(seconds=seconds),
            row_count,
            0,
            "SUCCESS",
            None,
        )
        for i, (feed_id, start, row_count, seconds) in enumerate(loads)
    ]
    return create_local_df(spark, rows, LOG_SCHEMA)


def get_predicted_durations(log_df) -> list[float | None]:
    return [
        row.predicted_seconds
        for row in sorted(backtest_durations(log_df, TRAINING_CUTOFF).collect())
    ]


def test_predictions_beat_median_baseline_on_holdout_without_leakage(spark, data_dir):
    log_df = read_table(spark, str(data_dir / "sf0.01"), "load_log")
    loads = sorted(get_load_durations(log_df).collect())
    baseline = median(
        load.actual_seconds for load in loads if load.load_start_time < TRAINING_CUTOFF
    )
    actual = [
        load.actual_seconds for load in loads if load.load_start_time >= TRAINING_CUTOFF
    ]
    predicted = get_predicted_durations(log_df)

    median_abs_error = median(
        abs(a - p) for a, p in zip(actual, predicted, strict=True)
    )
    assert median_abs_error < 0.4 * median(abs(a - baseline) for a in actual)
    delay = F.expr(
        "if(month(load_start_time) = 12, load_end_time - load_start_time, INTERVAL 0 SECOND)"
    )
    assert (
        get_predicted_durations(
            log_df.withColumn("load_end_time", F.col("load_end_time") + delay)
        )
        == predicted
    )


def test_duration_regression_handles_outliers_and_unseen_feeds(spark):
    row_counts = [100, 400, 1600, 6400] * 5
    training = [
        (1, BEFORE_TRAINING_CUTOFF, count, 2 + count / 100) for count in row_counts
    ] + [(1, BEFORE_TRAINING_CUTOFF, 400, 90_000)]
    holdout = [
        (1, TRAINING_CUTOFF, 3000, 1),
        (2, TRAINING_CUTOFF, 3000, 1),
        (1, TRAINING_CUTOFF, -5, 1),
    ]
    assert get_predicted_durations(
        create_load_log(spark, training + holdout)
    ) == pytest.approx([32, 32, 2], rel=0.05)
    assert get_predicted_durations(
        create_load_log(spark, training[:1] + holdout)
    ) == pytest.approx([3, 3, 3], rel=0.05)
    assert get_predicted_durations(create_load_log(spark, holdout)) == [None] * 3


def test_detects_injected_anomalies_against_weekday_and_weekend_baselines(spark):
    rng = random.Random(2)
    saturday = BEFORE_TRAINING_CUTOFF + timedelta(days=5)
    loads = [
        (1, BEFORE_TRAINING_CUTOFF, 0, 1),
        (1, BEFORE_TRAINING_CUTOFF, 100, 1),
        (1, saturday, 1000, 1),
        (1, BEFORE_TRAINING_CUTOFF, 9000, 1),
    ]
    for ts in (BEFORE_TRAINING_CUTOFF + timedelta(hours=hours) for hours in range(336)):
        loads.append(
            (
                1,
                ts,
                round((100 if ts.weekday() >= 5 else 1000) * rng.uniform(0.7, 1.4)),
                1,
            )
        )
    loads += [(2, BEFORE_TRAINING_CUTOFF, 50, 1)] * 20 + [
        (2, BEFORE_TRAINING_CUTOFF, 52, 1),
        (3, BEFORE_TRAINING_CUTOFF, 7, 1),
    ]

    anomalies_df = detect_volume_anomalies(create_load_log(spark, loads)).select(
        "data_ingestion_log_id", "anomaly"
    )
    assert dict(anomalies_df.collect()) == {
        0: "small",
        1: "small",
        2: "large",
        3: "large",
    }


def test_detects_anomalies_in_feeds_with_few_loads(spark):
    row_counts = {1: [50_000, 900, 1000, 1100, 1200], 2: [1, 10**9], 3: [40, 50, 60]}
    log_df = create_load_log(
        spark,
        [
            (feed_id, BEFORE_TRAINING_CUTOFF, count, 1)
            for feed_id in row_counts
            for count in row_counts[feed_id]
        ],
    )
    anomalies_df = detect_volume_anomalies(log_df).select(
        "source_count", "anomaly", "baseline_loads"
    )
    assert sorted(anomalies_df.collect()) == [
        (1, "small", 2),
        (50_000, "large", 5),
        (10**9, "large", 2),
    ]
