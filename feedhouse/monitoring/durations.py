"""Model load duration as a fixed cost plus a cost per row."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from feedhouse.functions.clock import moment
from feedhouse.monitoring.log_reports import IS_SUCCESS, load_seconds
from feedhouse.operators.joins import skew_aware_join

# Predictions use the first of these groupings with enough loads, falling back to the overall model.
_GROUPING_KEYS = (("data_ingestion_id",), ("load_type", "file_format"))
_MIN_LOADS = 5


@dataclass(frozen=True)
class DurationModel:
    """Linear models of duration in seconds by row count: per feed, per load type and format, and overall."""

    group_lines: tuple[DataFrame, ...]
    overall: Row | None

    @classmethod
    def fit(cls, loads_df: DataFrame) -> "DurationModel":
        """Fit the model to the output of `get_load_durations`."""
        group_fits = tuple(
            _fit_duration_model(loads_df, keys).filter(F.col("loads") >= _MIN_LOADS)
            for keys in _GROUPING_KEYS
        )
        overall_fit = _fit_duration_model(loads_df, ()).first()
        return cls(group_fits, overall_fit.line if overall_fit.loads else None)

    def predict(self, loads_df: DataFrame) -> DataFrame:
        """Add `predicted_seconds`, which is null only if there was no training data."""
        joined_df, coef_columns = loads_df, []
        for keys, fit_df in zip(_GROUPING_KEYS, self.group_lines):
            coef_columns.append(f"_line_{len(coef_columns)}")
            coef_df = fit_df.select(*keys, F.col("line").alias(coef_columns[-1]))
            joined_df = skew_aware_join(joined_df, coef_df, keys, "left")
        intercept, slope = self.overall or (None, None)
        intercept = F.coalesce(
            *[f"{name}.fixed" for name in coef_columns], F.lit(intercept)
        )
        slope = F.coalesce(*[f"{name}.per_row" for name in coef_columns], F.lit(slope))
        predicted_seconds = F.round(intercept + slope * _rows(), 3)
        return joined_df.select(
            *loads_df.columns, predicted_seconds.alias("predicted_seconds")
        )


def get_load_durations(log_df: DataFrame) -> DataFrame:
    """Return successful loads with a feed ID, a source count and a positive duration (`actual_seconds`)."""
    durations_df = log_df.withColumn("actual_seconds", load_seconds())
    valid_df = durations_df.filter(f"{IS_SUCCESS} AND actual_seconds > 0")
    return valid_df.dropna(subset=["data_ingestion_id", "source_count"])


def backtest_durations(log_df: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Train on the loads that started before `training_cutoff` and predict durations for the rest."""
    loads_df = get_load_durations(log_df)
    is_training = F.col("load_start_time") < moment(training_cutoff)
    predictions_df = DurationModel.fit(loads_df.filter(is_training)).predict(
        loads_df.filter(~is_training)
    )
    columns = [
        "data_ingestion_log_id",
        "data_ingestion_id",
        "source_count",
        "actual_seconds",
    ]
    return predictions_df.select(*columns, "predicted_seconds")


def _fit_duration_model(loads_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a linear model per group to the median row count and duration of each size bucket.

    Medians make the fit robust to outliers. Noise is proportional to duration, so weighted least
    squares is used to minimize relative error. Both coefficients are clamped to be non-negative.
    """
    size_bucket = F.floor(2 * F.log2(_rows() + 1)).alias("size_class")
    medians_df = loads_df.groupBy(*keys, size_bucket).agg(
        F.count("*").alias("loads"),
        (_approx_median(_rows() + 1) - 1).alias("x"),
        _approx_median(F.col("actual_seconds")).alias("y"),
    )
    moments = {"x": "x", "y": "y", "xx": "x * x", "xy": "x * y"}
    weighted_means = [
        F.expr(f"sum(weight * {sql}) / sum(weight) AS {name}")
        for name, sql in moments.items()
    ]
    raw_slope_sql = "if(classes > 1, try_divide(xy - x * y, xx - x * x), 0)"
    slope_sql = f"greatest(0, least(coalesce({raw_slope_sql}, 0), try_divide(y, x)))"
    coef_sql = f"struct(greatest(0, y - {slope_sql} * x) AS fixed, {slope_sql} AS per_row) AS line"
    return (
        medians_df.withColumn("weight", F.expr("loads / pow(greatest(y, 1), 2)"))
        .groupBy(*keys)
        .agg(
            F.sum("loads").alias("loads"),
            F.count("*").alias("classes"),
            *weighted_means,
        )
        .selectExpr(*keys, "loads", coef_sql)
    )


def _approx_median(positive_values: Column) -> Column:
    # Rounding to 1% steps bounds the cardinality, and therefore the memory used by the exact median.
    return F.exp(F.median(F.round(F.ln(positive_values), 2)))


def _rows() -> Column:
    return F.greatest(F.col("source_count").cast("double"), F.lit(0.0))
