"""Recommended Spark session settings. They affect performance only, not results."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Casting a wide feed generates methods too large for the JVM to compile; this limit makes Spark split them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A run has far more distinct plans than the default 100 cache entries, and streams can reuse them across runs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # These two settings avoid overhead on every column expression and every re-planned stage.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def session_builder() -> SparkSession.Builder:
    """Return a session builder configured with `RECOMMENDED_SETTINGS`."""
    return SparkSession.builder.appName("feedhouse").config(map=RECOMMENDED_SETTINGS)
