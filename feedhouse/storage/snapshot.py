"""Read snapshots. A snapshot is a folder that stores a warehouse's tables as `<name>.parquet`.

It contains the control tables `feed_header`, `feed_mapping` and `load_log`, a `raw_<name>` table
for each table in the raw layer, and the stage archive `stage_records`.
"""

from pyspark.sql import DataFrame, SparkSession

CONTROL_TABLES = ("feed_header", "feed_mapping", "load_log")


def table_path(snapshot: str, name: str) -> str:
    """Return the path of the table `name` in a snapshot."""
    return f"{snapshot.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, snapshot: str, name: str) -> DataFrame:
    """Read a table from a snapshot."""
    return spark.read.parquet(table_path(snapshot, name))
