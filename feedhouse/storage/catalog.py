"""Publish tables and reports as views in the session catalog."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from feedhouse.functions.sqltext import quote, quote_all, text_literal
from feedhouse.storage.filesystem import escape_glob


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a catalog database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote(name)} LOCATION {text_literal(location)}"
    )


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace the view `name`. Its query is re-evaluated on every read."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def publish_folders(
    spark: SparkSession, name: str, folders: Iterable[str], schema: StructType
) -> None:
    """Create or replace the view `name` over the Parquet files in `folders`."""
    children_by_parent = defaultdict(list)
    for folder in folders:
        parent, _, child = escape_glob(folder).rpartition("/")
        children_by_parent[parent].append(child)

    scans = []
    columns = ", ".join(quote_all(schema.names))
    for parent, children in children_by_parent.items():
        pattern = (
            f"{parent}/{children[0]}"
            if len(children) == 1
            else f"{parent}/{{{','.join(children)}}}"
        )
        scans.append(f"SELECT {columns} FROM parquet.{quote(pattern)}")
    publish_view(spark, name, " UNION ALL ".join(scans) or _build_empty_query(schema))


def _build_empty_query(schema: StructType) -> str:
    null_columns = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {quote(f.name)}" for f in schema
    ]
    return f"SELECT {', '.join(null_columns)} WHERE false"
