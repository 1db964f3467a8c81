"""Point-in-time queries on tracked tables, and repairs for inconsistencies from mixed loads."""

from pyspark.sql import DataFrame, SparkSession

from feedhouse.models.raw_tables import CUSTOMER, ORDERS, PARTSUPP
from feedhouse.operators.dedup import collapse_duplicates
from feedhouse.operators.history import (
    as_of,
    build_scd2_history,
    build_missing_current_rows,
)
from feedhouse.operators.version_join import join_version_as_of
from feedhouse.plans.common import MIDPOINT_CUTOFF, RUN_AT, raw
from feedhouse.storage.warehouse import BASE, RAW, Warehouse


def history_snapshot(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the `partsupp` rows as of 1 July 1995."""
    return as_of(raw(spark, snapshot, "partsupp"), PARTSUPP.keys, MIDPOINT_CUTOFF)


def orders_with_customer_version(spark: SparkSession, snapshot: str) -> DataFrame:
    """Join each order row to the customer version that was valid on the order date."""
    order_columns = ["o_orderkey", "o_custkey", "o_orderdate", "o_totalprice"]
    customer_columns = ["c_name", "c_nationkey", "c_mktsegment", "c_acctbal"]
    orders_df = raw(spark, snapshot, "orders").select(*order_columns)
    customer_df = raw(spark, snapshot, "customer")
    join_keys = ("o_custkey", "c_custkey")
    return join_version_as_of(
        orders_df, customer_df, join_keys, "o_orderdate", customer_columns
    ).selectExpr(
        *order_columns,
        *[f"version.{name}" for name in customer_columns],
        "version.start_date AS customer_since",
        "version IS NOT NULL AS version_found",
    )


def history_from_appends(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rebuild the orders as clean SCD Type 2 history, with one current row per key."""
    warehouse = Warehouse.sandbox(spark, snapshot)
    history_df = build_scd2_history(warehouse.raw("orders"), ORDERS.keys)
    return warehouse.table(BASE, "order_history").replace(history_df).read()


def reopen_closed_keys(spark: SparkSession, snapshot: str) -> DataFrame:
    """Append a current row for every customer that has only closed rows."""
    customer_table = Warehouse.sandbox(spark, snapshot).table(RAW, "customer")
    return customer_table.append(
        build_missing_current_rows(customer_table.read(), CUSTOMER.keys, RUN_AT)
    ).read()


def remove_reread_lines(spark: SparkSession, snapshot: str) -> DataFrame:
    """Remove duplicate line items caused by reprocessing the same files, and write the result."""
    warehouse = Warehouse.sandbox(spark, snapshot)
    deduplicated_df = collapse_duplicates(warehouse.raw("lineitem"))
    return warehouse.table(BASE, "distinct_lines").replace(deduplicated_df).read()
