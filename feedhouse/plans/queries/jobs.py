"""Common queries against the raw layer, built from the same components as the models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.functions.amounts import exact_sum
from feedhouse.models.customer_totals import ORDER_DATE_RANGE
from feedhouse.models.dimensions import STOCK_THRESHOLD
from feedhouse.models.facts import with_geography
from feedhouse.models.raw_tables import CUSTOMER, ORDERS, PARTSUPP
from feedhouse.operators.dedup import get_latest_keyed_rows
from feedhouse.operators.joins import skew_aware_join
from feedhouse.plans.common import raw
from feedhouse.storage.warehouse import Warehouse


def stored_orders(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the orders table by its feed destination path."""
    return Warehouse.sandbox(spark, snapshot).destination("RAW.ORDERS").read()


def customer_directory(spark: SparkSession, snapshot: str) -> DataFrame:
    """Select the contact details from every customer row, with readable column aliases."""
    return raw(spark, snapshot, "customer").selectExpr(
        "c_custkey AS customer_key",
        "c_name AS customer_name",
        "c_address AS address",
        "c_phone AS phone",
        "current_flag AS is_current",
    )


def well_stocked_offers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the current partsupp rows above the part dimension's stock threshold."""
    partsupp_df = raw(spark, snapshot, "partsupp")
    well_stocked_df = partsupp_df.filter(
        F.col("current_flag") & (F.col("ps_availqty") > STOCK_THRESHOLD)
    )
    return well_stocked_df.select(*PARTSUPP.schema.names)


def orders_of_the_year(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the order rows dated from 1992-01-01 to 1992-12-31, inclusive."""
    orders_df = raw(spark, snapshot, "orders")
    return orders_df.filter(ORDER_DATE_RANGE.holds("o_orderdate")).select(
        *ORDERS.schema.names
    )


def offers_with_product(spark: SparkSession, snapshot: str) -> DataFrame:
    """Join partsupp to part, returning each supply cost with the part name and retail price."""
    partsupp_df = raw(spark, snapshot, "partsupp")
    part_df = raw(spark, snapshot, "part")
    return skew_aware_join(partsupp_df, part_df, {"ps_partkey": "p_partkey"}).select(
        "ps_partkey", "ps_suppkey", "ps_supplycost", "p_name", "p_retailprice"
    )


def orders_with_region(spark: SparkSession, snapshot: str) -> DataFrame:
    """Join each order row to its customer's latest row, nation and region."""
    orders_df, customer_df, nation_df, region_df = (
        raw(spark, snapshot, name)
        for name in ("orders", "customer", "nation", "region")
    )
    latest_customer_df = get_latest_keyed_rows(
        customer_df, CUSTOMER.keys, ["c_name", "c_nationkey"]
    )
    customer_geography_df = with_geography(latest_customer_df, nation_df, region_df)
    return skew_aware_join(
        orders_df, customer_geography_df, {"o_custkey": "c_custkey"}
    ).selectExpr(
        "o_orderkey",
        "o_totalprice",
        "c_custkey",
        "c_name",
        "n_name AS nation_name",
        "region_name",
    )


def customers_with_orders(spark: SparkSession, snapshot: str) -> DataFrame:
    """Left join customers to their 1992 order rows; customers with no orders appear once."""
    customer_df = get_latest_keyed_rows(
        raw(spark, snapshot, "customer"), CUSTOMER.keys, ["c_name"]
    )
    orders_df = orders_of_the_year(spark, snapshot).selectExpr(
        "o_custkey AS c_custkey", "o_orderkey", "o_orderdate", "o_totalprice"
    )
    # Orders may be skewed by customer, and an outer join cannot split partitions on its nullable side.
    unmatched_df = customer_df.join(
        orders_df.select("c_custkey").distinct(), "c_custkey", "left_anti"
    )
    matched_df = skew_aware_join(customer_df, orders_df, ["c_custkey"])
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def line_totals_by_status(spark: SparkSession, snapshot: str) -> DataFrame:
    """Aggregate line item count, quantity and extended price by return flag, status and ship mode."""
    return (
        raw(spark, snapshot, "lineitem")
        .groupBy("l_returnflag", "l_linestatus", "l_shipmode")
        .agg(
            F.count("l_orderkey").alias("line_count"),
            exact_sum("l_quantity").alias("total_quantity"),
            exact_sum("l_extendedprice").alias("total_extendedprice"),
        )
    )


def buyers_by_priority(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count distinct customers and orders, and sum order value, by order status and priority."""
    return (
        raw(spark, snapshot, "orders")
        .groupBy("o_orderstatus", "o_orderpriority")
        .agg(
            F.count_distinct("o_custkey").alias("total_customers"),
            F.count_distinct("o_orderkey").alias("total_orders"),
            exact_sum("o_totalprice").alias("total_price"),
        )
    )
