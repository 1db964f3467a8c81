"""Reports that are computed on demand rather than materialized."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.amounts import exact_sum
from feedhouse.models.facts import with_geography
from feedhouse.models.raw_tables import CUSTOMER, LINEITEM, ORDERS
from feedhouse.models.region import (
    GEOGRAPHY_COLUMNS,
    SalesTables,
    aggregate_line_totals,
)
from feedhouse.operators.dedup import get_latest_keyed_rows, get_latest_rows
from feedhouse.operators.joins import skew_aware_join
from feedhouse.operators.sketches import build_hll_sketch


def build_latest_region_report(sales: SalesTables) -> DataFrame:
    """Build the regional report from the latest row per key, so duplicates do not inflate the totals."""
    customers_df = get_latest_keyed_rows(
        sales.customer, CUSTOMER.keys, ["c_name", "c_nationkey"]
    )
    orders_df = get_latest_keyed_rows(
        sales.orders, ORDERS.keys, ["o_custkey", "o_totalprice"]
    )
    lineitem_df = get_latest_rows(
        sales.lineitem, LINEITEM.keys, ["l_quantity", "l_extendedprice"]
    )

    # Keys are unique after deduplication, so joins cannot be skewed and orders need no distinct count.
    order_totals_df = orders_df.join(
        aggregate_line_totals(lineitem_df), F.col("o_orderkey") == F.col("l_orderkey")
    )
    customer_totals_df = order_totals_df.groupBy(
        F.col("o_custkey").alias("c_custkey")
    ).agg(
        F.count("*").alias("total_orders"),
        exact_sum("o_totalprice").alias("total_revenue"),
        exact_sum("l_quantity").alias("total_quantity"),
        exact_sum("l_extendedprice").alias("total_extendedprice"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in customer_totals_df.columns[1:]]
    return (
        _with_geography_names(customer_totals_df.join(customers_df, "c_custkey"), sales)
        .groupBy(*GEOGRAPHY_COLUMNS)
        .agg(F.count_distinct("c_name").alias("total_customers"), *sum_exprs)
    )


def build_region_overview(sales: SalesTables) -> DataFrame:
    """Estimate distinct customer name and order counts per nation, per region and overall.

    HLL sketches are built once per nation and merged for the higher rollup levels. Names and orders
    are mapped to nations separately, so a customer with several names does not fan out its orders.
    """
    line_order_keys_df = sales.lineitem.select("l_orderkey").distinct()
    orders_df = skew_aware_join(
        sales.orders, line_order_keys_df, {"o_orderkey": "l_orderkey"}, "left_semi"
    )
    customer_keys_df = orders_df.select("o_custkey").distinct()
    customer_nations_df = sales.customer.select("c_custkey", "c_nationkey").distinct()

    customers_df = skew_aware_join(
        sales.customer, customer_keys_df, {"c_custkey": "o_custkey"}, "left_semi"
    )
    order_nations_df = skew_aware_join(
        orders_df,
        _with_geography_names(customer_nations_df, sales),
        {"o_custkey": "c_custkey"},
    )
    sketch_input_df = customers_df.select("c_nationkey", "c_name").unionByName(
        order_nations_df.select("c_nationkey", "o_orderkey"), allowMissingColumns=True
    )
    sketches_df = sketch_input_df.groupBy("c_nationkey").agg(
        build_hll_sketch("c_name").alias("names"),
        build_hll_sketch("o_orderkey").alias("orders"),
    )
    level_sql = (
        "CASE grouping_id() WHEN 0 THEN 'nation' WHEN 1 THEN 'region' ELSE 'all' END"
    )
    return (
        _with_geography_names(sketches_df, sales)
        .rollup(*GEOGRAPHY_COLUMNS)
        .agg(
            F.expr(level_sql).alias("level"),
            F.hll_sketch_estimate(F.hll_union_agg("names")).alias("approx_customers"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
        )
        .select("level", *GEOGRAPHY_COLUMNS, "approx_customers", "approx_orders")
    )


def compute_brand_margins(
    fact_lineitem: DataFrame, dim_part: DataFrame, dim_supplier: DataFrame
) -> DataFrame:
    """Return sales, supply cost and margin per supplier and brand from the fact and dimension tables.

    Line items with null amounts, or with no matching part-supplier pair or supplier, are excluded.
    """
    suppliers_df = dim_supplier.select("s_suppkey", "s_name")
    parts_with_cost_df = dim_part.filter("ps_supplycost IS NOT NULL")
    part_suppliers_df = skew_aware_join(
        parts_with_cost_df, suppliers_df, {"ps_suppkey": "s_suppkey"}
    )
    lineitem_df = fact_lineitem.filter(
        "l_quantity IS NOT NULL AND l_extendedprice IS NOT NULL"
    )
    return (
        skew_aware_join(
            lineitem_df,
            part_suppliers_df,
            {"l_partkey": "p_partkey", "l_suppkey": "ps_suppkey"},
        )
        .groupBy("s_suppkey", "s_name", "p_brand")
        .agg(
            F.count("*").alias("line_count"),
            exact_sum("l_extendedprice").alias("total_extendedprice"),
            exact_sum(F.expr("l_quantity * ps_supplycost"), scale=4).alias(
                "total_cost"
            ),
        )
        .selectExpr(
            "*", "CAST(total_extendedprice - total_cost AS decimal(38,4)) AS margin"
        )
    )


def _with_geography_names(df: DataFrame, sales: SalesTables) -> DataFrame:
    enriched_df = with_geography(df, sales.nation, sales.region)
    return enriched_df.withColumnRenamed("n_name", "nation_name")
