"""Order counts and order value per customer.

Orders are aggregated by customer before the join to avoid skew: a customer with a large share of
the orders contributes only one row to the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.amounts import exact_sum
from feedhouse.functions.clock import DateRange
from feedhouse.models.raw_tables import CUSTOMER, ORDERS
from feedhouse.operators.dedup import get_latest_keyed_rows
from feedhouse.operators.joins import skew_aware_join
from feedhouse.storage.table import Table
from feedhouse.storage.warehouse import BASE, Warehouse

ORDER_DATE_RANGE = DateRange.year(1992)

# Order columns required to compute the totals.
ORDER_COLUMNS = ("o_custkey", "o_totalprice", "o_orderdate")

_TOTAL_COLUMNS = ("customer_total_orders", "customer_total_price")


def customer_total_orders(
    customer: DataFrame, orders: DataFrame, days: DateRange = ORDER_DATE_RANGE
) -> DataFrame:
    """Aggregate the orders placed in `days` for each distinct customer row with matching orders.

    Inputs are not deduplicated: every version of a customer gets the totals, and a duplicate row
    on either side of the join is counted twice.
    """
    columns = CUSTOMER.schema.names
    totals = _aggregate_orders(orders.filter(days.holds("o_orderdate")))
    return (
        skew_aware_join(customer.select(*columns), totals, ["c_custkey"])
        .groupBy(*columns)
        .agg(*[F.sum(name).alias(name) for name in _TOTAL_COLUMNS])
    )


def compute_all_customer_totals(
    customer: DataFrame, orders: DataFrame, days: DateRange = ORDER_DATE_RANGE
) -> DataFrame:
    """Aggregate the orders placed in `days` for every customer, using the latest row per key."""
    latest_customers = get_latest_keyed_rows(
        customer, CUSTOMER.keys, ["c_name", "c_mktsegment"]
    )
    orders_in_range = get_latest_keyed_rows(orders, ORDERS.keys, ORDER_COLUMNS).filter(
        days.holds("o_orderdate")
    )
    return latest_customers.join(
        _aggregate_orders(orders_in_range), "c_custkey", "left"
    ).fillna(0, ["customer_total_orders"])


def yearly_customer_totals(customer: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate orders by customer and calendar year, using the latest row per key."""
    latest_customers = get_latest_keyed_rows(customer, CUSTOMER.keys, ["c_name"])
    dated_orders = get_latest_keyed_rows(orders, ORDERS.keys, ORDER_COLUMNS).filter(
        "o_orderdate IS NOT NULL"
    )
    totals = _aggregate_orders(
        dated_orders.withColumn("order_year", F.year("o_orderdate")), "order_year"
    )
    return totals.join(latest_customers, "c_custkey").select(
        "order_year", "c_custkey", "c_name", *_TOTAL_COLUMNS
    )


def refresh_fact_customer_total_orders(
    warehouse: Warehouse, days: DateRange = ORDER_DATE_RANGE
) -> Table:
    """Overwrite `fact_customer_total_orders`, preserving its schema."""
    df = customer_total_orders(warehouse.raw("customer"), warehouse.raw("orders"), days)
    return warehouse.table(BASE, "fact_customer_total_orders").reload(df)


def refresh_yearly_customer_totals(warehouse: Warehouse) -> Table:
    """Overwrite `yearly_customer_totals`, computing all years in one pass over the orders."""
    df = yearly_customer_totals(warehouse.raw("customer"), warehouse.raw("orders"))
    return warehouse.table(BASE, "yearly_customer_totals").reload(df)


def _aggregate_orders(orders: DataFrame, *extra_group_columns: str) -> DataFrame:
    return orders.groupBy(
        F.col("o_custkey").alias("c_custkey"), *extra_group_columns
    ).agg(
        F.count("o_orderkey").alias("customer_total_orders"),
        exact_sum("o_totalprice").alias("customer_total_price"),
    )
