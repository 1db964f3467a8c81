"""Fact tables for line items and for orders enriched with customer and geography columns."""

from pyspark.sql import DataFrame

from feedhouse.functions.clock import DateRange
from feedhouse.functions.declared_types import declare_columns
from feedhouse.models.raw_tables import CUSTOMER, LINEITEM, NATION, ORDERS, REGION
from feedhouse.operators.dedup import get_latest_keyed_rows, prepare_merge_source
from feedhouse.operators.joins import skew_aware_join
from feedhouse.operators.tracking import ALL_TIME, LoadPeriod
from feedhouse.storage.table import Table
from feedhouse.storage.updates import (
    WriteResult,
    replace_groups,
    upsert,
    write_with_quarantine,
)
from feedhouse.storage.warehouse import BASE, STAGING, Warehouse

SHIP_DATE_RANGE = DateRange.year(1995)

ENRICHED_ORDER_COLUMNS = declare_columns(
    c_custkey="BIGINT",
    c_name="VARCHAR(100)",
    c_address="VARCHAR(200)",
    c_nationkey="BIGINT",
    c_phone="VARCHAR(50)",
    c_acctbal="NUMBER(12,2)",
    c_mktsegment="VARCHAR(50)",
    c_comment="VARCHAR(500)",
    o_orderkey="BIGINT",
    o_orderstatus="CHAR(1)",
    o_totalprice="NUMBER(12,2)",
    o_orderdate="DATE",
    o_orderpriority="VARCHAR(50)",
    o_clerk="VARCHAR(50)",
    o_shippriority="BIGINT",
    o_comment="VARCHAR(500)",
    n_name="VARCHAR(50)",
    n_regionkey="BIGINT",
    n_comment="VARCHAR(255)",
    region_name="VARCHAR(50)",
    region_comment="VARCHAR(255)",
)


def with_geography(
    customers: DataFrame, nation: DataFrame, region: DataFrame
) -> DataFrame:
    """Add nation and region columns via `c_nationkey`, dropping rows with no matching nation or region."""
    # Join the lookup tables separately: Spark knows each one's size from its files, but not the size of their join.
    nations = prepare_merge_source(nation, NATION.keys).select(*NATION.schema.names)
    regions = prepare_merge_source(region, REGION.keys).selectExpr(
        "r_regionkey", "r_name AS region_name", "r_comment AS region_comment"
    )
    customers_with_nation = skew_aware_join(
        customers, nations, {"c_nationkey": "n_nationkey"}
    )
    return skew_aware_join(
        customers_with_nation, regions, {"n_regionkey": "r_regionkey"}
    )


def enrich_orders(
    orders: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame
) -> DataFrame:
    """Join each order's latest row to its customer's latest row, nation and region."""
    latest_customers = get_latest_keyed_rows(customer, CUSTOMER.keys)
    joined_df = skew_aware_join(
        prepare_merge_source(orders, ORDERS.keys),
        latest_customers,
        {"o_custkey": "c_custkey"},
    )
    columns = [column.name for column in ENRICHED_ORDER_COLUMNS]
    return with_geography(joined_df, nation, region).select(*columns)


def write_valid_orders(warehouse: Warehouse, enriched_df: DataFrame) -> WriteResult:
    """Write enriched orders as a pending batch for `fact_orders_enriched`.

    Rows that exceed the declared column sizes are quarantined in the staging table `fact_orders_set_aside`.
    """
    fact_table = warehouse.table(BASE, "fact_orders_enriched")
    quarantine_table = warehouse.table(STAGING, "fact_orders_set_aside")
    return write_with_quarantine(
        fact_table, enriched_df, ENRICHED_ORDER_COLUMNS, quarantine_table
    )


def refresh_fact_orders_enriched(
    warehouse: Warehouse, period: LoadPeriod = ALL_TIME
) -> Table:
    """Upsert valid orders loaded in `period` into `fact_orders_enriched` by order key. See `write_valid_orders`."""
    raw = warehouse.raw
    df = enrich_orders(
        period.rows_of(raw("orders")), *map(raw, ["customer", "nation", "region"])
    )
    return upsert(
        warehouse.table(BASE, "fact_orders_enriched"),
        write_valid_orders(warehouse, df),
        ORDERS.keys,
    )


def refresh_fact_lineitem(
    warehouse: Warehouse,
    period: LoadPeriod = ALL_TIME,
    days: DateRange = SHIP_DATE_RANGE,
) -> Table:
    """Merge the line items loaded in `period` and shipped in `days` into `fact_lineitem` by order key.

    Line numbers are not unique and cannot be used as a merge key, so an order's line items are replaced together.
    """
    lines = period.rows_of(warehouse.raw("lineitem")).select(*LINEITEM.schema.names)
    fact_table = warehouse.table(BASE, "fact_lineitem")
    return replace_groups(
        fact_table, lines, ["l_orderkey"], within=days.holds("l_shipdate")
    )
