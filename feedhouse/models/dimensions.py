"""The customer, location, supplier and product dimensions, maintained by upserts.

A refresh reads only the raw rows loaded in its `period`. Rows are never deleted from a dimension.
Regions, nations and products are deduplicated to the latest row per key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.models.raw_tables import (
    CUSTOMER,
    NATION,
    PART,
    PARTSUPP,
    REGION,
    SUPPLIER,
)
from feedhouse.operators.dedup import prepare_merge_source
from feedhouse.operators.joins import skew_aware_join
from feedhouse.operators.tracking import ALL_TIME, LoadPeriod
from feedhouse.storage.table import Table
from feedhouse.storage.updates import upsert
from feedhouse.storage.warehouse import BASE, Warehouse

SUPPLIER_NATION_KEY = 5
STOCK_THRESHOLD = 100

PART_SUPPLIER_KEYS = ("p_partkey", "ps_suppkey")


def build_customer_dimension(customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Filter to rows with a matching nation, keep the latest per customer and add the nation columns."""
    join_keys = {"c_nationkey": "n_nationkey"}
    latest_customers = prepare_merge_source(
        skew_aware_join(customer, nation, join_keys, "left_semi"), CUSTOMER.keys
    )
    nations = prepare_merge_source(nation, NATION.keys).select(*NATION.schema.names)
    return skew_aware_join(latest_customers, nations, join_keys).drop("n_nationkey")


def build_location_dimension(nation: DataFrame, region: DataFrame) -> DataFrame:
    """Join each nation to its region, dropping nations with no match."""
    nations = prepare_merge_source(nation, NATION.keys)
    regions = prepare_merge_source(region, REGION.keys)
    joined_df = nations.join(regions, F.col("n_regionkey") == F.col("r_regionkey"))
    return joined_df.select(*NATION.schema.names, "r_name", "r_comment")


def build_supplier_dimension(
    supplier: DataFrame, nation_key: int = SUPPLIER_NATION_KEY
) -> DataFrame:
    """Filter to `nation_key`, then return the latest row per supplier."""
    return prepare_merge_source(
        supplier.filter(F.col("s_nationkey") == nation_key), SUPPLIER.keys
    )


def build_part_dimension(
    part: DataFrame, partsupp: DataFrame, stock_threshold: int = STOCK_THRESHOLD
) -> DataFrame:
    """Join each product to each supplier's latest offer among those with stock above `stock_threshold`."""
    offers = prepare_merge_source(
        partsupp.filter(F.col("ps_availqty") > stock_threshold), PARTSUPP.keys
    )
    products = prepare_merge_source(part, PART.keys).select(*PART.schema.names)
    return skew_aware_join(products, offers, {"p_partkey": "ps_partkey"}).drop(
        "ps_partkey"
    )


def refresh_dim_customer(warehouse: Warehouse, period: LoadPeriod = ALL_TIME) -> Table:
    """Upsert `dim_customer` by customer key."""
    df = build_customer_dimension(
        period.rows_of(warehouse.raw("customer")), warehouse.raw("nation")
    )
    return upsert(warehouse.table(BASE, "dim_customer"), df, CUSTOMER.keys)


def refresh_dim_location(warehouse: Warehouse) -> Table:
    """Upsert `dim_location` by nation key."""
    df = build_location_dimension(warehouse.raw("nation"), warehouse.raw("region"))
    return upsert(warehouse.table(BASE, "dim_location"), df, NATION.keys)


def refresh_dim_supplier(warehouse: Warehouse, period: LoadPeriod = ALL_TIME) -> Table:
    """Upsert `dim_supplier` by supplier key."""
    df = build_supplier_dimension(period.rows_of(warehouse.raw("supplier")))
    return upsert(warehouse.table(BASE, "dim_supplier"), df, SUPPLIER.keys)


def refresh_dim_part(warehouse: Warehouse, period: LoadPeriod = ALL_TIME) -> Table:
    """Upsert `dim_part` by product and supplier key."""
    df = build_part_dimension(
        warehouse.raw("part"), period.rows_of(warehouse.raw("partsupp"))
    )
    return upsert(warehouse.table(BASE, "dim_part"), df, PART_SUPPLIER_KEYS)
