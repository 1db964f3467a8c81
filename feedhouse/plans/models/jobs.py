"""Jobs that build and maintain the dimensions, facts and reports of the order warehouse."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedhouse.models import customer_totals, dimensions, facts, region, reports
from feedhouse.models.raw_tables import LINEITEM
from feedhouse.models.refresh import count_model_rows, refresh_models
from feedhouse.operators.sequence import skew_aware_sort
from feedhouse.operators.tracking import ALL_TIME, LoadPeriod
from feedhouse.plans.common import EARLIER, LATER, raw, read_sales_tables
from feedhouse.storage.table import Table
from feedhouse.storage.warehouse import BASE, Warehouse

# When the regional base table was last rebuilt.
BASE_BUILT_AT = datetime(1997, 1, 1)


def dim_customer(spark: SparkSession, snapshot: str) -> DataFrame:
    """Incrementally build the customer dimension, including each customer's nation."""
    return _build_incrementally(spark, snapshot, dimensions.refresh_dim_customer)


def dim_location(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build the location dimension from nations and their regions, then refresh it again."""
    warehouse = Warehouse.sandbox(spark, snapshot)
    dimensions.refresh_dim_location(warehouse)
    return dimensions.refresh_dim_location(warehouse).read()


def dim_supplier(spark: SparkSession, snapshot: str) -> DataFrame:
    """Incrementally build the supplier dimension for a single nation."""
    return _build_incrementally(spark, snapshot, dimensions.refresh_dim_supplier)


def dim_part(spark: SparkSession, snapshot: str) -> DataFrame:
    """Incrementally build the part dimension from part-supplier pairs above the stock threshold."""
    return _build_incrementally(spark, snapshot, dimensions.refresh_dim_part)


def fact_orders_enriched(spark: SparkSession, snapshot: str) -> DataFrame:
    """Incrementally build the order fact table, enriched with customer, nation and region."""
    return _build_incrementally(spark, snapshot, facts.refresh_fact_orders_enriched)


def fact_lineitem(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build the fact table of line items shipped in 1995 from earlier loads, then refresh from all loads."""
    warehouse = Warehouse.sandbox(spark, snapshot)
    facts.refresh_fact_lineitem(warehouse, EARLIER)
    return facts.refresh_fact_lineitem(warehouse, ALL_TIME).read()


def fact_lineitem_window_refresh(spark: SparkSession, snapshot: str) -> DataFrame:
    """Refresh the 1995 rows of a multi-year line item fact table from the later loads.

    The table is sorted by ship date, so files for other years do not need to be rewritten.
    """
    warehouse = Warehouse.sandbox(spark, snapshot)
    lineitem_df = EARLIER.rows_of(warehouse.raw("lineitem")).select(
        *LINEITEM.schema.names
    )
    warehouse.table(BASE, "fact_lineitem").replace(
        skew_aware_sort(lineitem_df, ["l_shipdate"])
    )
    return facts.refresh_fact_lineitem(warehouse, LATER).read()


def fact_customer_total_orders(spark: SparkSession, snapshot: str) -> DataFrame:
    """Reload the table of each customer's order count and order value for 1992."""
    warehouse = Warehouse.sandbox(spark, snapshot)
    return customer_totals.refresh_fact_customer_total_orders(warehouse).read()


def customer_totals_all_years(spark: SparkSession, snapshot: str) -> DataFrame:
    """Reload the customer totals for all order years at once."""
    return customer_totals.refresh_yearly_customer_totals(
        Warehouse.sandbox(spark, snapshot)
    ).read()


def customer_totals_left_join(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the 1992 totals for every customer, including those with no orders."""
    customer_df = raw(spark, snapshot, "customer")
    orders_df = raw(spark, snapshot, "orders")
    return customer_totals.compute_all_customer_totals(customer_df, orders_df)


def region_analytics_base(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rebuild the order-level base table of the regional report."""
    return region.refresh_region_base(Warehouse.sandbox(spark, snapshot)).read()


def region_analytics_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rebuild the regional base table, then publish and read the report view."""
    warehouse = Warehouse.sandbox(spark, snapshot, views=True)
    region.refresh_region_base(warehouse)
    return spark.table(region.publish_region_report(warehouse))


def region_base_incremental(spark: SparkSession, snapshot: str) -> DataFrame:
    """Incrementally update a stale regional base table and return the changed rows."""
    warehouse = Warehouse.sandbox(spark, snapshot)
    _build_initial_region_base(warehouse)
    return region.update_region_base(warehouse, BASE_BUILT_AT)


def reporting_view(spark: SparkSession, snapshot: str) -> DataFrame:
    """Publish the report view on a stale regional base table, rebuild the table and read the same view."""
    warehouse = Warehouse.sandbox(spark, snapshot, views=True)
    _build_initial_region_base(warehouse)
    view_name = region.publish_region_report(warehouse)
    region.refresh_region_base(warehouse)
    return spark.table(view_name)


def region_report_latest_rows(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the regional report using only the latest row per key."""
    return reports.build_latest_region_report(read_sales_tables(spark, snapshot))


def region_report_approx(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate distinct customers and orders per nation, per region and overall."""
    return reports.build_region_overview(read_sales_tables(spark, snapshot))


def supplier_brand_margin(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build `fact_lineitem`, `dim_part` and `dim_supplier`, then compute the margin per supplier and brand."""
    warehouse = Warehouse.sandbox(spark, snapshot)
    models = ["fact_lineitem", "dim_part", "dim_supplier"]
    refresh_models(warehouse, models=models)
    return reports.compute_brand_margins(
        *[warehouse.table(BASE, name).read() for name in models]
    )


def refresh_all_models(
    spark: SparkSession, snapshot: str, environment: str = "dev"
) -> DataFrame:
    """Refresh every model in an environment and return the row count of each."""
    warehouse = Warehouse.sandbox(spark, snapshot, environment, views=True)
    refresh_models(warehouse, [EARLIER, LATER])
    return count_model_rows(warehouse)


def _build_incrementally(
    spark: SparkSession,
    snapshot: str,
    refresh_model: Callable[[Warehouse, LoadPeriod], Table],
) -> DataFrame:
    """Build a model from the earlier raw rows, then merge the later ones into it."""
    warehouse = Warehouse.sandbox(spark, snapshot)
    refresh_model(warehouse, EARLIER)
    return refresh_model(warehouse, LATER).read()


def _build_initial_region_base(warehouse: Warehouse) -> None:
    sales = region.SalesTables.of(warehouse)
    filter_to_cutoff = LoadPeriod(until=BASE_BUILT_AT).rows_of
    initial_sales = sales._replace(
        customer=filter_to_cutoff(sales.customer),
        orders=filter_to_cutoff(sales.orders),
        lineitem=filter_to_cutoff(sales.lineitem),
    )
    region.refresh_region_base(warehouse, initial_sales)
