"""Regional sales: a base table with one row per order, and the report view on top of it."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.frames import union_all
from feedhouse.functions.amounts import exact_sum
from feedhouse.operators.joins import BatchKeys, skew_aware_join
from feedhouse.operators.tracking import LoadPeriod
from feedhouse.storage.catalog import publish_view
from feedhouse.storage.table import Table
from feedhouse.storage.updates import rewrite_matching_rows
from feedhouse.storage.warehouse import BASE, REPORTING, STAGING, Warehouse

GEOGRAPHY_COLUMNS = ("region_name", "nation_name")
LINE_TOTAL_COLUMNS = ("total_quantity", "total_extendedprice")

# Customers are counted by name, so branches of one company count once. Revenue is summed per order.
_REPORT_SQL = """
    SELECT region_name, nation_name,
           count(DISTINCT customer_name) AS total_customers,
           count(DISTINCT o_orderkey) AS total_orders,
           sum(CAST(o_totalprice AS decimal(38,2))) AS total_revenue,
           sum(total_quantity) AS total_quantity,
           sum(total_extendedprice) AS total_extendedprice
    FROM {base}
    GROUP BY ALL
"""


class SalesTables(NamedTuple):
    """The five raw tables that link a line item to a region."""

    region: DataFrame
    nation: DataFrame
    customer: DataFrame
    orders: DataFrame
    lineitem: DataFrame

    @classmethod
    def of(cls, warehouse: Warehouse) -> "SalesTables":
        return cls(*map(warehouse.raw, cls._fields))


def aggregate_line_totals(lineitem_df: DataFrame) -> DataFrame:
    """Sum quantity and extended price per order. The result can be used in place of the line items."""
    sum_exprs = [
        exact_sum(name).alias(name) for name in ("l_quantity", "l_extendedprice")
    ]
    return lineitem_df.groupBy("l_orderkey").agg(*sum_exprs)


def join_line_totals(orders_df: DataFrame, lineitem_df: DataFrame) -> DataFrame:
    """Return each distinct order row that has line items, with line totals multiplied by its row count."""
    order_counts_df = _count_by(
        orders_df, "copies", "o_orderkey", "o_custkey", "o_orderdate", "o_totalprice"
    )
    return skew_aware_join(
        order_counts_df,
        aggregate_line_totals(lineitem_df),
        {"o_orderkey": "l_orderkey"},
    ).selectExpr(
        "o_custkey AS c_custkey",
        "o_orderkey",
        "o_orderdate",
        "o_totalprice",
        "l_quantity * copies AS total_quantity",
        "l_extendedprice * copies AS total_extendedprice",
    )


def located_customers(
    customer_df: DataFrame, nation_df: DataFrame, region_df: DataFrame
) -> DataFrame:
    """Return each customer's distinct name and geography combinations, with the row count in `copies`."""
    customer_counts_df = _count_by(
        customer_df, "customers", "c_custkey", "c_name", "c_nationkey"
    )
    nation_counts_df = _count_by(
        nation_df, "nations", "n_nationkey", "n_name", "n_regionkey"
    )
    region_counts_df = _count_by(
        region_df, "regions", "r_regionkey", "r_name", "r_comment"
    )
    customer_nation_df = skew_aware_join(
        customer_counts_df, nation_counts_df, {"c_nationkey": "n_nationkey"}
    )
    return skew_aware_join(
        customer_nation_df, region_counts_df, {"n_regionkey": "r_regionkey"}
    ).selectExpr(
        "r_regionkey",
        "r_name AS region_name",
        "r_comment AS region_comment",
        "n_nationkey",
        "n_name AS nation_name",
        "c_custkey",
        "c_name AS customer_name",
        "customers * nations * regions AS copies",
    )


def build_region_base(sales: SalesTables) -> DataFrame:
    """Return each order that has line items, with its customer, geography and line totals.

    All stored rows contribute, as in a plain five-way join: each customer or order version produces
    a row, and duplicates multiply the totals. Duplicates are counted and line items are aggregated
    before joining to avoid the join fan-out.
    """
    customers_df = located_customers(sales.customer, sales.nation, sales.region)
    joined_df = skew_aware_join(
        customers_df, join_line_totals(sales.orders, sales.lineitem), ["c_custkey"]
    )
    total_exprs = {
        name: F.expr(f"CAST({name} * copies AS decimal(38,2))")
        for name in LINE_TOTAL_COLUMNS
    }
    return joined_df.withColumns(total_exprs).drop("copies")


def build_region_report(base_df: DataFrame) -> DataFrame:
    """Aggregate base rows by region and nation."""
    return base_df.sparkSession.sql(_REPORT_SQL, base=base_df)


def refresh_region_base(
    warehouse: Warehouse, sales: SalesTables | None = None
) -> Table:
    """Rebuild `region_analytics_base` from `sales`, which defaults to the warehouse's raw tables."""
    return _get_base_table(warehouse).replace(
        build_region_base(sales or SalesTables.of(warehouse))
    )


def publish_region_report(warehouse: Warehouse) -> str:
    """Publish the `region_analytics_report` view over the base table and return its name."""
    view_name = warehouse.view_name(REPORTING, "region_analytics_report")
    publish_view(
        warehouse.spark,
        view_name,
        _REPORT_SQL.format(base=_get_base_table(warehouse).view),
    )
    return view_name


def update_region_base(warehouse: Warehouse, since: datetime) -> DataFrame:
    """Incrementally update the base table from raw rows added from `since` onward and return the changes.

    Only orders with a new order, line item or customer row are recomputed.
    Raw rows overwritten in place are not detected and require a full rebuild.
    The result contains the upserted rows, with `change` set to "inserted" or "updated".
    """
    sales = SalesTables.of(warehouse)
    base_table = _get_base_table(warehouse)
    order_keys_df = _get_affected_order_keys(sales, LoadPeriod(since))
    order_keys_df = (
        warehouse.table(STAGING, "region_base_orders").replace(order_keys_df).read()
    )
    key_count = order_keys_df.count()
    affected_keys = BatchKeys(order_keys_df, ["o_orderkey"], key_count)
    lineitem_df = BatchKeys(
        order_keys_df.toDF("l_orderkey"), ["l_orderkey"], key_count
    ).concerned(sales.lineitem)
    recomputed_df = build_region_base(
        sales._replace(
            orders=affected_keys.concerned(sales.orders), lineitem=lineitem_df
        )
    )

    join_keys = [
        name for name in recomputed_df.columns if name not in LINE_TOTAL_COLUMNS
    ]
    target_df = affected_keys.concerned(base_table.read()).select(
        *join_keys, F.struct(*LINE_TOTAL_COLUMNS).alias("old")
    )
    changes_df = (
        skew_aware_join(recomputed_df, target_df, join_keys, "left", nulls_match=True)
        .filter(~F.struct(*LINE_TOTAL_COLUMNS).eqNullSafe(F.col("old")))
        .selectExpr(
            *recomputed_df.columns, "if(old IS NULL, 'inserted', 'updated') AS change"
        )
    )
    changes_df = (
        warehouse.table(STAGING, "region_base_changes").replace(changes_df).read()
    )

    def apply_changes(df: DataFrame) -> DataFrame:
        unchanged_df = skew_aware_join(
            df, changes_df, join_keys, "left_anti", nulls_match=True
        )
        return unchanged_df.unionByName(changes_df.drop("change"))

    rewrite_matching_rows(base_table, affected_keys, apply_changes)
    return changes_df


def _count_by(df: DataFrame, count_column: str, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias(count_column))


def _get_affected_order_keys(sales: SalesTables, period: LoadPeriod) -> DataFrame:
    changed_customers_df = period.rows_of(sales.customer).select("c_custkey").distinct()
    customer_orders_df = skew_aware_join(
        sales.orders, changed_customers_df, {"o_custkey": "c_custkey"}, "left_semi"
    )
    key_dfs = [
        customer_orders_df.select("o_orderkey"),
        period.rows_of(sales.orders).select("o_orderkey"),
        period.rows_of(sales.lineitem).select("l_orderkey"),
    ]
    return union_all(df.toDF("o_orderkey") for df in key_dfs).distinct()


def _get_base_table(warehouse: Warehouse) -> Table:
    return warehouse.table(BASE, "region_analytics_base")
