"""Order fact tables maintained incrementally from a stream of raw orders."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedhouse.frames import cached
from feedhouse.functions.amounts import exact_sum
from feedhouse.functions.clock import LOAD_INTERVAL, DateRange
from feedhouse.models.customer_totals import ORDER_COLUMNS, ORDER_DATE_RANGE
from feedhouse.models.facts import with_geography
from feedhouse.models.raw_tables import CUSTOMER, ORDERS
from feedhouse.operators.dedup import (
    deduplicate_by_key,
    get_latest_keyed_rows,
    get_latest_rows,
    get_ranking_columns,
)
from feedhouse.operators.joins import BatchKeys, skew_aware_join
from feedhouse.storage.table import CommitMetadata
from feedhouse.storage.updates import (
    WriteResult,
    append_and_compact,
    rewrite_matching_rows,
    read_matching_rows,
    write_pending,
)
from feedhouse.storage.warehouse import BASE, STAGING, Warehouse
from feedhouse.streaming.runner import MicroBatch, start

ENRICHED_ORDERS = "live_orders_enriched"
CUSTOMER_TOTALS = "live_customer_totals"

_TOTALS_SCHEMA = (
    "c_custkey bigint, orders bigint, priced_orders bigint, price decimal(38,2)"
)


def enrich_orders(
    warehouse: Warehouse, orders: DataFrame, every: timedelta | None = LOAD_INTERVAL
) -> StreamingQuery:
    """Enrich incoming orders with customer, nation and region, and append them to `ENRICHED_ORDERS`.

    The customer lookup is materialized once, from each customer's latest row at query start.
    """
    latest_customers = get_latest_keyed_rows(
        warehouse.raw("customer"),
        CUSTOMER.keys,
        ["c_name", "c_nationkey", "c_mktsegment"],
    )
    enriched_customers = with_geography(
        latest_customers, warehouse.raw("nation"), warehouse.raw("region")
    ).selectExpr(
        "c_custkey", "c_name", "c_mktsegment", "n_name AS nation_name", "region_name"
    )
    customer_lookup = (
        warehouse.table(STAGING, "located_customers").replace(enriched_customers).read()
    )

    def join_customers(df: DataFrame, row_count: int) -> DataFrame:
        batch_customers = BatchKeys(df, CUSTOMER.keys, row_count).concerned(
            customer_lookup
        )
        return skew_aware_join(df, batch_customers, CUSTOMER.keys)

    order_stream = orders.selectExpr(
        "o_orderkey",
        "o_orderstatus",
        "o_totalprice",
        "o_orderdate",
        "o_custkey AS c_custkey",
    )
    fact_table = warehouse.table(BASE, ENRICHED_ORDERS).create(
        join_customers(order_stream, 0).schema
    )

    def append_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            batch.append_once(
                fact_table, fact_table.draft(join_customers(batch_df, batch_df.count()))
            )

    return start(
        order_stream, append_batch, warehouse.checkpoint(ENRICHED_ORDERS), every
    )


def keep_customer_totals(
    warehouse: Warehouse,
    orders: DataFrame,
    days: DateRange = ORDER_DATE_RANGE,
    every: timedelta | None = LOAD_INTERVAL,
) -> StreamingQuery:
    """Maintain per-customer totals for orders dated within `days`, using each order's latest row.

    For each order in a batch, the previous version's contribution is retracted from the totals
    and the latest version's is added. Read the result with `read_customer_totals`.
    """
    order_stream = orders.filter("o_orderkey IS NOT NULL").select(
        *get_ranking_columns(orders, ORDER_COLUMNS)
    )
    state_table = warehouse.table(STAGING, "counted_orders").create(order_stream.schema)
    totals_table = warehouse.table(BASE, CUSTOMER_TOTALS).create(
        StructType.fromDDL(_TOTALS_SCHEMA)
    )

    def update_totals(incoming: WriteResult, commit_metadata: CommitMetadata) -> None:
        previous_df = read_matching_rows(state_table, incoming.batch_keys(ORDERS.keys))
        order_deltas = _compute_order_deltas(
            previous_df.unionByName(incoming.rows), days, 1
        ).unionByName(_compute_order_deltas(previous_df, days, -1))
        customer_deltas = write_pending(totals_table, _sum_by_customer(order_deltas))

        def apply_deltas(existing_df: DataFrame) -> DataFrame:
            return _sum_by_customer(
                existing_df.unionByName(customer_deltas.rows)
            ).filter("orders > 0")

        rewrite_matching_rows(
            totals_table,
            customer_deltas.batch_keys(CUSTOMER.keys),
            apply_deltas,
            commit_metadata,
        )

    def process_batch(batch: MicroBatch) -> None:
        if batch.applied_to(state_table):
            return
        incoming = write_pending(state_table, _get_latest_orders(batch.rows))
        # Update the totals first, because they depend on the order state from before this batch.
        if not batch.applied_to(totals_table):
            update_totals(incoming, batch.marks)
        append_and_compact(
            state_table, incoming, "o_orderkey", _get_latest_orders, batch.marks
        )

    return start(
        order_stream, process_batch, warehouse.checkpoint(CUSTOMER_TOTALS), every
    )


def read_customer_totals(warehouse: Warehouse) -> DataFrame:
    """Read the totals maintained by `keep_customer_totals` for customers in the raw customer table."""
    totals = warehouse.table(BASE, CUSTOMER_TOTALS).read()
    customers = warehouse.raw("customer")
    return totals.join(
        customers.select("c_custkey").distinct(), "c_custkey", "left_semi"
    ).selectExpr(
        "c_custkey",
        "orders AS customer_total_orders",
        "if(priced_orders > 0, price, NULL) AS customer_total_price",
    )


def _get_latest_orders(order_rows: DataFrame) -> DataFrame:
    return deduplicate_by_key(order_rows, ORDERS.keys, ["start_date"])


def _compute_order_deltas(
    order_rows: DataFrame, days: DateRange, sign: int
) -> DataFrame:
    orders_in_range = get_latest_rows(order_rows, ORDERS.keys).filter(
        days.holds("o_orderdate")
    )
    return orders_in_range.filter("o_custkey IS NOT NULL").selectExpr(
        "o_custkey AS c_custkey",
        f"{sign}L AS orders",
        f"if(o_totalprice IS NULL, 0L, {sign}L) AS priced_orders",
        f"{sign} * o_totalprice AS price",
    )


def _sum_by_customer(df: DataFrame) -> DataFrame:
    count_exprs = [F.sum(name).alias(name) for name in ("orders", "priced_orders")]
    return df.groupBy("c_custkey").agg(*count_exprs, exact_sum("price").alias("price"))
