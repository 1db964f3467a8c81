"""Reconciliation of orders against their line items, which are loaded by separate feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.amounts import exact_sum
from feedhouse.models.raw_tables import LINEITEM, ORDERS
from feedhouse.operators.dedup import get_latest_keyed_rows, get_latest_rows

_MISMATCH_REASON_SQL = """
    CASE WHEN line_count IS NULL THEN 'no_lines'
         WHEN o_totalprice IS NULL OR priced_lines < line_count THEN 'incomplete'
         WHEN line_total <> o_totalprice THEN 'mismatch' END
"""


def find_unreconciled_orders(orders_df: DataFrame, lineitem_df: DataFrame) -> DataFrame:
    """Find orders with no line items, a missing amount, or a total that differs from the line item sum.

    Only the latest row for each order and line item is used. Line amounts are summed exactly, after
    discount and tax, and only the final sum is rounded to cents.
    """
    latest_lines_df = get_latest_rows(
        lineitem_df, LINEITEM.keys, ["l_extendedprice", "l_discount", "l_tax"]
    )
    totals_df = (
        latest_lines_df.withColumn(
            "charge", F.expr("l_extendedprice * (1 - l_discount) * (1 + l_tax)")
        )
        .groupBy(F.col("l_orderkey").alias("o_orderkey"))
        .agg(
            F.count("*").alias("line_count"),
            F.count("charge").alias("priced_lines"),
            exact_sum("charge", scale=6).cast("decimal(38,2)").alias("line_total"),
        )
    )
    return (
        get_latest_keyed_rows(orders_df, ORDERS.keys, ["o_totalprice"])
        .join(totals_df, "o_orderkey", "left")
        .selectExpr(
            "o_orderkey",
            "o_totalprice",
            "coalesce(line_count, 0) AS line_count",
            "line_total",
            f"{_MISMATCH_REASON_SQL} AS problem",
        )
        .filter("problem IS NOT NULL")
    )
