"""The regional report, maintained incrementally from order and line item streams."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedhouse.functions.amounts import exact_sum
from feedhouse.functions.clock import LOAD_INTERVAL
from feedhouse.models.region import (
    LINE_TOTAL_COLUMNS,
    GEOGRAPHY_COLUMNS,
    located_customers,
    join_line_totals,
)
from feedhouse.operators.joins import skew_aware_join
from feedhouse.storage.updates import (
    WriteResult,
    append_and_compact,
    read_matching_rows,
    write_pending,
)
from feedhouse.storage.warehouse import REPORTING, STAGING, Warehouse
from feedhouse.streaming.runner import MicroBatch, start

LIVE_REPORT = "live_region_report"

# Columns the report requires from each input stream.
ORDER_COLUMNS = ("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice")
LINE_COLUMNS = ("l_orderkey", "l_quantity", "l_extendedprice")

_AMOUNT_COLUMNS = LINE_COLUMNS[1:]
_CUSTOMER_NAME_KEYS = (*GEOGRAPHY_COLUMNS, "customer_name")
_CUSTOMER_NAMES_SCHEMA = "region_name string, nation_name string, customer_name string"
_ORDER_STATE_SCHEMA = """
    o_orderkey bigint, is_line boolean, o_custkey bigint, o_orderdate date, o_totalprice decimal(12,2),
    l_quantity decimal(38,2), l_extendedprice decimal(38,2)
"""
_REPORT_SCHEMA = """
    region_name string, nation_name string, total_customers bigint, total_orders bigint,
    total_revenue decimal(38,2), total_quantity decimal(38,2), total_extendedprice decimal(38,2)
"""


def maintain_region_report(
    warehouse: Warehouse,
    orders: DataFrame,
    line_items: DataFrame,
    every: timedelta | None = LOAD_INTERVAL,
) -> StreamingQuery:
    """Maintain the `LIVE_REPORT` table as the regional report over all data received so far.

    A line item can arrive arbitrarily long before or after its order, so both are stored in a
    table range-partitioned by order key instead of in join state. Each batch compares the affected
    orders before and after the update and applies the delta to the report. Distinct order counts
    are additive too, but distinct customer name counts are not, so counted names are also stored.
    """
    combined_stream = orders.selectExpr(*ORDER_COLUMNS, "false AS is_line").unionByName(
        line_items.selectExpr(
            "l_orderkey AS o_orderkey", *_AMOUNT_COLUMNS, "true AS is_line"
        ),
        allowMissingColumns=True,
    )
    keyed_stream = combined_stream.filter("o_orderkey IS NOT NULL")
    return start(
        keyed_stream,
        _LiveReport(warehouse).update,
        warehouse.checkpoint(LIVE_REPORT),
        every,
    )


class _LiveReport:
    """The report table and the two state tables that track processed orders and customer names."""

    def __init__(self, warehouse: Warehouse):
        self._report = warehouse.table(REPORTING, LIVE_REPORT).create(
            StructType.fromDDL(_REPORT_SCHEMA)
        )
        self._names = warehouse.table(STAGING, "reported_names").create(
            StructType.fromDDL(_CUSTOMER_NAMES_SCHEMA)
        )
        self._seen = warehouse.table(STAGING, "reported_orders").create(
            StructType.fromDDL(_ORDER_STATE_SCHEMA)
        )
        self._changes = warehouse.table(STAGING, "reported_changes")
        self._region, self._nation, self._customer = map(
            warehouse.raw, ["region", "nation", "customer"]
        )

    def update(self, batch: MicroBatch) -> None:
        if batch.applied_to(self._seen):
            return
        incoming = write_pending(self._seen, _aggregate_lines(batch.rows))
        # Commit each table only after the tables that depend on its pre-batch state.
        if not batch.applied_to(self._names):
            changes = self._changed_orders(incoming)
            batch_customers = changes.batch_keys(["c_custkey"]).concerned(
                self._customer
            )
            customers = located_customers(batch_customers, self._nation, self._region)
            new_names = self._new_names(changes.rows, customers)
            if not batch.applied_to(self._report):
                report_deltas = _compute_report_deltas(
                    changes.rows, customers, new_names.rows
                )
                self._report.replace(
                    _sum_by_geography(self._report.read().unionByName(report_deltas)),
                    batch.marks,
                )
            append_and_compact(
                self._names, new_names, "customer_name", marks=batch.marks
            )
            self._changes.discard(changes.draft)
        append_and_compact(
            self._seen, incoming, "o_orderkey", _aggregate_lines, batch.marks
        )

    def _changed_orders(self, incoming: WriteResult) -> WriteResult:
        """Stage before (`sign` -1) and after (`sign` 1) images of the batch's orders that have line items."""

        def build_signed_orders(state_df: DataFrame, sign: int) -> DataFrame:
            line_items = state_df.filter("is_line").withColumnRenamed(
                "o_orderkey", "l_orderkey"
            )
            return join_line_totals(
                state_df.filter("NOT is_line"), line_items
            ).withColumn("sign", F.lit(sign))

        before_df = read_matching_rows(self._seen, incoming.batch_keys(["o_orderkey"]))
        after_df = before_df.unionByName(incoming.rows)
        return write_pending(
            self._changes,
            build_signed_orders(before_df, -1).unionByName(
                build_signed_orders(after_df, 1)
            ),
        )

    def _new_names(self, changes: DataFrame, customers: DataFrame) -> WriteResult:
        """Stage the customer names, with region and nation, that the changed orders add to the report."""
        matched_customers = skew_aware_join(
            customers,
            changes.select("c_custkey").distinct(),
            ["c_custkey"],
            "left_semi",
        )
        batch_names = write_pending(
            self._names,
            matched_customers.filter("customer_name IS NOT NULL")
            .select(*_CUSTOMER_NAME_KEYS)
            .distinct(),
        )
        if not self._names.has_files():
            return batch_names
        existing_names = read_matching_rows(
            self._names, batch_names.batch_keys(["customer_name"])
        )
        return write_pending(
            self._names,
            skew_aware_join(
                batch_names.rows,
                existing_names,
                _CUSTOMER_NAME_KEYS,
                "left_anti",
                nulls_match=True,
            ),
        )


def _aggregate_lines(rows: DataFrame) -> DataFrame:
    sum_exprs = [exact_sum(name).alias(name) for name in _AMOUNT_COLUMNS]
    line_totals = (
        rows.filter("is_line").groupBy("o_orderkey", "is_line").agg(*sum_exprs)
    )
    return rows.filter("NOT is_line").unionByName(line_totals, allowMissingColumns=True)


def _compute_report_deltas(
    changes: DataFrame, customers: DataFrame, new_names: DataFrame
) -> DataFrame:
    """Return the delta rows to add to the report for the changed orders and new customer names.

    An order counts once per version of its customer. Versions with the same region and nation are
    pre-aggregated into multipliers to avoid fan-out in the join with orders.
    """
    multipliers = customers.groupBy("c_custkey", *GEOGRAPHY_COLUMNS).agg(
        F.count("*").alias("versions"), F.sum("copies").alias("copies")
    )
    deltas = (
        skew_aware_join(changes, multipliers, ["c_custkey"])
        .groupBy(*GEOGRAPHY_COLUMNS, "sign")
        .agg(
            F.expr("sign * count(DISTINCT o_orderkey) AS total_orders"),
            exact_sum(F.expr("sign * versions * o_totalprice")).alias("total_revenue"),
            *[
                exact_sum(F.expr(f"sign * copies * {name}")).alias(name)
                for name in LINE_TOTAL_COLUMNS
            ],
        )
        .selectExpr("* EXCEPT (sign)", "0L AS total_customers")
    )
    return deltas.unionByName(
        new_names.selectExpr(*GEOGRAPHY_COLUMNS, "1L AS total_customers"),
        allowMissingColumns=True,
    )


def _sum_by_geography(report_df: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name)
        for name in report_df.columns
        if name not in GEOGRAPHY_COLUMNS
    ]
    return report_df.groupBy(*GEOGRAPHY_COLUMNS).agg(*sum_exprs)
