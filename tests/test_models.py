"""Tests for model refreshes: reruns, partial load periods and duplicate handling."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedhouse.functions.clock import moment
from feedhouse.models import (
    changes,
    customer_totals,
    dimensions,
    facts,
    raw_tables,
    region,
)
from feedhouse.models.refresh import refresh_models
from feedhouse.operators import joins
from feedhouse.operators.tracking import LoadPeriod, with_tracking
from feedhouse.storage.warehouse import BASE, RAW, STAGING
from tests.feeds import T0, T1
from tests.support import to_multiset, create_raw_df

BEFORE = LoadPeriod(until=T1)
FROM_THEN = LoadPeriod(since=T1)
CUSTOMER = {"c_custkey": 1, "c_name": "C", "c_nationkey": 1}
ORDER_ROW = {
    "o_orderkey": 1,
    "o_custkey": 1,
    "o_totalprice": Decimal(10),
    "o_orderdate": date(1992, 12, 31),
}
LINEITEM_ROW = {"l_orderkey": 1, "l_quantity": Decimal(1)}


@pytest.fixture
def store(spark, warehouse):
    """Seed one region and one nation, and return a function that appends rows to raw tables."""

    def append_rows(table: raw_tables.RawTable, *rows: dict) -> None:
        warehouse.table(RAW, table.name).append(create_raw_df(spark, table, list(rows)))

    append_rows(raw_tables.REGION, {"r_regionkey": 1, "r_name": "R"})
    append_rows(raw_tables.NATION, {"n_nationkey": 1, "n_name": "N", "n_regionkey": 1})
    return append_rows


def test_dim_supplier_keeps_latest_version_matching_nation_filter(warehouse, store):
    versions = [("first", 5, None), ("second", 5, T0), ("abroad", 6, T1)]
    rows = [
        {"s_suppkey": 1, "s_name": name, "s_nationkey": nation, "start_date": ts}
        for name, nation, ts in versions
    ]
    store(raw_tables.SUPPLIER, *rows)
    for period in (BEFORE, FROM_THEN):
        dim_df = dimensions.refresh_dim_supplier(warehouse, period).read()
        assert to_multiset(dim_df.select("s_suppkey", "s_name")) == to_multiset(
            [(1, "second")]
        )


def test_oversized_update_is_quarantined_and_existing_order_is_unchanged(
    warehouse, store
):
    store(raw_tables.CUSTOMER, CUSTOMER)
    store(raw_tables.ORDERS, {**ORDER_ROW, "o_comment": "é" * 500})
    facts.refresh_fact_orders_enriched(warehouse, BEFORE)
    store(raw_tables.ORDERS, {**ORDER_ROW, "o_comment": "x" * 501, "start_date": T1})

    fact_df = facts.refresh_fact_orders_enriched(warehouse, FROM_THEN).read()
    quarantined_df = warehouse.table(STAGING, "fact_orders_set_aside").read()
    assert to_multiset(fact_df.select("o_comment")) == to_multiset([("é" * 500,)])
    assert to_multiset(
        quarantined_df.select("o_comment", "misfit_column")
    ) == to_multiset([("x" * 501, "o_comment")])


def test_duplicate_rows_fan_out_totals_but_refresh_is_idempotent(warehouse, store):
    store(raw_tables.CUSTOMER, CUSTOMER, CUSTOMER, {**CUSTOMER, "c_custkey": 2})
    store(
        raw_tables.ORDERS,
        *[ORDER_ROW] * 3,
        {**ORDER_ROW, "o_orderkey": 2, "o_orderdate": date(1993, 1, 1)}
    )
    store(raw_tables.LINEITEM, *[LINEITEM_ROW] * 5)
    store(raw_tables.REGION, {"r_regionkey": 1, "r_name": "R"})
    for _ in range(2):
        totals_df = customer_totals.refresh_fact_customer_total_orders(warehouse).read()
        report_df = region.build_region_report(
            region.refresh_region_base(warehouse).read()
        )
        assert to_multiset(totals_df.select(totals_df.columns[-2:])) == to_multiset(
            [(6, 60)]
        )
        assert to_multiset(report_df) == to_multiset([("R", "N", 1, 1, 10, 60, None)])


def test_incremental_region_base_update_matches_full_rebuild(warehouse, store):
    store(raw_tables.CUSTOMER, {**CUSTOMER, "c_name": None})
    store(raw_tables.ORDERS, ORDER_ROW, {**ORDER_ROW, "o_orderkey": 2})
    store(raw_tables.LINEITEM, LINEITEM_ROW, {**LINEITEM_ROW, "l_orderkey": 2})
    base_table = region.refresh_region_base(warehouse)
    store(raw_tables.CUSTOMER, {**CUSTOMER, "start_date": T1})
    store(
        raw_tables.LINEITEM,
        {**LINEITEM_ROW, "start_date": T1},
        {"l_orderkey": 2, "start_date": T1},
    )

    changes_df = region.update_region_base(warehouse, T1).select(
        "o_orderkey", "customer_name", "change"
    )
    assert to_multiset(changes_df) == to_multiset(
        [(1, None, "updated"), (1, "C", "inserted"), (2, "C", "inserted")]
    )
    assert to_multiset(base_table.read()) == to_multiset(
        region.build_region_base(region.SalesTables.of(warehouse))
    )


def test_in_place_updates_and_new_nation_versions_propagate_to_models(
    spark, warehouse, store
):
    store(raw_tables.NATION, {"n_nationkey": 2, "n_name": "old", "n_regionkey": 1})
    store(raw_tables.CUSTOMER, CUSTOMER, {**CUSTOMER, "c_custkey": 2, "c_nationkey": 2})
    store(raw_tables.ORDERS, {**ORDER_ROW, "o_custkey": 2})
    store(raw_tables.LINEITEM, {**LINEITEM_ROW, "l_shipdate": date(1995, 1, 1)})
    for table in (raw_tables.SUPPLIER, raw_tables.PART, raw_tables.PARTSUPP):
        store(table)
    refresh_models(warehouse, models=[*changes.UPSERT_KEYS, "fact_lineitem"])

    store(
        raw_tables.NATION,
        {"n_nationkey": 2, "n_name": "new", "n_regionkey": 1, "start_date": T1},
    )
    is_first = F.col("c_custkey") == 1
    column_updates = {
        "c_name": F.when(is_first, "renamed").otherwise("C"),
        "end_date": F.when(is_first, moment(T1)),
    }
    warehouse.table(RAW, "customer").replace(
        with_tracking(warehouse.raw("customer")).withColumns(column_updates)
    )
    change_dfs = changes.upsert_changes(warehouse, T1)
    assert to_multiset(
        (model, row.changed_columns)
        for model in change_dfs
        for row in change_dfs[model].collect()
    ) == to_multiset(
        [
            ("dim_customer", ["c_name"]),
            *(
                (model, ["n_name"])
                for model in change_dfs
                if "n_name" in change_dfs[model].columns
            ),
        ]
    )
    dim_df = warehouse.table(BASE, "dim_customer").read()
    assert to_multiset(dim_df.select("c_name", "n_name")) == to_multiset(
        [("renamed", "N"), ("C", "new")]
    )

    store(
        raw_tables.LINEITEM,
        {**LINEITEM_ROW, "l_shipdate": date(1995, 2, 2), "start_date": T1},
    )
    changes.replace_changed_lines(warehouse, T1)
    assert warehouse.table(BASE, "fact_lineitem").read().count() == 2


@pytest.mark.parametrize("broadcast_keys", [joins.MAX_BROADCAST_KEYS, 0])
def test_upsert_changes_updates_model_and_stages_only_keys_and_change_metadata(
    warehouse, store, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    store(raw_tables.CUSTOMER, *({**CUSTOMER, "c_custkey": key} for key in (1, 2, 3)))
    store(raw_tables.ORDERS, ORDER_ROW)
    for table in (raw_tables.SUPPLIER, raw_tables.PART, raw_tables.PARTSUPP):
        store(table)
    refresh_models(warehouse, models=changes.UPSERT_KEYS)
    incoming = [(1, None), (2, "C"), (4, "new"), (None, "keyless"), (None, "keyless")]
    store(
        raw_tables.CUSTOMER,
        *(
            {**CUSTOMER, "c_custkey": k, "c_name": name, "start_date": T1}
            for k, name in incoming
        )
    )

    changes_df = changes.upsert_changes(warehouse, T1)["dim_customer"]
    assert to_multiset(
        changes_df.select("c_custkey", "c_name", "change", "changed_columns")
    ) == to_multiset(
        [
            (1, None, "updated", ["c_name"]),
            *((*row, "inserted", []) for row in incoming[2:]),
        ]
    )
    assert to_multiset(
        warehouse.table(BASE, "dim_customer").read().select("c_custkey", "c_name")
    ) == to_multiset([*incoming, (3, "C")])
    assert warehouse.table(STAGING, "dim_customer_changes").schema.names == [
        "c_custkey",
        "change",
        "changed_columns",
    ]
