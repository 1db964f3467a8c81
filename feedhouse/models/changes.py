"""Incrementally update the merge-based models with changes loaded since a given time.

A load sets `start_date` on the rows it inserts and `end_date` on those it overwrites or expires.
Each affected key is recomputed from all of its rows, and changes propagate through foreign keys:
renaming a nation also updates its customers and their orders.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.frames import union_all
from feedhouse.functions.clock import moment
from feedhouse.models import dimensions, facts
from feedhouse.models.raw_tables import (
    CUSTOMER,
    LINEITEM,
    NATION,
    ORDERS,
    PART,
    PARTSUPP,
    REGION,
    SUPPLIER,
    RawTable,
)
from feedhouse.operators.compare import diff_rows
from feedhouse.operators.joins import skew_aware_join, has_non_null_keys
from feedhouse.parallel import parallel_map
from feedhouse.storage.ranges import AffectedRanges
from feedhouse.storage.updates import replace_groups, upsert, write_pending
from feedhouse.storage.warehouse import BASE, STAGING, Warehouse

# Maps each child table to the foreign key and parent table used to enrich it in the models.
_PARENT_TABLES = {
    NATION: ("n_regionkey", REGION),
    CUSTOMER: ("c_nationkey", NATION),
    ORDERS: ("o_custkey", CUSTOMER),
    PARTSUPP: ("ps_partkey", PART),
}

UPSERT_KEYS = {
    "dim_customer": CUSTOMER.keys,
    "dim_location": NATION.keys,
    "dim_supplier": SUPPLIER.keys,
    "dim_part": dimensions.PART_SUPPLIER_KEYS,
    "fact_orders_enriched": ORDERS.keys,
}


def upsert_changes(
    warehouse: Warehouse, since: datetime, *, keyless: bool = True
) -> dict[str, DataFrame]:
    """Upsert changes into the models in `UPSERT_KEYS` and return the `diff_rows` result for each.

    Renaming one region can change most of a model, so new rows are written only once, to the model
    itself. Staging stores only the changed keys, change types and changed column names.

    Rows with a null key can only be inserted. Exclude them with `keyless=False` to make the call
    idempotent.
    """
    raw = warehouse.raw

    def get_affected_rows(table: RawTable) -> DataFrame:
        df = skew_aware_join(
            raw(table.name),
            _get_affected_keys(warehouse, table, since),
            table.keys,
            "left_semi",
        )
        return (
            df.union(
                _filter_changed_since(raw(table.name), since).filter(
                    ~has_non_null_keys(table.keys)
                )
            )
            if keyless
            else df
        )

    sources = {
        "dim_customer": dimensions.build_customer_dimension(
            get_affected_rows(CUSTOMER), raw("nation")
        ),
        "dim_location": dimensions.build_location_dimension(
            raw("nation"), raw("region")
        ).dropna(subset=NATION.keys),
        "dim_supplier": dimensions.build_supplier_dimension(
            get_affected_rows(SUPPLIER)
        ),
        "dim_part": dimensions.build_part_dimension(
            raw("part"), get_affected_rows(PARTSUPP)
        ),
        "fact_orders_enriched": facts.enrich_orders(
            get_affected_rows(ORDERS), *map(raw, ["customer", "nation", "region"])
        ),
    }

    def upsert_model(model: str) -> DataFrame:
        table = warehouse.table(BASE, model)
        keys = UPSERT_KEYS[model]
        has_declared_types = model == "fact_orders_enriched"
        pending = (
            facts.write_valid_orders(warehouse, sources[model])
            if has_declared_types
            else write_pending(table, sources[model])
        )
        batch_keys = pending.batch_keys(keys)
        target_df = AffectedRanges(table, pending.rows, keys[0]).stored
        # For a large batch, filtering the target by key before the diff would add an extra shuffle.
        diff_df = diff_rows(
            batch_keys.concerned(target_df) if batch_keys.is_small else target_df,
            pending.rows,
            keys,
        )
        changed_keys = diff_df.select(*keys, "change", "changed_columns")
        changes_df = (
            warehouse.table(STAGING, f"{model}_changes").replace(changed_keys).read()
        )
        upsert(table, pending, keys)
        return _select_changed_rows(pending.rows, changes_df, keys)

    return dict(zip(sources, parallel_map(warehouse.spark, upsert_model, sources)))


def replace_changed_lines(warehouse: Warehouse, since: datetime) -> None:
    """For each order with a new or changed line item, merge all of its line items into `fact_lineitem`."""
    lines = warehouse.raw("lineitem")
    join_keys = ["l_orderkey"]
    changed_orders = _filter_changed_since(lines, since).select(*join_keys).distinct()
    affected_lines = skew_aware_join(
        lines, changed_orders, join_keys, "left_semi", nulls_match=True
    ).select(*LINEITEM.schema.names)
    replace_groups(
        warehouse.table(BASE, "fact_lineitem"),
        affected_lines,
        join_keys,
        facts.SHIP_DATE_RANGE.holds("l_shipdate"),
    )


def _select_changed_rows(
    df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose keys are in `changes_df`, with change metadata. All null-key rows are included as inserts."""
    insert_metadata = {
        "change": F.lit("inserted"),
        "changed_columns": F.array().cast("array<string>"),
    }
    return skew_aware_join(df, changes_df, keys).unionByName(
        df.filter(~has_non_null_keys(keys)).withColumns(insert_metadata)
    )


def _filter_changed_since(df: DataFrame, since: datetime) -> DataFrame:
    conditions = [
        F.col(name) >= moment(since)
        for name in ("start_date", "end_date")
        if name in df.columns
    ]
    return df.filter(reduce(or_, conditions, F.lit(False)))


def _get_affected_keys(
    warehouse: Warehouse, table: RawTable, since: datetime
) -> DataFrame:
    df = warehouse.raw(table.name)
    affected_dfs = [_filter_changed_since(df, since)]
    if table in _PARENT_TABLES:
        foreign_key, parent = _PARENT_TABLES[table]
        parent_keys = _get_affected_keys(warehouse, parent, since)
        affected_dfs.append(
            skew_aware_join(df, parent_keys, {foreign_key: parent.keys[0]}, "left_semi")
        )
    return union_all(affected_dfs).select(*table.keys).distinct()
