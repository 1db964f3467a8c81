"""Refresh the modelling layer of a single environment."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.frames import union_all
from feedhouse.models import changes, customer_totals, dimensions, facts, region
from feedhouse.operators.tracking import ALL_TIME, LoadPeriod
from feedhouse.parallel import parallel_map
from feedhouse.storage.warehouse import BASE, REPORTING, Warehouse

REPORT = "region_analytics_report"


def _refresh_fact_lineitem_until(warehouse: Warehouse, period: LoadPeriod) -> None:
    # The refresh replaces all line items of an order, so it must also read those from earlier loads.
    facts.refresh_fact_lineitem(warehouse, LoadPeriod(until=period.until))


_INCREMENTAL_MODELS = {
    "dim_customer": dimensions.refresh_dim_customer,
    "dim_supplier": dimensions.refresh_dim_supplier,
    "dim_part": dimensions.refresh_dim_part,
    "fact_lineitem": _refresh_fact_lineitem_until,
    "fact_orders_enriched": facts.refresh_fact_orders_enriched,
}
_FULL_REFRESH_MODELS = {
    "dim_location": dimensions.refresh_dim_location,
    "fact_customer_total_orders": customer_totals.refresh_fact_customer_total_orders,
    "region_analytics_base": region.refresh_region_base,
}
BASE_MODELS = (*_INCREMENTAL_MODELS, *_FULL_REFRESH_MODELS)


def refresh_models(
    warehouse: Warehouse,
    periods: Iterable[LoadPeriod] = (ALL_TIME,),
    models: Iterable[str] = BASE_MODELS,
) -> None:
    """Refresh base `models` from the raw rows loaded in `periods`, processing the periods in order.

    The base tables are independent and are built in parallel. The report view is published after
    its base table has been built.
    """
    periods, models = list(periods), list(models)

    def refresh_model(model: str) -> None:
        if model in _FULL_REFRESH_MODELS:
            _FULL_REFRESH_MODELS[model](warehouse)
            return
        for period in periods:
            _INCREMENTAL_MODELS[model](warehouse, period)

    parallel_map(warehouse.spark, refresh_model, models)
    if "region_analytics_base" in models:
        region.publish_region_report(warehouse)


def refresh_since(warehouse: Warehouse, since: datetime) -> None:
    """Refresh all materialized models. Incremental models process only changes loaded from `since` onward."""
    changes.upsert_changes(warehouse, since)
    changes.replace_changed_lines(warehouse, since)
    refresh_models(warehouse, models=_FULL_REFRESH_MODELS)


def count_model_rows(warehouse: Warehouse) -> DataFrame:
    """Return row counts for every materialized model and the report view."""
    models = [(BASE, name, warehouse.table(BASE, name).read()) for name in BASE_MODELS]
    models.append(
        (
            REPORTING,
            REPORT,
            warehouse.spark.table(warehouse.view_name(REPORTING, REPORT)),
        )
    )
    return union_all(
        df.select(
            F.lit(warehouse.environment).alias("environment"),
            F.lit(layer).alias("layer"),
            F.lit(name).alias("model"),
            F.count("*").alias("row_count"),
        )
        for layer, name, df in models
    )
