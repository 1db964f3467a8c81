"""Table maintenance jobs: create, convert, replace and sort tables, and assign sequence IDs."""

from pyspark.sql import DataFrame, SparkSession

from feedhouse.frames import create_empty_df
from feedhouse.functions.declared_types import declare_columns
from feedhouse.ingest.destination import add_tracking
from feedhouse.models.facts import SHIP_DATE_RANGE
from feedhouse.models.raw_tables import LINEITEM, PARCEL_SCANS, SUPPLIER
from feedhouse.operators.conform import cast_to_schema
from feedhouse.operators.dedup import get_latest_keyed_rows
from feedhouse.operators.sequence import skew_aware_sort, with_day_rank
from feedhouse.plans import common
from feedhouse.sources.records import get_valid_rows
from feedhouse.storage.snapshot import read_table
from feedhouse.storage.updates import append_with_sequence_ids, write_with_quarantine
from feedhouse.storage.warehouse import BASE, RAW, STAGING, Warehouse

TYPED_ORDER_COLUMNS = declare_columns(
    o_orderkey="BIGINT",
    o_custkey="BIGINT",
    o_orderstatus="CHAR(1)",
    o_totalprice="NUMBER(12,2)",
    o_orderdate="DATE",
    o_orderpriority="VARCHAR(50)",
)


def create_from_mapping(spark: SparkSession, snapshot: str) -> DataFrame:
    """Create a table from the parcel scan feed's column mapping and load the valid records."""
    feed = common.find_readable_feed(spark, snapshot, PARCEL_SCANS)
    if feed is None:
        return create_empty_df(spark, PARCEL_SCANS.ddl)
    table = (
        Warehouse.sandbox(spark, snapshot).table(STAGING, feed.name).create(feed.schema)
    )
    table.append(get_valid_rows(common.archive(spark, snapshot).records(feed), feed))
    return cast_to_schema(table.read(), PARCEL_SCANS.schema)


def add_tracking_columns(spark: SparkSession, snapshot: str) -> DataFrame:
    """Add tracking columns to the part table, marking every row as current."""
    return add_tracking(Warehouse.sandbox(spark, snapshot).table(RAW, "part")).read()


def write_declared_types(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write the loosely typed `orders` table with declared types, quarantining nonconforming rows."""
    warehouse = Warehouse.sandbox(spark, snapshot)
    table = warehouse.table(BASE, "typed_orders")
    quarantine_table = warehouse.table(STAGING, "typed_orders_set_aside")
    result = write_with_quarantine(
        table,
        read_table(spark, snapshot, "orders"),
        TYPED_ORDER_COLUMNS,
        quarantine_table,
    )
    return table.publish(result.draft, append=True).read()


def replace_table_as(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replace the supplier table's schema and data with the latest row per key, without tracking columns."""
    supplier_table = Warehouse.sandbox(spark, snapshot).table(RAW, "supplier")
    return supplier_table.replace(
        get_latest_keyed_rows(supplier_table.read(), SUPPLIER.keys)
    ).read()


def truncate_insert(spark: SparkSession, snapshot: str) -> DataFrame:
    """Truncate the partsupp table and reload its current rows, preserving the schema."""
    partsupp_table = Warehouse.sandbox(spark, snapshot).table(RAW, "partsupp")
    return partsupp_table.reload(partsupp_table.read().filter("current_flag")).read()


def assign_sequence_ids(spark: SparkSession, snapshot: str) -> DataFrame:
    """Append the earlier and then the later line items to a table with gapless sequence IDs."""
    warehouse = Warehouse.sandbox(spark, snapshot)
    sort_columns = [*LINEITEM.keys, "start_date"]
    lineitem_df = warehouse.raw("lineitem").select(*sort_columns)
    target_table = warehouse.table(BASE, "line_ids")
    for period in (common.EARLIER, common.LATER):
        append_with_sequence_ids(
            target_table, period.rows_of(lineitem_df), "line_id", sort_columns
        )
    return target_table.read()


def sort_rows(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rank the line items shipped in 1995 and write them to files sorted by ship date."""
    warehouse = Warehouse.sandbox(spark, snapshot)
    lineitem_df = warehouse.raw("lineitem").select(*LINEITEM.schema.names)
    ranked_df = with_day_rank(lineitem_df, "sort_rank", "l_shipdate", SHIP_DATE_RANGE)
    table = warehouse.table(BASE, "lines_by_ship_date").replace(
        skew_aware_sort(ranked_df, ["l_shipdate"])
    )
    # Spark scans files by size rather than by name, so sort again after reading.
    return skew_aware_sort(table.read(), ["l_shipdate"])
