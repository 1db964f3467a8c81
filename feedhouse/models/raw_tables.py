"""Raw layer table definitions: business columns, keys and foreign keys."""

from typing import NamedTuple

from pyspark.sql.types import StructType


class RawTable(NamedTuple):
    """A raw table, loaded by the feed of the same name."""

    name: str
    keys: tuple[str, ...]
    ddl: str

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)


class ForeignKey(NamedTuple):
    """A column of `child` that references the first key column of `parent`."""

    child: RawTable
    column: str
    parent: RawTable


REGION = RawTable(
    "region", ("r_regionkey",), "r_regionkey bigint, r_name string, r_comment string"
)
NATION = RawTable(
    "nation",
    ("n_nationkey",),
    "n_nationkey bigint, n_name string, n_regionkey bigint, n_comment string",
)
CUSTOMER = RawTable(
    "customer",
    ("c_custkey",),
    """c_custkey bigint, c_name string, c_address string, c_nationkey bigint, c_phone string,
       c_acctbal decimal(12,2), c_mktsegment string, c_comment string""",
)
SUPPLIER = RawTable(
    "supplier",
    ("s_suppkey",),
    """s_suppkey bigint, s_name string, s_address string, s_nationkey bigint, s_phone string,
       s_acctbal decimal(12,2), s_comment string""",
)
PART = RawTable(
    "part",
    ("p_partkey",),
    """p_partkey bigint, p_name string, p_mfgr string, p_brand string, p_type string,
       p_size bigint, p_container string, p_retailprice decimal(12,2), p_comment string""",
)
PARTSUPP = RawTable(
    "partsupp",
    ("ps_partkey", "ps_suppkey"),
    """ps_partkey bigint, ps_suppkey bigint, ps_availqty bigint, ps_supplycost decimal(12,2),
       ps_comment string""",
)
ORDERS = RawTable(
    "orders",
    ("o_orderkey",),
    """o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice decimal(12,2),
       o_orderdate date, o_orderpriority string, o_clerk string, o_shippriority bigint,
       o_comment string""",
)
LINEITEM = RawTable(
    "lineitem",
    ("l_orderkey", "l_linenumber"),
    """l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber bigint,
       l_quantity decimal(12,2), l_extendedprice decimal(12,2), l_discount decimal(12,2),
       l_tax decimal(12,2), l_returnflag string, l_linestatus string, l_shipdate date,
       l_commitdate date, l_receiptdate date, l_shipinstruct string, l_shipmode string,
       l_comment string""",
)
PARCEL_SCANS = RawTable(
    "parcel_scans",
    ("parcel_id",),
    """parcel_id decimal(38,0), order_key decimal(38,0), depot string, scanned_at timestamp_ntz,
       weight_kg decimal(12,2), delivered boolean, due_date date, remark string""",
)

FOREIGN_KEYS = (
    ForeignKey(NATION, "n_regionkey", REGION),
    ForeignKey(CUSTOMER, "c_nationkey", NATION),
    ForeignKey(SUPPLIER, "s_nationkey", NATION),
    ForeignKey(ORDERS, "o_custkey", CUSTOMER),
    ForeignKey(LINEITEM, "l_orderkey", ORDERS),
    ForeignKey(LINEITEM, "l_partkey", PART),
    ForeignKey(LINEITEM, "l_suppkey", SUPPLIER),
    ForeignKey(PARTSUPP, "ps_partkey", PART),
    ForeignKey(PARTSUPP, "ps_suppkey", SUPPLIER),
)
