"""Small snapshots covering edge cases. All malformed records and edge-case rows are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

RowsByTable = dict[str, list[dict]]

TRACKED_TABLES = (
    "raw_customer",
    "raw_supplier",
    "raw_partsupp",
    "raw_orders",
    "raw_lineitem",
)
CONTROL_TABLES = ("feed_header", "feed_mapping")
TABLES = (
    *CONTROL_TABLES,
    *TRACKED_TABLES,
    "raw_region",
    "raw_nation",
    "raw_part",
    "stage_records",
    "load_log",
    "orders",
)

CUSTOMER_RECORDS = [
    "c_custkey,c_name",
    '71001,"torn in the middle of a file,a,1,p,1.00,s,c',
    "71002,after the torn one,a,1,p,1.00,s,c",
    '71003,"closed"too early,a,1,p,1.00,s,c',
    "71004,bare\nline feed,a,1,p,1.00,s,c",
    '71005,"blank\n\nline and ""quotes""",a,1,p,1.005,s,"c"\r',
    '71006,5" nails, "not enclosed",1,p,-0.005,NULL,\\',
    "71007,two returns,a,1,p,9999999999.994,s,c\r\r",
    "71008,overflow,a,1,p,9999999999.995,s,c",
    "71009,lone\rreturn,\x00,1,p,1,\u2028,\U0001f4e6",
    '+071010,"crlf\r\ninside","",1,"""",1,",",',
    '"71011\n",number with a line feed,a,1,p,1,s,c',
    "#71012,not a comment,a,1,p,1,s,c",
    ",no key,a,1,p,1,s,c",
    "   ",
    "",
    "\r",
    '""',
]
OFFER_RECORDS = ['1;1;1;1;"open', "1;;2;2;a\nb", ";1;3;3;", " ", "\ufeff1;2;3;4;e"]


def troubled(rows: RowsByTable) -> None:
    """Add nulls, duplicates, skewed keys, long version histories and malformed files."""
    rng = random.Random(7)
    for name in TRACKED_TABLES:
        rows[name] += [
            dict(row) for row in rng.sample(rows[name], len(rows[name]) // 10)
        ]
        _inject_nulls(rows[name], rng, keep=["end_date"])
    _inject_nulls(rows["load_log"], rng, keep=["data_ingestion_log_id"])
    rows["raw_nation"][3]["n_name"] = rows["raw_region"][2]["r_name"] = None

    _add_skewed_histories(rows, rng)
    _add_high_frequency_feed(rows["load_log"], rng)
    _add_staged_files(rows["stage_records"], rows["raw_orders"])
    for order, price in zip(
        rows["orders"], [float("nan"), float("inf"), 1.005, -2.675, 1e10, None]
    ):
        order["o_totalprice"] = price
    rows["orders"][9]["o_orderstatus"], rows["orders"][10]["o_orderstatus"] = (
        "OK",
        "\U0001f4e6",
    )


def tangled(rows: RowsByTable) -> None:
    """Add feeds sharing files and tables with conflicting modes, keys and columns; misconfigure others."""
    feeds = {feed["data_ingestion_name"]: feed for feed in rows["feed_header"]}
    feed_overrides = [
        ("orders", {"load_type": "append"}),
        (
            "orders",
            {"load_type": "FULL", "unique_key_columns": "o_clerk,O_ORDERDATE, o_clerk"},
        ),
        ("lineitem", {"load_type": "BULK", "unique_key_columns": "l_orderkey"}),
        ("lineitem", {}),
        ("region", {"load_type": "APPEND", "data_ingestion_id": -1}),
        ("part", {"destination_path": "RAW.SHOP_ORDERS"}),
        ("part", {"destination_path": "../Stock.Übersicht", "source_path": ""}),
        ("shop_orders", {"destination_path": "RAW.ORDERS"}),
    ]
    for feed_id, (name, overrides) in enumerate(feed_overrides, 100):
        feed_copy = {
            **feeds[name],
            "data_ingestion_id": feed_id,
            "data_ingestion_name": "copy",
            **overrides,
        }
        rows["feed_header"].append(feed_copy)
        rows["feed_mapping"] += [
            {**column, "data_ingestion_id": feed_copy["data_ingestion_id"]}
            for column in rows["feed_mapping"]
            if column["data_ingestion_id"] == feeds[name]["data_ingestion_id"]
        ]
    feeds["customer"]["unique_key_columns"] = feeds["partsupp"]["destination_path"] = (
        None
    )
    feeds["supplier"]["data_ingestion_name"] = feeds["parcel_scans"]["source_path"] = (
        None
    )


def empty(rows: RowsByTable) -> None:
    """Truncate all tables except the control tables."""
    rows.update({name: [] for name in rows if name not in CONTROL_TABLES})


VARIANTS = {"troubled": troubled, "tangled": tangled, "empty": empty}


def build(variant: str, source_dir: Path, target_dir: Path) -> None:
    """Apply one of `VARIANTS` to the snapshot in `source_dir` and write the result to `target_dir`."""
    tables = {name: pq.read_table(source_dir / f"{name}.parquet") for name in TABLES}
    rows = {name: table.to_pylist() for name, table in tables.items()}
    VARIANTS[variant](rows)
    for name, table in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows[name], table.schema),
            target_dir / f"{name}.parquet",
        )


def _inject_nulls(rows: list[dict], rng: random.Random, keep: list[str]) -> None:
    for row in rows:
        for column in row:
            if column not in keep and rng.random() < 0.03:
                row[column] = None


def _add_skewed_histories(rows: RowsByTable, rng: random.Random) -> None:
    """Assign a third of the orders to one customer; add overlapping versions of it and of one order."""
    customer = next(
        row for row in rows["raw_customer"] if None not in list(row.values())[:8]
    )
    for order in rows["raw_orders"][::3]:
        order["o_custkey"] = customer["c_custkey"]
    for i in range(60):
        start = datetime(1992, 1, 1) + timedelta(hours=12 * rng.randrange(4300))
        end = start + timedelta(hours=12 * rng.randrange(-10, 300))
        version = {"c_name": f"Branch {i % 7}", "start_date": start, "end_date": end}
        rows["raw_customer"].append({**customer, **version, "current_flag": False})

    order = next(
        row for row in rows["raw_orders"] if None not in list(row.values())[:9]
    )
    for _ in range(150):
        loaded_at = datetime(1995, 6, 30, 20) + timedelta(minutes=rng.randrange(480))
        price = rng.choice([None, Decimal("1.00"), Decimal("1.00")])
        overrides = {
            "o_totalprice": price,
            "o_orderdate": date(1992, 12, 31),
            "start_date": loaded_at,
        }
        rows["raw_orders"].append({**order, **overrides})


def _add_high_frequency_feed(log_rows: list[dict], rng: random.Random) -> None:
    """Log many loads of one feed within a few hours, spanning the end of daylight saving time."""
    last_id = max(row["data_ingestion_log_id"] for row in log_rows)
    for log_id in range(last_id + 1, last_id + 150):
        start = datetime(1997, 10, 25, 21) + timedelta(minutes=5 * rng.randrange(90))
        entry = {
            "data_ingestion_log_id": log_id,
            "data_ingestion_id": 7,
            "destination": rng.choice(["RAW.ORDERS", "raw.orders"]),
            "load_start_time": start,
            "load_end_time": start + timedelta(seconds=rng.randrange(7200)),
            "load_status": (
                "FAILED" if start.hour in (23, 0) else rng.choice(["SUCCESS", "FAILED"])
            ),
            "source_count": rng.randrange(20),
            "destination_count": rng.randrange(40),
        }
        log_rows.append({**log_rows[0], **entry})


def _add_staged_files(records: list[dict], orders: list[dict]) -> None:
    def add_file(
        stage: str,
        path: str,
        modified_at: datetime,
        texts: list[str],
        first_record_no: int = 1,
    ) -> None:
        for record_no, text in enumerate(texts, first_record_no):
            location = {"stage_name": stage, "file_path": path, "record_no": record_no}
            records.append(
                {**location, "modified_at": modified_at, "record_text": text}
            )

    east = "LANDING_EAST"
    west = "LANDING_WEST"
    noon = datetime(1998, 1, 2, 12)
    add_file(east, "master/customer/damaged [1] 100%+.csv", noon, CUSTOMER_RECORDS)
    add_file(east, "master/customer/_zürich/" + "x" * 300, noon, CUSTOMER_RECORDS)
    add_file(
        east, "master/customer/blank_header.csv", noon, ["", "71002,b,a,1,p,1,s,c"]
    )
    add_file(
        east,
        "master/customer/lost_header.csv",
        noon,
        ["71020,b,a,1,p,1,s,c"],
        first_record_no=5,
    )
    redelivered_at = noon + timedelta(days=3, microseconds=1)
    add_file(
        east,
        "master/customer/lost_header.csv",
        redelivered_at,
        ["71020,c,a,1,p,1,s,c"],
        first_record_no=9,
    )
    add_file(west, "buying/partsupp/damaged.csv", noon, OFFER_RECORDS)
    add_file(west, "carrier/returns/damaged.csv.gz", noon, ["one field"])

    # An existing order, a new order and a null-key order change and revert over several days.
    existing_key = next(
        o["o_orderkey"] for o in orders if o["current_flag"] and o["o_orderkey"]
    )
    for day, price in enumerate([1, 1, 2, 2, 1, 3], start=1):
        texts = ["header"] + [
            f"{key},1,O,{price},1997-01-01,p,c,0," for key in (existing_key, 72001, "")
        ]
        add_file(
            east,
            f"trade/orders/swings_{day}.csv.gz",
            datetime(1998, 1, day, 23, 55),
            texts,
        )
        texts = ["header"] + [f"{key},n,a,1,p,{price},s,c" for key in (72001, "")]
        add_file(
            east,
            f"master/customer/swings_{day}.csv",
            datetime(1998, 1, day),
            texts[: 2 + day % 2],
        )
