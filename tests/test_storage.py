"""Tests for table storage, warehouse environments and scratch space."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from feedhouse.frames import create_local_df
from feedhouse.functions.clock import DateRange
from feedhouse.functions.declared_types import declare_columns
from feedhouse.operators.sequence import skew_aware_sort
from feedhouse.scratch import new_scratch_path
from feedhouse.storage.table import Table
from feedhouse.storage.updates import (
    RepeatedKey,
    append_with_sequence_ids,
    compact,
    replace_groups,
    upsert,
    write_with_quarantine,
)
from feedhouse.storage.warehouse import BASE, RAW, Warehouse
from tests.support import to_multiset, settings

KEY_VALUE_SCHEMA = "k bigint, v string"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"))


def test_failed_write_leaves_rows_and_commit_metadata_unchanged(spark, table):
    table.replace(spark.range(3), {"batch": 1})
    with pytest.raises(Exception, match="on purpose"):
        table.replace(
            table.read().selectExpr("if(id < 2, id, raise_error('on purpose')) id"),
            {"batch": 2},
        )
    reopened = Table(spark, table.folder)
    assert (reopened.read().count(), reopened.marks) == (3, {"batch": 1})


def test_replace_overwrites_schema_and_reload_enforces_existing_schema(spark, table):
    table.replace(spark.range(1)).replace(
        create_local_df(spark, [(1, "a")], KEY_VALUE_SCHEMA)
    )
    table.reload(create_local_df(spark, [("b", "2")], "v string, k string"))
    assert to_multiset(table.read()) == to_multiset([(2, "b")])
    with settings(spark, {"spark.sql.ansi.enabled": "false"}), pytest.raises(
        Exception, match="not fit"
    ):
        table.reload(create_local_df(spark, [("c", "x")], "v string, k string"))


def test_append_preserves_existing_files_and_is_visible_to_other_readers(spark, table):
    reader = Table(spark, table.folder)
    assert not reader.exists()
    initial_files = table.append(spark.range(2)).read().inputFiles()
    assert reader.read().count() == 2
    assert set(initial_files) < set(table.append(spark.range(3)).read().inputFiles())
    assert reader.read().count() == 5
    assert to_multiset(reader.read()) == to_multiset(compact(table).read())


def test_table_instance_deletes_only_its_own_superseded_folders(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "seed"))
    folder = tmp_path / "table"
    Table(spark, str(folder), seed=str(tmp_path / "seed")).append(spark.range(1))
    (existing_folder,) = folder.glob("[!_]*")

    table = Table(spark, str(folder))
    for _ in range(4):
        table.replace(table.read())
    assert table.read().count() == 3
    assert len(list(folder.glob("[!_]*"))) == 3 and (tmp_path / "seed").exists()
    assert (
        len(table.unused_folders()) == 2
        and str(existing_folder) in table.unused_folders()
    )


def test_upsert_overwrites_with_nulls_and_never_matches_null_keys(spark, table):
    upsert(
        table,
        create_local_df(spark, [(1, "a"), (2, "b"), (None, "c")], KEY_VALUE_SCHEMA),
        ["k"],
    )
    upsert(
        table,
        create_local_df(spark, [(2, None), (3, "d"), (None, "c")], KEY_VALUE_SCHEMA),
        ["k"],
    )
    assert to_multiset(table.read()) == to_multiset(
        [(1, "a"), (2, None), (3, "d"), (None, "c"), (None, "c")]
    )


def test_replace_groups_is_limited_to_date_range_and_idempotent(spark, table):
    schema = "k bigint, day date"
    date_range = DateRange(date(1994, 6, 1), date(1995, 6, 30))
    unchanged = [
        (1, date(1993, 1, 1)),
        (1, None),
        (1, date(1995, 7, 1)),
        (2, date(1995, 1, 1)),
    ]
    table.replace(
        create_local_df(
            spark, [*unchanged, (1, date_range.first), (None, date_range.last)], schema
        )
    )

    incoming = [(1, date_range.last), (1, date_range.last), (None, date(1995, 2, 2))]
    source_df = create_local_df(spark, [*incoming, (2, date(1996, 1, 1))], schema)
    for _ in range(2):
        assert to_multiset(
            replace_groups(table, source_df, ["k"], date_range.holds("day")).read()
        ) == to_multiset(unchanged + incoming)


def test_upsert_rejects_duplicate_keys_even_for_new_or_identical_rows(spark, table):
    upsert(table, create_local_df(spark, [(1, "a")], KEY_VALUE_SCHEMA), ["k"])
    with pytest.raises(RepeatedKey, match="2 rows with k = 2"):
        upsert(
            table,
            create_local_df(spark, [(1, "b"), (2, "c"), (2, "c")], KEY_VALUE_SCHEMA),
            ["k"],
        )
    assert (
        to_multiset(table.read()) == to_multiset([(1, "a")])
        and table.unused_folders() == []
    )


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_upsert_rewrites_only_folders_containing_source_keys(
    spark, tmp_path, small_ranges, key_type
):
    def create_df(keys: range, value: str):
        return spark.range(keys.start, keys.stop, keys.step, 20).selectExpr(
            f"{key_type}(id) AS k", f"'{value}' AS v"
        )

    table = (
        Warehouse(spark, str(tmp_path), catalog=key_type)
        .table(BASE, "t")
        .replace(create_df(range(200), "a"))
    )
    expected = dict.fromkeys(range(200), "a")
    for keys, value in {
        range(5, 50, 20): "b",
        range(5, 6): "c",
        range(-30, 300, 15): "d",
    }.items():
        range_folders = {
            folder for folder, key_range in table.folders.items() if key_range
        }
        upsert(table, create_df(keys, value), ["k"])
        expected |= dict.fromkeys(keys, value)
        for stored_df in (table.read(), spark.table(table.view)):
            assert to_multiset(stored_df.selectExpr("bigint(k)", "v")) == to_multiset(
                expected.items()
            )
        if value == "c":
            (rewritten_folder,) = range_folders - set(table.folders)
            assert len(range_folders) > 5 and rewritten_folder in table.unused_folders()
    assert not any(
        "part-" in pointer.read_text() for pointer in tmp_path.rglob("_pointer/*.json")
    )


def test_sequence_ids_have_no_gaps_across_partitions_and_batches(spark, table):
    df = spark.range(0, 900, numPartitions=6).selectExpr(
        "nullif(if(id % 3 = 0, 7, id % 50), 1) AS k"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for _ in range(2):
            append_with_sequence_ids(table, df, "n", ["k"])
    sorted_keys = sorted(
        (k for (k,) in df.collect()), key=lambda k: -1 if k is None else k
    )
    assert to_multiset(table.read()) == to_multiset(enumerate(sorted_keys * 2, 1))


def test_skew_aware_sort_keeps_global_order_and_splits_hot_key_across_files(
    spark, table
):
    df = spark.range(0, 8000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 50, id % 97) AS k"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.replace(skew_aware_sort(df, ["k"]))
    keys_per_file = [
        pq.read_table(file)["k"].to_pylist()
        for file in sorted(Path(table.folder).glob("*/part-*"))
    ]
    assert sum(keys_per_file, []) == sorted(k for (k,) in df.collect())
    assert max(map(len, keys_per_file)) < 2500


def test_rows_violating_declared_types_are_quarantined_unchanged(
    spark, table, warehouse
):
    rows = [(1.005, "ab"), (None, None), (1000.0, "abc"), (1.0, "abc")]
    df = create_local_df(spark, rows, "n double, t string")
    quarantine_table = warehouse.table(BASE, "set_aside")
    valid_df = write_with_quarantine(
        table, df, declare_columns(n="NUMBER(4,2)", t="VARCHAR(2)"), quarantine_table
    ).rows
    assert to_multiset(valid_df.selectExpr("string(n)", "t")) == to_multiset(
        [("1.01", "ab"), (None, None)]
    )
    assert to_multiset(quarantine_table.read()) == to_multiset(
        [(1000.0, "abc", "n"), (1.0, "abc", "t")]
    )


def test_views_reflect_table_writes_and_environments_are_isolated(spark, tmp_path):
    dev, prod = (
        Warehouse(spark, str(tmp_path), env, catalog="shop") for env in ("dev", "prod")
    )
    dev.table(BASE, "t").create(spark.range(0).schema)
    assert (
        spark.table("shop_dev_base.t").count() == 0
        and not prod.table(BASE, "t").exists()
    )
    dev.table(BASE, "T").append(spark.range(2)).append(spark.range(3))
    prod.table(BASE, "t").replace(create_local_df(spark, [(1, "a")], KEY_VALUE_SCHEMA))
    assert spark.table("shop_dev_base.t").count() == 5
    assert to_multiset(spark.table("shop_prod_base.t")) == to_multiset([(1, "a")])


def test_destination_prevents_path_traversal(warehouse):
    assert warehouse.destination("Raw.Orders") is warehouse.table(RAW, "orders")
    folders = {
        warehouse.destination(path).folder
        for path in ["../../x", "RAW./etc", "RAW. etc", "", "x"]
    }
    assert len(folders) == 5
    assert all(
        folder.startswith(warehouse.folder) and ".." not in folder for folder in folders
    )


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=cluster_context), "x")
