"""Test that shards are balanced and complete, and that rebalancing moves little data."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedhouse.llm import jobs
from feedhouse.llm.sharding import (
    SlotMap,
    assign_shards,
    plan_shards,
    rebalance,
    compute_slot_bytes,
    write_shards,
)
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    make_numbered_corpus,
    with_extra_columns,
)
from tests.support import to_multiset, settings


def shard_skew(rows) -> float:
    shard_bytes = Counter()
    for row in rows:
        shard_bytes[row.shard] += row.size
    return max(shard_bytes.values()) / min(shard_bytes.values()) - 1


def assert_contiguous_positions(rows, position_col: str) -> None:
    row_counts = Counter(row.shard for row in rows)
    assert to_multiset((row.shard, row[position_col]) for row in rows) == to_multiset(
        (s, i) for s in row_counts for i in range(row_counts[s])
    )


def test_job_balances_shards_and_colocates_duplicates(spark, tables, sample_texts):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows_by_id = collect_by_id(jobs.shard_listing(spark, tables))
    shards_by_text = defaultdict(set)
    for doc_id, text in sample_texts.items():
        assert rows_by_id[doc_id][1:4] == (
            len(text.encode()) + 8,
            zlib.crc32(text.encode()),
            "bytes",
        )
        shards_by_text[text].add(rows_by_id[doc_id].shard)
    assert set(map(len, shards_by_text.values())) == {1} and set().union(
        *shards_by_text.values()
    ) == set(range(24))
    assert shard_skew(rows_by_id.values()) < 0.01
    assert_contiguous_positions(rows_by_id.values(), "slot")


def test_hot_key_does_not_skew_shards(spark):
    docs = make_numbered_corpus(
        spark,
        ["the same text" if i % 3 == 0 else f"text number {i}" for i in range(6000)],
    )
    slot_map = plan_shards(docs, 8)
    assert (
        len(slot_map.spread) == 1
        and shard_skew(assign_shards(docs, slot_map).collect()) < 0.01
    )


@pytest.mark.parametrize("shards", [9, 10, 11, 20])
def test_rebalance_data_movement_is_near_minimal(shards):
    weights = np.array([random.Random(slot).randrange(1000) for slot in range(4096)])
    old_map = rebalance(
        SlotMap(0, 10, tuple(slot % 10 for slot in range(4096))), weights
    )
    new_map = rebalance(old_map, weights, shards)
    loads = np.bincount(new_map.owners, weights)
    moved_fraction = (
        weights[np.array(old_map.owners) != new_map.owners].sum() / weights.sum()
    )
    assert (
        new_map.version == 2
        and len(loads) == shards
        and np.ptp(loads) <= 0.01 * loads.mean()
    )
    assert moved_fraction <= abs(shards - 10) / max(shards, 10) * 1.02


def test_all_slot_map_versions_remain_readable(spark, tmp_path):
    docs = make_numbered_corpus(spark, map(str, range(300)))
    output_dir = str(tmp_path)
    old_map = plan_shards(docs, 3)
    old_rows = collect_by_id(write_shards(docs, old_map, output_dir))
    new_map = rebalance(
        SlotMap.load(spark, output_dir), compute_slot_bytes(docs, old_map), 4
    )
    new_rows = collect_by_id(write_shards(docs, new_map, output_dir))

    assert (SlotMap.load(spark, output_dir, 1), SlotMap.load(spark, output_dir)) == (
        old_map,
        new_map,
    )
    assert all(
        new_rows[i].virtual_slot == old_rows[i].virtual_slot
        and new_rows[i].shard in (old_rows[i].shard, 3)
        for i in old_rows
    )
    with pytest.raises(FileExistsError):
        new_map.save(spark, output_dir)


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [
        (None, None),
        (None, "é"),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (3, "long " * 1_000_000),
    ]
    docs = with_extra_columns(
        make_corpus(spark, rows),
        "shard",
        "size",
        "position",
        "_part",
        "_digest",
        "first",
    )
    stored_rows = write_shards(
        docs, plan_shards(docs, 3), str(tmp_path / "odd")
    ).collect()
    expected = [
        (doc_id, text, len((text or "").encode()) + 8, "clutter")
        for doc_id, text in rows
    ]
    assert to_multiset(
        (row.doc_id, row.text, row.size, row["_part"]) for row in stored_rows
    ) == to_multiset(expected)
    assert_contiguous_positions(stored_rows, "position")
    assert (
        write_shards(
            docs.limit(0), plan_shards(docs.limit(0), 3), str(tmp_path / "empty")
        ).collect()
        == []
    )
