"""Shard records by fixed virtual slots: a record's slot never changes, only the slot-to-shard map does.

A record's slot is a hash of its text, so identical texts share a shard. Slots that were too large for
one shard when the initial map was built are salted (`spread`): their records are rehashed with their id.
"""

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedhouse.llm.columns import column, text_of, get_unique_column_name
from feedhouse.operators.joins import MAX_BROADCAST_KEYS
from feedhouse.operators.sequence import skew_aware_sort
from feedhouse.scratch import materialize
from feedhouse.storage.filesystem import FileSystem, escape_glob

# Bytes counted for each record's id, in addition to its text.
RECORD_OVERHEAD = 8


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard assignment: slot i belongs to shard `owners[i]`."""

    version: int
    shards: int
    owners: tuple[int, ...]
    spread: tuple[int, ...] = ()
    id_column: str = "doc_id"
    text_column: str = "text"

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save this version. Versions are never overwritten, so one of two concurrent updates fails."""
        FileSystem(spark, folder).create_text(
            f"{folder}/maps/{self.version:08}.json", json.dumps(asdict(self))
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "SlotMap":
        """Load a saved version, defaulting to the latest."""
        fs = FileSystem(spark, folder)
        file_name = fs.last_name(
            f"{escape_glob(folder)}/maps/{'*' if version is None else f'{version:08}'}.json"
        )
        if file_name is None:
            raise FileNotFoundError(f"{folder} holds no such slot map.")
        fields = json.loads(fs.read_text(f"{folder}/maps/{file_name}"))
        return cls(
            **fields
            | {"owners": tuple(fields["owners"]), "spread": tuple(fields["spread"])}
        )


def plan_shards(
    docs: DataFrame,
    shards: int,
    *,
    slots: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SlotMap:
    """Build the initial slot map by greedily assigning each slot, largest first, to the least-loaded shard.

    Shard sizes differ by at most one slot's bytes. Only one total per slot is collected to the driver. Ties
    go to the lower index. Empty slots (all slots, if the input is empty) are assigned round-robin.
    """
    if not 0 < shards <= slots:
        raise ValueError(f"There must be between 1 and {slots} shards.")
    slot_map = SlotMap(
        1,
        shards,
        tuple(slot % shards for slot in range(slots)),
        (),
        id_column,
        text_column,
    )
    weights = compute_slot_bytes(docs, slot_map)
    if skewed_slots := tuple(np.flatnonzero(weights * shards > weights.sum()).tolist()):
        slot_map = replace(slot_map, spread=skewed_slots)
        weights = compute_slot_bytes(docs, slot_map)
    return replace(
        slot_map,
        owners=tuple(
            _allocate_unassigned_slots(np.full(slots, -1), weights, shards).tolist()
        ),
    )


def rebalance(
    slot_map: SlotMap,
    weights: Sequence[int],
    shards: int | None = None,
    tolerance: float = 0.01,
) -> SlotMap:
    """Return the next map version for new `compute_slot_bytes` weights or a new shard count, moving few slots.

    Slots move from the most-loaded shard to the least-loaded until their loads differ by at most
    `tolerance` times the mean, or no move would reduce the difference.
    """
    shards = slot_map.shards if shards is None else shards
    weights = np.asarray(weights, np.int64)
    if not 0 < shards <= len(slot_map.owners):
        raise ValueError(f"There must be between 1 and {len(slot_map.owners)} shards.")
    owners = np.array(slot_map.owners)
    owners = _allocate_unassigned_slots(
        np.where(owners < shards, owners, -1), weights, shards
    )
    loads = np.bincount(owners, weights, shards)
    mean_load = weights.sum() / shards
    eligible_sources = np.ones(shards, bool)
    while eligible_sources.any():
        source_shard = np.where(eligible_sources, loads, -1).argmax()
        target_shard = loads.argmin()
        imbalance = loads[source_shard] - loads[target_shard]
        if imbalance <= tolerance * mean_load:
            break
        movable_slots = np.flatnonzero(
            (owners == source_shard) & (weights > 0) & (weights < imbalance)
        )
        if not len(movable_slots):
            eligible_sources[source_shard] = False
            continue
        slot = movable_slots[np.abs(2 * weights[movable_slots] - imbalance).argmin()]
        owners[slot] = target_shard
        loads[[source_shard, target_shard]] += -weights[slot], weights[slot]
    return replace(
        slot_map,
        version=slot_map.version + 1,
        shards=shards,
        owners=tuple(owners.tolist()),
    )


def compute_slot_bytes(docs: DataFrame, slot_map: SlotMap) -> np.ndarray:
    """Return the total size in bytes of the records in each slot."""
    weights = np.zeros(len(slot_map.owners), np.int64)
    for slot, size in (
        assign_shards(docs, slot_map)
        .groupBy("virtual_slot")
        .agg(F.sum("size"))
        .collect()
    ):
        weights[slot] = size
    return weights


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each record's `size` in bytes, `virtual_slot` and `shard`, without a shuffle.

    Null texts are treated as empty, null ids are hashed like any other, and texts are never truncated.
    Duplicate rows are retained and share a slot, and empty input returns no rows. Existing columns
    with those three names are replaced; all other columns are preserved.
    """
    text = text_of(slot_map.text_column)
    num_slots = F.lit(len(slot_map.owners))
    digest = F.col(digest_col := get_unique_column_name(docs, "digest"))
    text_slot = F.pmod(digest, num_slots)
    salted_slot = F.pmod(F.xxhash64(column(slot_map.id_column), digest), num_slots)
    slot = (
        F.when(text_slot.isin(*slot_map.spread), salted_slot)
        .otherwise(text_slot)
        .cast("int")
    )
    owners = F.from_json(F.lit(json.dumps(slot_map.owners)), "array<int>")
    size = (
        F.coalesce(F.octet_length(column(slot_map.text_column)), F.lit(0)).cast(
            "bigint"
        )
        + RECORD_OVERHEAD
    )
    new_columns = {"size": size, "virtual_slot": slot, "shard": owners[slot]}
    return (
        docs.withColumn(digest_col, F.xxhash64(text))
        .withColumns(new_columns)
        .drop(digest_col)
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, folder: str) -> DataFrame:
    """Write records as Parquet to `<folder>/v<version>/shard=<n>`, save the map, and read the records back.

    Each shard is sorted by slot and id, and the number of tasks writing it scales with its size. The
    result has the columns of `assign_shards` plus `position`, the zero-based row number within a shard.
    """
    spark = docs.sparkSession
    path = f"{folder}/v{slot_map.version}"
    sorted_df = skew_aware_sort(
        assign_shards(docs, slot_map), ["shard", "virtual_slot", slot_map.id_column]
    )
    partition_col = get_unique_column_name(sorted_df, "part")
    row_id_col = get_unique_column_name(sorted_df, "place")
    indexed_df = sorted_df.withColumns(
        {
            partition_col: F.spark_partition_id(),
            row_id_col: F.monotonically_increasing_id(),
        }
    )
    indexed_df.write.partitionBy("shard").parquet(path)
    slot_map.save(spark, folder)

    stored_df = spark.read.schema(indexed_df.schema).parquet(path)
    runs_df = stored_df.groupBy("shard", partition_col).agg(
        F.min(row_id_col).alias("first"), F.count("*").alias("records")
    )
    prior_rows = F.sum("records").over(
        Window.partitionBy("shard").orderBy(partition_col)
    ) - F.col("records")
    offset_col = get_unique_column_name(stored_df, "shift")
    offsets_df = materialize(
        runs_df.select(
            "shard", partition_col, (prior_rows - F.col("first")).alias(offset_col)
        ),
        "shard-runs",
    )
    if offsets_df.count() <= MAX_BROADCAST_KEYS:
        offsets_df = F.broadcast(offsets_df)
    result_df = stored_df.join(offsets_df, ["shard", partition_col]).withColumn(
        "position", F.col(row_id_col) + F.col(offset_col)
    )
    return result_df.drop(partition_col, row_id_col, offset_col)


def _allocate_unassigned_slots(
    owners: np.ndarray, weights: np.ndarray, shards: int
) -> np.ndarray:
    """Assign a shard to each slot whose owner is -1."""
    unassigned = owners < 0
    loads = np.bincount(owners[~unassigned], weights[~unassigned], shards)
    load_heap = sorted((load, shard) for shard, load in enumerate(loads.tolist()))
    owners = np.where(unassigned, np.arange(len(owners)) % shards, owners)
    for slot in sorted(
        np.flatnonzero(unassigned & (weights > 0)), key=lambda slot: -weights[slot]
    ):
        load, owners[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + weights[slot], owners[slot]))
    return owners
