"""Prefix filtering: cheaply prune documents that cannot be similar to any non-identical text.

Sort shingles by hash. If two sets share T shingles and the last T - k are removed from each, the
remaining prefixes still share k. A set whose prefix shares too few shingles with all other prefixes
combined therefore has no match. Only prefixes are shuffled: under 30% of the shingles at a threshold of 0.8.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.llm.batches import map_sorted_groups, slices
from feedhouse.llm.jaccard.similarity import Similarity, ceil_div

# k is the minimum overlap divided by this. A larger k shuffles more data but tolerates more shared boilerplate.
_MARGIN_DIVISOR = 10

# Shingles are hash-partitioned into enough buckets to keep each below this size.
_BUCKET_SHINGLES = 1_500_000

# Sentinel owner for a shingle that occurs in more than one set.
_MULTIPLE_OWNERS = 0

_PACKED_SCHEMA = "bucket bigint, keys binary, values binary"


def head_size(size: int | Column, similarity: Similarity) -> int | Column:
    """Return the prefix length, in shingles, for a set of the given size."""
    return size - similarity.smallest_partner(size) + _prefix_margin(size, similarity)


def flag_candidate_sets(
    sets: DataFrame, prefixes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add a `hopeful` flag to the distinct `sets`, using all documents' `prefixes`. Unflagged sets cannot match."""
    size = F.col("size")
    owner = F.xxhash64("fingerprint").alias("owner")
    total_shingles = prefixes.agg(F.sum(head_size(size, similarity))).first()[0] or 0
    buckets = 1 + total_shingles // _BUCKET_SHINGLES
    bucketed = prefixes.select(owner, "shingles").mapInArrow(
        partial(_bucket_shingles, buckets=buckets), _PACKED_SCHEMA
    )
    partial_counts = map_sorted_groups(
        bucketed,
        ["bucket"],
        partial(_count_exclusive_shingles, buckets=buckets),
        _PACKED_SCHEMA,
    )
    exclusive_counts = map_sorted_groups(
        partial_counts, ["bucket"], _sum_counts, "owner bigint, private bigint"
    )

    shared_count = head_size(size, similarity) - F.coalesce("private", F.lit(0))
    # If two sets collide on the 64-bit owner hash, their counts are combined, so neither can be pruned.
    has_collision = F.count("*").over(Window.partitionBy("owner")) > 1
    is_candidate = (
        shared_count >= _prefix_margin(similarity.smallest_partner(size), similarity)
    ) | has_collision
    return (
        sets.select("*", owner)
        .join(exclusive_counts, "owner", "left")
        .select(*sets.columns, is_candidate.alias("hopeful"))
    )


def _prefix_margin(size: int | Column, similarity: Similarity) -> int | Column:
    return ceil_div(similarity.smallest_partner(size), _MARGIN_DIVISOR)


def _bucket_shingles(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack prefix shingles by bucket, deduplicating within each slice so that frequent shingles cause no skew."""
    for prefixes in (batch_slice for batch in batches for batch_slice in slices(batch)):
        shingles = prefixes["shingles"].flatten().to_numpy()
        owners = np.repeat(
            prefixes["owner"].to_numpy(),
            prefixes["shingles"].value_lengths().to_numpy(),
        )
        indices, resolved_owners = _find_shingle_owners(shingles, owners)
        owners[indices] = resolved_owners
        # Restoring the original order keeps each owner's shingles contiguous, which compresses well.
        indices.sort()
        yield pa.record_batch(
            _pack_buckets(shingles[indices], owners[indices], buckets),
            ["bucket", "keys", "values"],
        )


def _count_exclusive_shingles(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[list]:
    """Count the shingles exclusive to each owner in one bucket. Emits at most one count per shingle."""
    _, owners = _find_shingle_owners(*_unpack_bucket(batches))
    yield _pack_buckets(
        *np.unique(owners[owners != _MULTIPLE_OWNERS], return_counts=True), buckets
    )


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    owners, counts = _unpack_bucket(batches)
    unique_owners, inverse_indices = np.unique(owners, return_inverse=True)
    yield unique_owners, np.bincount(inverse_indices, counts).astype(np.int64)


def _pack_buckets(keys: np.ndarray, values: np.ndarray, buckets: int) -> list[pa.Array]:
    """Partition 64-bit integer key-value pairs by key into one `_PACKED_SCHEMA` row per bucket."""
    order = np.argsort(bucket_ids := keys % buckets, kind="stable")
    starts = np.flatnonzero(np.diff(bucket_ids[order], prepend=-1))
    offsets = pa.py_buffer(
        np.append(starts, len(keys)).astype(np.int32) * keys.itemsize
    )
    column_buffers = (
        [None, offsets, pa.py_buffer(array[order])] for array in (keys, values)
    )
    return [
        pa.array(bucket_ids[order[starts]]),
        *(pa.Array.from_buffers(pa.binary(), len(starts), c) for c in column_buffers),
    ]


def _unpack_bucket(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    bucket = pa.Table.from_batches(batches)
    return [
        np.frombuffer(b"".join(bucket[name].to_pylist()), np.int64)
        for name in ("keys", "values")
    ]


def _find_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct shingle, and its owner or `_MULTIPLE_OWNERS`."""
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    starts = np.flatnonzero(np.diff(shingles, prepend=~shingles[:1]))
    min_owners = np.minimum.reduceat(owners, starts)
    max_owners = np.maximum.reduceat(owners, starts)
    return order[starts], np.where(
        min_owners == max_owners, min_owners, _MULTIPLE_OWNERS
    )
