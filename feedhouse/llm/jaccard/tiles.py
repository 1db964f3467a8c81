"""Distribute the T-occurrence search across tasks of bounded size.

Each record's inverted lists are sorted from shortest to longest. The first list shared by two similar
records falls in the prefix of both, so both are assigned to the group keyed by that list's leader (its
lowest member), and their link is counted only there. Within a group, each record probes an index
of the smaller records. Large groups are partitioned into tiles of one index block by one query block.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.batches import map_sorted_groups
from feedhouse.llm.jaccard.components import connected_components
from feedhouse.llm.jaccard.divide_skip import InvertedIndex
from feedhouse.llm.jaccard.similarity import Similarity, ceil_div
from feedhouse.operators.joins import skew_aware_join
from feedhouse.scratch import materialize

_GROUP_KEYS = ["leader", "size_class", "lane"]

# Up to this many index blocks, searching all tiles of a group is cheaper than pruning them.
_SMALL_GROUP_BLOCKS = 4


def search_links(
    records: DataFrame, similarity: Similarity, block_entries: int
) -> DataFrame:
    """Find all similar pairs of `records` (node, size, documents, lists) without materializing the pairs.

    Each tile returns one row per linked record: its `node`, the lowest node connected to it within
    the tile (`root`), and the number of documents `linked` to it within the tile.
    """
    return _search_groups(
        _assign_groups(records, similarity), records, similarity, block_entries
    )


def search_spanning_links(
    records: DataFrame, similarity: Similarity, block_entries: int
) -> DataFrame:
    """Find only enough links to give the same components as `search_links`. `linked` is not a valid count.

    All records in a large group first probe a single index block, which connects most of a group of
    near duplicates in linear time. Pairs within the largest resulting component cannot change the
    result, so only the remaining pairs are searched.
    """
    assignments = _assign_groups(records, similarity)
    is_query = F.col("is_query")
    large_groups = materialize(
        _groups(assignments, block_entries).filter(
            F.col("index_blocks") > _SMALL_GROUP_BLOCKS
        ),
        "large-groups",
    )
    if large_groups.isEmpty():
        return _search_groups(assignments, records, similarity, block_entries)

    sample = skew_aware_join(assignments, large_groups, _GROUP_KEYS).filter(
        is_query | (_assign_block("index_blocks") == 0)
    )
    sample_links = _search_tiles(
        sample.withColumn("index_blocks", F.lit(1)),
        records,
        similarity,
        each_link_once=False,
    )
    sample_links = materialize(sample_links, "links")

    with_roots = assignments.join(
        connected_components(sample_links.select("node", "root")), "node", "left"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "node"))
    component_sizes = (
        skew_aware_join(with_roots, large_groups, _GROUP_KEYS, "left_semi")
        .groupBy(*_GROUP_KEYS, "root")
        .count()
    )
    largest_components = component_sizes.groupBy(*_GROUP_KEYS).agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )

    # Lane 0 pairs index rows outside the largest component with all queries; lane 1 pairs those inside with queries outside.
    in_largest = F.col("root") == F.col("largest")
    lanes = (
        F.when(is_query & ~in_largest, F.lit([0, 1]))
        .when(~is_query & in_largest, F.lit([1]))
        .otherwise(F.lit([0]))
    )
    remaining = skew_aware_join(
        with_roots, largest_components, _GROUP_KEYS, "left"
    ).withColumn("lane", F.explode(lanes))
    return sample_links.union(
        _search_groups(
            remaining.select(*assignments.columns), records, similarity, block_entries
        )
    )


def _search_groups(
    assignments: DataFrame,
    records: DataFrame,
    similarity: Similarity,
    block_entries: int,
) -> DataFrame:
    with_block_counts = skew_aware_join(
        assignments, _groups(assignments, block_entries), _GROUP_KEYS
    )
    return _search_tiles(with_block_counts, records, similarity, each_link_once=True)


def _groups(assignments: DataFrame, block_entries: int) -> DataFrame:
    """Return the groups that contain a candidate pair, with their `index_blocks` and `query_blocks` counts."""

    def count_blocks(condition: Column) -> Column:
        return ceil_div(F.sum(F.when(condition, F.col("entries"))), block_entries)

    groups = assignments.groupBy(*_GROUP_KEYS).agg(
        count_blocks(~F.col("is_query")).alias("index_blocks"),
        count_blocks(F.col("is_query")).alias("query_blocks"),
        (F.min("node") < F.max("node")).alias("several"),
    )
    return groups.filter("several AND index_blocks > 0 AND query_blocks > 0").drop(
        "several"
    )


def _assign_block(count_column: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count_column))


def _search_tiles(
    assignments: DataFrame,
    records: DataFrame,
    similarity: Similarity,
    each_link_once: bool,
) -> DataFrame:
    """Replicate records to their tiles and search each tile. `assignments` must include the group's block counts."""

    def explode_blocks(count_column: str, is_own_side: Column) -> Column:
        all_blocks = F.sequence(F.lit(0), F.col(count_column) - 1)
        return F.explode(
            F.when(is_own_side, F.array(_assign_block(count_column))).otherwise(
                all_blocks
            )
        )

    tiled = (
        skew_aware_join(assignments, records, ["node"])
        .withColumn("index_block", explode_blocks("index_blocks", ~F.col("is_query")))
        .withColumn("query_block", explode_blocks("query_blocks", F.col("is_query")))
    )
    tile_keys = [*_GROUP_KEYS, "index_block", "query_block"]
    return map_sorted_groups(
        tiled.select(
            *tile_keys,
            "is_query",
            "size",
            "node",
            "documents",
            *(
                F.col("lists")[field].alias(f"{field}s")
                for field in ("list_id", "leader", "weight")
            ),
        ),
        tile_keys,
        partial(_search_tile, similarity=similarity, each_link_once=each_link_once),
        "node bigint, root bigint, linked bigint",
        order_by=["is_query", "size", "node"],
    )


def _assign_groups(records: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each record's group assignments for both the index side and the query side."""
    size = F.col("size")

    def get_size_class(record_size: Column) -> Column:
        return F.length(F.bin(record_size))

    def build_assignments(
        is_query: bool, meets_threshold: Callable[[Column], Column], min_size: Column
    ) -> DataFrame:
        return (
            records.select(
                "node",
                "size",
                F.size("lists").alias("entries"),
                _get_prefix_leaders(meets_threshold).alias("leaders"),
            )
            .withColumn("leader", F.explode("leaders"))
            .withColumn(
                "size_class",
                F.explode(F.sequence(get_size_class(min_size), get_size_class(size))),
            )
            .withColumn("lane", F.lit(0))
            .select(*_GROUP_KEYS, "node", "entries", F.lit(is_query).alias("is_query"))
        )

    index_side = build_assignments(
        False, lambda overlap: similarity.reached(overlap, size, size), size
    )
    query_side = build_assignments(
        True,
        lambda overlap: similarity.reachable(overlap, size),
        similarity.smallest_partner(size),
    )
    return index_side.unionByName(query_side)


def _get_prefix_leaders(meets_threshold: Callable[[Column], Column]) -> Column:
    """Return the distinct leaders of the prefix: the lists at which the remaining weight satisfies `meets_threshold`."""
    weights = F.col("lists.weight")

    def make_state(remaining: Column, count: Column) -> Column:
        return F.struct(remaining.alias("remaining"), count.alias("count"))

    prefix = F.aggregate(
        weights,
        make_state(
            F.aggregate(
                weights, F.lit(0).cast("bigint"), lambda total, weight: total + weight
            ),
            F.lit(0),
        ),
        lambda acc, weight: make_state(
            acc["remaining"] - weight,
            acc["count"] + meets_threshold(acc["remaining"]).cast("int"),
        ),
    )
    return F.array_distinct(F.slice("lists.leader", 1, prefix["count"]))


def _search_tile(
    batches: Iterator[pa.RecordBatch], similarity: Similarity, each_link_once: bool
) -> Iterator[tuple]:
    """Search one tile. Index rows must precede query rows, with both sides sorted by size and node.

    With `each_link_once`, skip links that will be found from the other record or in another group.
    """
    tile = pa.concat_batches(list(batches))
    num_indexed = tile["is_query"].false_count
    if num_indexed in (0, len(tile)):
        return
    sizes = tile["size"].to_pylist()
    doc_counts = tile["documents"].to_numpy()
    nodes, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
    offsets = tile["list_ids"].offsets.to_numpy()
    _, list_ids = np.unique(tile["list_ids"].flatten().to_numpy(), return_inverse=True)
    weights = tile["weights"].flatten().to_numpy()
    has_group_leader = tile["leaders"].flatten().to_numpy() == tile["leader"][0].as_py()

    record_indices = np.repeat(
        np.arange(num_indexed), np.diff(offsets[: num_indexed + 1])
    )
    index = InvertedIndex(list_ids[: len(record_indices)], record_indices, num_indexed)
    sort_keys = list(zip(sizes, node_indices.tolist()))
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)

    for query in range(num_indexed, len(tile)):
        size = sizes[query]
        query_slice = slice(offsets[query], offsets[query + 1])
        start = bisect_left(sizes, similarity.smallest_partner(size), 0, num_indexed)
        candidates = range(
            start,
            (
                bisect_left(sort_keys, sort_keys[query], 0, num_indexed)
                if each_link_once
                else num_indexed
            ),
        )
        if not candidates:
            continue
        other_group_lists = (
            list_ids[query_slice][: has_group_leader[query_slice].argmax()]
            if each_link_once
            else ()
        )
        if (
            len(other_group_lists)
            and index.holds(other_group_lists, np.arange(start, candidates.stop))
            .any(axis=0)
            .all()
        ):
            continue
        min_overlap = similarity.least_overlap(size, sizes[start])
        matches, overlaps = index.search(
            list_ids[query_slice], weights[query_slice], min_overlap, candidates
        )
        is_similar = similarity.reached(
            overlaps, size, tile["size"].to_numpy()[matches]
        )
        matches = matches[is_similar & (node_indices[matches] != node_indices[query])]
        if not len(matches):
            continue
        if each_link_once:
            prefix_length = np.count_nonzero(
                np.cumsum(weights[query_slice][::-1]) >= min_overlap
            )
            matches = matches[
                has_group_leader[query_slice][
                    index.holds(list_ids[query_slice][:prefix_length], matches).argmax(
                        axis=0
                    )
                ]
            ]

        link_counts[node_indices[query]] += doc_counts[matches].sum()
        link_counts[node_indices[matches]] += doc_counts[query]
        roots_to_merge = roots[node_indices[np.append(matches, query)]]
        if roots_to_merge.min() < roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()

    if link_counts.any():
        yield nodes[link_counts > 0], nodes[roots][link_counts > 0], link_counts[
            link_counts > 0
        ]
