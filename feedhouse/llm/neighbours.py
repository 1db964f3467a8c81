"""Nearest-neighbour search by inner product, using a block matrix join on int8-quantized vectors.

Queries and candidates are packed into blocks of int8 codes. Each task multiplies one query block
by a stripe of candidate blocks. The quantization error has a known bound, so only pairs that could
still be in a query's top k are rescored from the original vectors. A heap per query tracks the
top k within a stripe, and a second heap merges the stripes. No true neighbour is missed.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.batches import map_sorted_groups, lengths_to_offsets
from feedhouse.llm.columns import column
from feedhouse.scratch import materialize

_BLOCK_SCHEMA = "dimensions int, block int, ids array<bigint>, codes binary, scales array<double>, vectors binary"

# Inner products of codes are integers, which float32 represents exactly up to this many dimensions.
_MAX_EXACT_FLOAT32_DIMENSIONS = 2**24 // 127**2

# Added to the relative error bound to cover rounding when computing the bound itself.
_ROUNDING_TOLERANCE = 1e-9

# Number of elements in one intermediate matrix.
_TILE_CELLS = 1 << 20


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    block_values: int = 1 << 18,
    stripe_blocks: int = 4,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product: `query_id`, `rank`, the id and `score`.

    Scores are summed in double precision from the first component to the last, and ties go to the
    smaller id. With `skip_own_id`, candidates with the query's id are excluded. A block holds about
    `block_values` components and a stripe about `stripe_blocks` blocks; neither affects the result.

    Ids are integers. Rows are dropped if their id or vector is null, or the vector is empty, zero,
    or contains a null or non-finite value. Only vectors of the same dimension are compared. A query with
    fewer than `k` candidates returns them all, so an empty table yields no rows. Neither queries nor
    candidates are deduplicated. Other columns are ignored.
    """
    if min(k, block_values, stripe_blocks) < 1:
        raise ValueError("k, block_values and stripe_blocks must be positive.")
    query_blocks, num_query_blocks = _build_vector_blocks(
        _filter_valid_vectors(queries, id_column, vector_column), block_values
    )
    candidate_blocks, num_candidate_blocks = _build_vector_blocks(
        _filter_valid_vectors(candidates, id_column, vector_column), block_values
    )

    def explode_range(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), count - 1))

    num_stripes = F.ceil(num_candidate_blocks / stripe_blocks).cast("int")
    block = F.col("block")
    query_columns = {
        "is_candidate": F.lit(False),
        "query_block": block,
        "stripe": explode_range(num_stripes),
    }
    candidate_columns = {
        "is_candidate": F.lit(True),
        "query_block": explode_range(num_query_blocks),
        "stripe": block % num_stripes,
    }
    stripe_top_k = map_sorted_groups(
        query_blocks.withColumns(query_columns).unionByName(
            candidate_blocks.withColumns(candidate_columns)
        ),
        ["dimensions", "query_block", "stripe"],
        partial(_search_stripe, k=k, skip_own_id=skip_own_id),
        "dimensions int, query_block int, place int, query_id bigint, ids array<bigint>, scores array<double>",
        order_by=["is_candidate"],
    )
    merged = map_sorted_groups(
        stripe_top_k,
        ["dimensions", "query_block", "place"],
        partial(_merge_stripes, k=k),
        "query_id bigint, rank int, id bigint, score double",
    )
    return merged.toDF("query_id", "rank", id_column, "score")


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vector = column(vector_column).cast("array<double>")
    projected = rows.select(
        column(id_column).cast("bigint").alias("id"), vector.alias("vector")
    )
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    valid_rows = projected.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return valid_rows.withColumn("dimensions", F.size("vector"))


def _build_vector_blocks(
    rows: DataFrame, block_values: int
) -> tuple[DataFrame, Column]:
    """Pack vectors into one row per block. Also return the number of blocks for a row's `dimensions`.

    Blocks are materialized so that a query's position in its block is stable across tasks and retries.
    """
    vector_counts = rows.groupBy("dimensions").count().collect()
    block_counts = [
        (dimensions, -(-count * dimensions // max(dimensions, block_values)))
        for dimensions, count in vector_counts
    ]
    num_blocks = F.try_element_at(
        F.create_map(*map(F.lit, chain(*block_counts))).cast("map<int, int>"),
        "dimensions",
    )
    bucketed = rows.withColumn(
        "block", F.pmod(F.xxhash64("id", "vector", F.spark_partition_id()), num_blocks)
    )
    return (
        materialize(
            map_sorted_groups(
                bucketed, ["dimensions", "block"], _pack_block, _BLOCK_SCHEMA
            ),
            "vectors",
        ),
        num_blocks,
    )


def _pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    rows = pa.concat_batches(list(batches))
    vectors = rows["vector"].flatten().to_numpy().reshape(len(rows), -1)
    scales = np.maximum(np.abs(vectors).max(axis=1) / 127, np.finfo(float).tiny)
    codes = np.rint(vectors / scales[:, None]).astype(np.int8)
    with np.errstate(over="ignore"):
        vectors_f32 = vectors.astype(np.float32)
    vector_bytes = (
        vectors_f32 if np.array_equal(vectors_f32, vectors) else vectors
    ).tobytes()
    ids = rows["id"].to_numpy()
    yield rows["dimensions"][:1], rows["block"][:1], [ids], [codes.tobytes()], [
        scales
    ], [vector_bytes]


@dataclass(frozen=True)
class _Block:
    """Vectors and their quantized codes. `lengths` and `errors` are the unscaled norms of the codes and quantization errors."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    lengths: np.ndarray
    errors: np.ndarray

    @classmethod
    def unpack(cls, row: pa.RecordBatch) -> "_Block":
        ids = row["ids"].flatten().to_numpy()
        scales = row["scales"].flatten().to_numpy()
        codes = np.frombuffer(row["codes"][0].as_buffer(), np.int8).reshape(
            len(ids), -1
        )
        vector_buffer = row["vectors"][0].as_buffer()
        vectors = (
            np.frombuffer(vector_buffer, f"f{vector_buffer.size // codes.size}")
            .reshape(codes.shape)
            .astype(float)
        )
        code_norms = np.linalg.norm(codes, axis=1)
        error_norms = np.linalg.norm(vectors / scales[:, None] - codes, axis=1)
        float_codes = codes.astype(
            np.float32 if codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMENSIONS else float
        )
        return cls(
            ids,
            vectors,
            float_codes,
            scales,
            code_norms,
            error_norms + _ROUNDING_TOLERANCE * code_norms,
        )

    def __getitem__(self, rows: slice) -> "_Block":
        return _Block(*(values[rows] for values in vars(self).values()))


def _search_stripe(
    batches: Iterator[pa.RecordBatch], k: int, skip_own_id: bool
) -> Iterator[tuple]:
    """Find each query's top `k` in a stripe. The input is one query block followed by the candidate blocks."""
    rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
    if (first_row := next(rows))["is_candidate"][0].as_py():
        return
    queries = _Block.unpack(first_row)
    # Entries are (score, -id), so the root of each min-heap is its worst candidate.
    heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
    for candidates in map(_Block.unpack, rows):
        step = max(1, _TILE_CELLS // len(candidates.ids))
        for start in range(0, len(heaps), step):
            query_slice = slice(start, start + step)
            _search_tile(
                queries[query_slice], candidates, heaps[query_slice], k, skip_own_id
            )

    offsets = lengths_to_offsets([len(heap) for heap in heaps]).astype(np.int32)
    yield (
        pa.repeat(first_row["dimensions"][0], len(heaps)),
        pa.repeat(first_row["query_block"][0], len(heaps)),
        np.arange(len(heaps)),
        queries.ids,
        pa.ListArray.from_arrays(
            offsets, pa.array([-neg_id for _, neg_id in chain(*heaps)], pa.int64())
        ),
        pa.ListArray.from_arrays(
            offsets, pa.array([score for score, _ in chain(*heaps)], pa.float64())
        ),
    )


def _search_tile(
    queries: _Block, candidates: _Block, heaps: list[list], k: int, skip_own_id: bool
) -> None:
    products = queries.codes @ candidates.codes.T
    # With q = a + e and c = b + f, q.c - a.b = e.(b + f) + a.f, which is bounded by Cauchy-Schwarz.
    error_bounds = np.outer(
        queries.errors, candidates.lengths + candidates.errors
    ) + np.outer(queries.lengths, candidates.errors)
    scales = np.outer(queries.scales, candidates.scales)
    is_eligible = (queries.ids[:, None] != candidates.ids) | (not skip_own_id)

    thresholds = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    if len(candidates.ids) >= k and np.isinf(thresholds).any():
        lower_bounds = np.where(
            is_eligible, (products - error_bounds) * scales, -np.inf
        )
        thresholds = np.maximum(
            thresholds, np.partition(lower_bounds, -k, axis=1)[:, -k]
        )
    rows, columns = np.nonzero(
        is_eligible & ~((products + error_bounds) * scales < thresholds[:, None])
    )

    scores = np.zeros(len(rows))
    for query_values, candidate_values in zip(queries.vectors.T, candidates.vectors.T):
        scores += query_values[rows] * candidate_values[columns]
    order = np.lexsort((candidates.ids[columns], -scores, rows))
    top_k = order[np.arange(len(rows)) - rows.searchsorted(rows) < k]
    for row, score, candidate_id in zip(
        rows[top_k].tolist(),
        scores[top_k].tolist(),
        candidates.ids[columns[top_k]].tolist(),
    ):
        (heapq.heappush if len(heaps[row]) < k else heapq.heappushpop)(
            heaps[row], (score, -candidate_id)
        )


def _merge_stripes(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[tuple]:
    """Merge one query's per-stripe results into its overall top `k`."""
    top_k: list[tuple[float, int]] = []
    for batch in batches:
        candidates = zip(
            (-batch["scores"].flatten().to_numpy()).tolist(),
            batch["ids"].flatten().to_numpy().tolist(),
        )
        top_k = heapq.nsmallest(k, chain(top_k, candidates))
    if top_k:
        query_ids = pa.repeat(batch["query_id"][0], len(top_k))
        yield query_ids, range(1, len(top_k) + 1), [
            candidate_id for _, candidate_id in top_k
        ], [-neg_score for neg_score, _ in top_k]
