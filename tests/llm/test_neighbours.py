"""The block matrix join against a full ranking in double precision."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from feedhouse.frames import create_local_df
from feedhouse.llm import jobs
from feedhouse.llm.neighbours import find_nearest_neighbours
from tests.llm.support import with_extra_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    expected = []
    for query_id, query in queries:
        scored = [
            (-np.cumsum(np.multiply(query, vector))[-1], vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id and len(vector) == len(query)
        ]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(expected)


def found(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("block_values", [1 << 18, 600])
def test_quantisation_preserves_exact_top_k(spark, block_values):
    rng = np.random.default_rng(1)
    mixed_magnitudes = rng.normal(size=(300, 16)) * 10.0 ** rng.integers(
        -3, 2, size=(300, 1)
    )
    within_quantisation_step = 20 + rng.normal(size=(150, 16)) * 1e-3
    one_large_component = rng.normal(size=(150, 16)) * np.array([500, *[1] * 15])
    duplicates = np.tile(rng.normal(size=16) * 300, (300, 1))
    vectors = rng.permutation(
        np.vstack(
            [
                mixed_magnitudes,
                within_quantisation_step,
                one_large_component,
                duplicates,
            ]
        )
    )
    rows = list(enumerate(vectors.tolist()))
    df = create_local_df(spark, rows, VECTOR_SCHEMA)
    result = find_nearest_neighbours(
        df.filter("vec_id % 10 = 0"), df, 7, block_values=block_values
    )
    assert found(result) == brute_force_top_k(rows[::10], rows, 7)


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (-3, [-1.0, 3e38]),
        (4, [1e-40, 0.0]),
        (5, [1.0]),
    ]
    valid_rows += [(6, [0.5] * 5000), (7, [-0.25] * 5000)]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    df = with_extra_columns(
        create_local_df(spark, rows, VECTOR_SCHEMA), "score", "rank", "block", "id"
    )
    assert found(
        find_nearest_neighbours(df, df, 20, block_values=2)
    ) == brute_force_top_k(valid_rows, valid_rows, 20)
    assert found(find_nearest_neighbours(df, df.limit(0), 3)) == []
    assert found(find_nearest_neighbours(df.limit(0), df, 3)) == []


def test_job_has_full_recall(spark, tables):
    embeddings = pq.read_table(f"{tables}/embeddings.parquet").to_pydict()
    rows = list(zip(embeddings["vec_id"], embeddings["embedding"]))
    queries = [row for row in rows if row[0] % 20 == 0]
    assert found(jobs.embedding_neighbours(spark, tables)) == brute_force_top_k(
        queries, rows, 20
    )
