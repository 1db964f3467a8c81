"""Tests that time-ordered operators return the same results regardless of partitioning."""

import random
from datetime import timedelta
from itertools import groupby

import pytest

from feedhouse.frames import create_local_df
from feedhouse.operators import ordered
from tests.feeds import T0
from tests.support import to_multiset, settings

SCHEMA = "k int, time timestamp_ntz, id int, v string"
ORDER_COLUMNS = ["time", "id"]


@pytest.fixture(params=["whole keys", "by sort"], autouse=True)
def slicing(request, spark, monkeypatch):
    if request.param == "by sort":
        monkeypatch.setattr(ordered, "MAX_WINDOW_ROWS", 50)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def rows() -> list[tuple]:
    """Return sorted rows with long and short runs of equal values. A third share the same key and timestamp."""
    rng = random.Random(1)
    sort_keys = [
        (rng.randrange(3), T0 + timedelta(minutes=rng.randrange(900)))
        for _ in range(600)
    ]
    result, value = [], None
    for row_id, sort_key in enumerate(sorted([*sort_keys, *[(1, T0)] * 300, (9, T0)])):
        if rng.random() < (0.5 if row_id % 300 < 60 else 0.005):
            value = rng.choice([None, "a", "b"])
        result.append((*sort_key, row_id, value))
    return result


def test_with_lag_adds_previous_value_per_key(spark, rows):
    result_df = ordered.with_lag(
        create_local_df(spark, reversed(rows), SCHEMA),
        ["k"],
        ORDER_COLUMNS,
        "id",
        "before",
    )
    expected = [
        (*row, i - 1 if i and rows[i - 1][0] == row[0] else None)
        for i, row in enumerate(rows)
    ]
    assert to_multiset(result_df) == to_multiset(expected)


def test_collapse_runs_merges_runs_across_partitions(spark, rows):
    expected = []
    for (key, value), run in groupby(rows, key=lambda row: (row[0], row[3])):
        ids = [row[2] for row in run]
        later_ids = [row[2] for row in rows[ids[-1] + 1 :] if row[0] == key]
        expected.append(
            (key, value, len(ids), ids[0], ids[-1], min(later_ids, default=None))
        )

    runs_df = ordered.collapse_runs(
        create_local_df(spark, reversed(rows), SCHEMA), ["k"], ORDER_COLUMNS, ["v"]
    )
    result_df = runs_df.selectExpr(
        "k", "v", "_run.length", "_run.first.id", "_run.last.id", "_run.next.id"
    )
    assert to_multiset(result_df) == to_multiset(expected)
