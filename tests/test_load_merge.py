"""Tests for the merge semantics of each load mode."""

import random
from datetime import timedelta

import pytest

from feedhouse.frames import create_local_df
from feedhouse.operators.load_merge import (
    INSERTED_BY,
    LOAD_AT,
    merge_batches,
    count_merge_effects,
    merge_history,
)
from feedhouse.operators.tracking import Mode
from tests import bruteforce
from tests.feeds import T0, T1, T2, TRACKED_SCHEMA
from tests.support import to_multiset

BATCH_SCHEMA = f"k bigint, v string, {LOAD_AT} timestamp_ntz"

STORED_ROWS = {
    1: ("a", True, T0, None),
    2: ("b", True, T0, None),
    3: ("c", False, T0, T1),
    4: ("d", False, T0, T1),
    5: ("e", True, T0, None),
    6: ("f", True, T0, None),
    7: (None, True, T0, None),
    None: ("n", True, T0, None),
}
INCOMING_ROWS = {1: "a", 2: "B", 3: "C", 4: "d", 6: None, 7: None, 8: "h", None: "n"}


@pytest.mark.parametrize("single_load", [True, False])
@pytest.mark.parametrize(
    ("mode", "closed_with", "inserted"),
    [
        (Mode.FULL, {2: "B", 3: "C", 6: None}, [8, None]),
        (Mode.INCREMENTAL, {2: "B", 6: None}, [8, None]),
        (Mode.BULK, {1: "a", 2: "b", 6: "f", 7: None}, [8, None]),
        (Mode.HISTORY, {2: "b", 6: "f"}, [2, 3, 4, 6, 8, None]),
    ],
)
def test_each_mode_closes_and_inserts_expected_rows(
    spark, mode, closed_with, inserted, single_load
):
    target_df = create_local_df(
        spark, [(k, *row) for k, row in STORED_ROWS.items()], TRACKED_SCHEMA
    )
    batch_df = create_local_df(
        spark, [(k, v, T2) for k, v in INCOMING_ROWS.items()], BATCH_SCHEMA
    )
    if mode is Mode.HISTORY:
        merged_df = merge_history(target_df, batch_df, ["k"], single_load=single_load)
    else:
        merged_df = merge_batches(
            target_df, [(mode, batch_df)], ["k"], single_load=single_load
        )

    expected_existing = {
        **STORED_ROWS,
        **{k: (v, False, T0, T2) for k, v in closed_with.items()},
    }
    expected_inserts = [(k, INCOMING_ROWS[k], True, T2, None, 0) for k in inserted]
    assert to_multiset(merged_df) == to_multiset(
        [(k, *row, None) for k, row in expected_existing.items()] + expected_inserts
    )
    preview_counts = count_merge_effects(target_df, batch_df, ["k"], mode).first()
    assert preview_counts == (len(INCOMING_ROWS) - len(inserted), len(closed_with))


@pytest.mark.parametrize(
    "modes", [[Mode.INCREMENTAL, Mode.BULK, Mode.FULL], [Mode.HISTORY]]
)
def test_single_pass_backlog_merge_matches_sequential_loads(spark, modes):
    rng = random.Random(5)
    keys = [None, *range(300)]
    values = [None, "a", "b"]
    target_rows = [
        (
            rng.choice(keys[:200]),
            rng.choice(values),
            rng.choice([True, True, False, None]),
            T0,
            None,
        )
        for _ in range(400)
    ]
    expected_rows = [
        dict(zip(["k", "v", *bruteforce.TRACKING_COLUMNS], row)) for row in target_rows
    ]
    rows_by_mode = {mode: [] for mode in modes}
    for load_at in (T1 + timedelta(hours=hour) for hour in range(6)):
        for mode in modes:
            batch = [
                {"k": k, "v": rng.choice(values)} for k in {None, *rng.sample(keys, 70)}
            ]
            bruteforce.merge(expected_rows, batch, ["k"], mode.value, load_at)
            rows_by_mode[mode] += [(*row.values(), load_at) for row in batch]

    target_df = create_local_df(spark, target_rows, TRACKED_SCHEMA)
    batches = [
        (mode, create_local_df(spark, rows_by_mode[mode], BATCH_SCHEMA))
        for mode in modes
    ]
    if modes == [Mode.HISTORY]:
        merged_df = merge_history(target_df, batches[0][1], ["k"])
    else:
        merged_df = merge_batches(target_df, batches, ["k"])
    assert to_multiset(merged_df.drop(INSERTED_BY)) == to_multiset(
        row.values() for row in expected_rows
    )
