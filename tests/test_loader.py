"""Test loader failures, restarts and logging with files on disk. The corrupt files are synthetic."""

from datetime import timedelta

import pytest

from feedhouse.frames import create_local_df
from feedhouse.functions.declared_types import declare_columns
from feedhouse.ingest.backfill import backfill
from feedhouse.ingest.destination import NO_ROWS_ERROR, add_tracking
from feedhouse.ingest.load_log import LoadLog
from feedhouse.ingest.loader import Loader, run_feeds, create_scheduled_loader
from feedhouse.ingest.loads import Load, incremental_provider, full_load_provider
from feedhouse.ingest.preview import preview_feeds
from feedhouse.operators import joins
from feedhouse.operators.tracking import Mode, with_tracking
from feedhouse.storage.warehouse import RAW
from tests.feeds import GZIP_FORMAT, T0, T1, T2, T3, TRACKED_SCHEMA, deliver, make_feed
from tests.support import to_multiset, unreadable


def summarize_outcomes(outcomes) -> list[tuple]:
    return [
        (outcome.status, outcome.source_count, outcome.destination_count)
        for outcome in outcomes
    ]


def read_load_log(warehouse, *columns: str) -> list[tuple]:
    return sorted(
        to_multiset(
            LoadLog(warehouse).rows().select("data_ingestion_log_id", *columns)
        ).elements()
    )


def test_failed_feeds_write_no_data_and_do_not_block_others(warehouse, stage, landing):
    deliver(landing, "feed1/a.csv", "1,a\nx,b\n")
    deliver(landing, "feed2/a.csv.gz", "1,a\n")
    (landing / "feed2/b.csv.gz").write_bytes(b"not gzip at all")
    feeds = [
        make_feed(1, Mode.APPEND),
        make_feed(2, format_name=GZIP_FORMAT),
        make_feed(3, Mode.INCREMENTAL),
        make_feed(4, stage_name="ELSEWHERE"),
        make_feed(5, destination_path=None),
        make_feed(6, source_path="feed1/"),
        make_feed(
            7,
            destination_path="raw.t6",
            columns=declare_columns(k="INT", other="STRING"),
        ),
        make_feed(8, destination_path="raw.t6"),
    ]
    outcomes = run_feeds(warehouse, stage, T1, feeds)

    failed = ("FAILED", 0, 0)
    assert summarize_outcomes(outcomes) == [
        *[failed] * 5,
        ("SUCCESS", 1, 1),
        failed,
        ("SUCCESS", 0, 1),
    ]
    assert "b.csv.gz" in outcomes[1].error and outcomes[2].error == NO_ROWS_ERROR
    assert warehouse.table_names(RAW) == ["t6"]
    assert read_load_log(warehouse, "data_ingestion_id", "load_start_time") == [
        (i, i, T1) for i in range(1, 9)
    ]
    assert read_load_log(warehouse, "load_end_time")[5][1] > T1


def test_run_interrupted_before_logging_resumes_idempotently(warehouse, stage, landing):
    deliver(landing, "feed1/a.csv", "1,a\n")
    feed = make_feed(1, Mode.APPEND)
    create_scheduled_loader(warehouse).apply(
        [Load.timed(feed, T1)], full_load_provider(stage.records)
    )

    assert summarize_outcomes(run_feeds(warehouse.reopened(), stage, T1, [feed])) == [
        ("SUCCESS", 1, 1)
    ]
    assert run_feeds(warehouse.reopened(), stage, T1, [feed]) == []
    assert (warehouse.raw("t1").count(), read_load_log(warehouse)) == (1, [(1,)])


def test_next_run_logs_loads_committed_by_interrupted_run(warehouse, stage, landing):
    deliver(landing, "feed1/a.csv", "1,a\n")
    feed = make_feed(1, Mode.APPEND)
    create_scheduled_loader(warehouse).apply(
        [Load.timed(feed, T1)], full_load_provider(stage.records)
    )
    run_feeds(warehouse.reopened(), stage, T2, [feed])
    assert read_load_log(warehouse, "load_start_time", "destination_count") == [
        (1, T1, 1),
        (2, T2, 2),
    ]


def test_read_once_loader_raises_on_transient_storage_error(
    warehouse, stage, landing, tmp_path
):
    deliver(landing, "feed1/a.csv", "1,a\n")
    run_feeds(warehouse, stage, T0, [make_feed()])
    loads = [Load.timed(make_feed(), T1)]
    provider = full_load_provider(stage.records)

    data_file = next(tmp_path.glob("warehouse/dev/raw/t1/*/part-*"))
    content = data_file.read_bytes()
    data_file.write_bytes(content[:20])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        Loader(warehouse, "once").run(loads, provider)
    data_file.write_bytes(content)
    assert summarize_outcomes(Loader(warehouse, "once").run(loads, provider)) == [
        ("SUCCESS", 1, 1)
    ]


@pytest.mark.parametrize(
    "file_format", [GZIP_FORMAT, GZIP_FORMAT.replace("_WO_", "_WITH_")]
)
def test_corrupt_source_file_fails_load_without_raising(
    warehouse, stage, landing, file_format
):
    deliver(landing, "feed1/a.csv.gz", "1,a\n" * 500)
    corrupt_file = landing / "feed1/a.csv.gz"
    corrupt_file.write_bytes(corrupt_file.read_bytes()[:-12])
    loads = [Load.timed(make_feed(format_name=file_format), T1)]
    assert summarize_outcomes(
        Loader(warehouse, "once").run(loads, full_load_provider(stage.records))
    ) == [("FAILED", 0, 0)]


def test_invalid_record_fails_only_its_own_append(spark, warehouse, stage, landing):
    warehouse.table(RAW, "t1").replace(
        create_local_df(spark, [("z", 9)], "V string, K int")
    )
    for modified_at, text in {T0: "1,a\n1,a\n", T1: "2,b\nx,c\n", T2: ",d\n"}.items():
        deliver(landing, f"feed1/{modified_at.day}.csv", text, modified_at)
    first_ts, second_ts, third_ts = (
        modified_at + timedelta(minutes=10) for modified_at in (T0, T1, T2)
    )
    loads = [
        Load.timed(make_feed(1, Mode.APPEND), load_at)
        for load_at in (first_ts, second_ts, third_ts)
    ]

    outcomes = Loader(warehouse, "once").run(loads, incremental_provider(stage.records))
    assert summarize_outcomes(outcomes) == [
        ("SUCCESS", 2, 3),
        ("FAILED", 0, 0),
        ("SUCCESS", 1, 4),
    ]
    assert outcomes[0].seconds == pytest.approx(1.5 * outcomes[2].seconds)
    current_df = (
        warehouse.raw("t1").filter("current_flag").select("k", "v", "start_date")
    )
    assert to_multiset(current_df) == to_multiset(
        [(9, "z", None), (1, "a", first_ts), (1, "a", first_ts), (None, "d", third_ts)]
    )


def test_merges_batch_above_broadcast_threshold(
    spark, warehouse, stage, landing, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 1)
    target_rows = [(1, "a", True, T0, None), (2, "b", True, T0, None)]
    warehouse.table(RAW, "t1").replace(
        create_local_df(spark, target_rows, TRACKED_SCHEMA)
    )
    deliver(landing, "feed1/b.csv", "1,z\n3,c\n", T0)
    deliver(landing, "feed1/a.csv", "01,n\n1,\n", T1)
    run_feeds(warehouse, stage, T2, [make_feed()])
    assert to_multiset(warehouse.raw("t1")) == to_multiset(
        [(1, "n", False, T0, T2), target_rows[1], (3, "c", True, T2, None)]
    )


def test_load_prunes_files_by_key_range_and_reports_total_counts(
    spark, warehouse, stage, landing, small_ranges
):
    target_df = with_tracking(
        spark.range(0, 200, numPartitions=10).selectExpr("id AS k", "'a' AS v")
    )
    table = warehouse.table(RAW, "t1").replace(target_df)
    deliver(landing, "feed1/a.csv", "7,b\n")
    run_feeds(warehouse, stage, T1, [make_feed()])

    deliver(landing, "feed1/a.csv", "8,b\n500,c\n")
    with unreadable(table.read().filter("k BETWEEN 60 AND 140")):
        (outcome,) = run_feeds(warehouse, stage, T2, [make_feed()])
    assert (outcome.destination_count, outcome.current_count, table.read().count()) == (
        201,
        199,
        201,
    )
    changed_rows = [
        (7, "b", False, None, T1),
        (8, "b", False, None, T2),
        (500, "c", True, T2, None),
    ]
    assert to_multiset(table.read().filter("v <> 'a'")) == to_multiset(changed_rows)


def test_second_append_reads_no_existing_data_or_log_files(warehouse, stage, landing):
    deliver(landing, "feed1/a.csv", "1,a\n")
    feeds = [make_feed(1, Mode.APPEND)]
    run_feeds(warehouse, stage, T1, feeds)
    with unreadable(warehouse.raw("t1")), unreadable(LoadLog(warehouse).rows()):
        assert summarize_outcomes(
            run_feeds(warehouse.reopened(), stage, T2, feeds)
        ) == [("SUCCESS", 1, 2)]
    warehouse.table(RAW, "t1").append(warehouse.raw("t1"))
    assert summarize_outcomes(run_feeds(warehouse, stage, T3, feeds)) == [
        ("SUCCESS", 1, 5)
    ]
    assert read_load_log(warehouse) == [(1,), (2,), (3,)]


def test_unterminated_quote_skips_only_one_record(warehouse, stage, landing):
    deliver(
        landing,
        "feed1/a.csv",
        '1,a\n2,"torn\n' + "".join(f"{k},b\n" for k in range(3, 1002)) + '0,"x\ny"\n',
    )
    (outcome,) = run_feeds(warehouse, stage, T1, [make_feed()])
    assert (outcome.source_count, outcome.skipped_count, outcome.destination_count) == (
        1001,
        1,
        1001,
    )


@pytest.mark.parametrize("loads_per_write", [1, 2, 144])
def test_backfill_isolates_failed_loads(
    spark, warehouse, stage, landing, loads_per_write
):
    warehouse.table(RAW, "t1").replace(
        create_local_df(spark, [(9, "z")], "k int, v string")
    )
    overflow_key = 2**40
    for modified_at, key in {T0: 1, T1: 2, T2: overflow_key, T3: 4}.items():
        deliver(landing, f"feed1/{modified_at.day}.gz", f"{key},a\n", modified_at)
    deliver(landing, "feed1/cut.gz", "3,a\n", T1, cut=True)

    outcomes = backfill(
        warehouse,
        stage,
        make_feed(format_name=GZIP_FORMAT),
        loads_per_write=loads_per_write,
    )
    assert summarize_outcomes(outcomes) == [
        ("SUCCESS", 1, 2),
        ("FAILED", 0, 0),
        ("FAILED", 0, 0),
        ("SUCCESS", 1, 3),
    ]
    assert to_multiset(warehouse.raw("t1").select("k")) == to_multiset(
        [(1,), (4,), (9,)]
    )


@pytest.mark.parametrize("mode", [Mode.FULL, Mode.HISTORY])
def test_supports_arbitrary_column_names_and_key_only_schema(
    warehouse, stage, landing, mode
):
    column_names = ("a.b c", "`select`", "data", "fields", "file_path", "result")
    feed = make_feed(
        1,
        mode,
        columns=declare_columns(**dict.fromkeys(column_names, "STRING")),
        keys=column_names,
    )
    deliver(landing, "feed1/a.csv", "a,b,c,d,e,f\n")
    for load_at in (T1, T2):
        assert summarize_outcomes(run_feeds(warehouse, stage, load_at, [feed])) == [
            ("SUCCESS", 1, 1)
        ]
    assert to_multiset(warehouse.raw("t1")) == to_multiset(
        [(*"abcdef", True, T1, None)]
    )


def test_backfill_resumes_after_last_completed_load(warehouse, stage, landing):
    for modified_at, text in {
        T0: "1,a\n",
        T1: "1,b\n",
        T2: "1,a\n",
        T3: "bad\n",
    }.items():
        deliver(landing, f"feed1/{modified_at.day}.csv", text, modified_at)
    feed = make_feed(1, Mode.HISTORY)
    assert [
        outcome.load.at for outcome in backfill(warehouse, stage, feed, until=T1)
    ] == [T1]
    assert [
        outcome.load.at for outcome in backfill(warehouse.reopened(), stage, feed)
    ] == [T2, T3]
    assert backfill(warehouse.reopened(), stage, feed) == []
    expected_versions = [
        (1, "a", False, T1, T2),
        (1, "b", False, T2, T3),
        (1, "a", True, T3, None),
    ]
    assert to_multiset(warehouse.raw("t1")) == to_multiset(expected_versions)


@pytest.mark.parametrize("mode", [Mode.INCREMENTAL, Mode.BULK, Mode.APPEND])
def test_backfill_with_reread_matches_nightly_runs(warehouse, stage, landing, mode):
    nightly_feed = make_feed(1, mode)
    backfill_feed = make_feed(2, mode, source_path="feed1/")
    for modified_at, text in {T0: "1,a\n2,a\n,n\n", T1: "1,b\n3,a\n"}.items():
        deliver(landing, f"feed1/{modified_at.day}.csv", text, modified_at)
        run_feeds(warehouse, stage, modified_at + timedelta(days=1), [nightly_feed])
    backfill(warehouse, stage, backfill_feed, reread=True)
    assert to_multiset(warehouse.raw("t2")) == to_multiset(warehouse.raw("t1"))


def test_add_tracking_is_idempotent_and_preview_is_read_only(
    spark, warehouse, stage, landing, tmp_path
):
    untracked_df = create_local_df(spark, [(1, "a")], "k bigint, v string")
    table = add_tracking(warehouse.table(RAW, "t1").replace(untracked_df))
    deliver(landing, "feed1/a.csv", "1,b\n2,c\n2,d\n")
    files_before = set(tmp_path.rglob("*"))
    assert to_multiset(add_tracking(table).read()) == to_multiset(
        [(1, "a", True, None, None)]
    )
    assert to_multiset(preview_feeds(warehouse, stage, [make_feed()])) == to_multiset(
        [(1, "FULL", 2, 1, 1)]
    )
    assert set(tmp_path.rglob("*")) == files_before
