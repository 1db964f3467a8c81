"""Test every job on a full snapshot against DuckDB or the brute-force reference loader."""

import math
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pyarrow as pa
import pytest

from feedhouse.models.changes import UPSERT_KEYS
from feedhouse.models.refresh import BASE_MODELS, REPORT
from feedhouse.plans.expected import load_expected_sql, has_expected_sql
from feedhouse.plans.index import discover_jobs
from tests.bruteforce import ReferenceLoader
from tests.support import to_multiset, connect_duckdb

JOBS = discover_jobs()
TESTED_JOBS = set()
RUN_AT = datetime(1998, 1, 8)
TEN_MINUTES = timedelta(minutes=10)
DAY = timedelta(days=1)
SPARK_TYPE_NAMES = {
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def parametrize_jobs(*job_names: str):
    """Parametrize a test over the given jobs and register them as tested."""
    TESTED_JOBS.update(job_names)
    return pytest.mark.parametrize("job", job_names)


@pytest.fixture(scope="module")
def running(request, spark, snapshot):
    """Run the jobs for all selected tests concurrently, since each uses only one or two cores."""

    def run_job(name: str):
        result_df = JOBS[name](spark, snapshot)
        return result_df.schema, result_df.collect()

    tests = [item for item in request.session.items if "running" in item.fixturenames]
    job_names = dict.fromkeys(item.callspec.params["job"] for item in tests)
    pool = ThreadPoolExecutor(8)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def rows(running, job):
    return running[job].result()[1]


@pytest.fixture
def duck(snapshot):
    with connect_duckdb(snapshot) as connection:
        yield connection


@pytest.fixture
def plain(snapshot) -> ReferenceLoader:
    return ReferenceLoader(snapshot)


def get_window_end(ts: datetime, duration: timedelta) -> datetime:
    return ts - (ts - datetime.min) % duration + duration


def table_rows(reference: ReferenceLoader, destination: str) -> Counter:
    return to_multiset(row.values() for row in reference.tables[destination])


def replace_rows(connection, name: str, rows: list[dict]) -> None:
    schema = connection.table(f"raw_{name}").limit(0).to_arrow_table().schema
    connection.from_arrow(pa.Table.from_pylist(rows, schema)).create_view(f"raw_{name}")


def get_latest_rows(rows: list[dict]) -> list[dict]:
    """Return the latest row for each value of the first column."""
    sorted_rows = sorted(
        rows,
        key=lambda row: [
            (v is not None, v) for v in (row.get("start_date"), *row.values())
        ],
    )
    return list({next(iter(row.values())): row for row in sorted_rows}.values())


def assert_logged(rows, reference: ReferenceLoader, feeds: list[dict]) -> None:
    """Load `feeds` with the reference loader and assert that the job's new log rows match."""
    last_id = max(
        (row["data_ingestion_log_id"] for row in reference.read("load_log")), default=0
    )
    feed_columns = [
        "data_ingestion_id",
        "source_path",
        "destination_path",
        "stage_name",
        "file_format_name",
    ]
    expected = [
        (
            log_id,
            *[feed[name] for name in feed_columns],
            reference.mode(feed),
            *reference.load(feed, RUN_AT)[:3],
        )
        for log_id, feed in enumerate(feeds, last_id + 1)
    ]
    new_rows = [row for row in rows if row.data_ingestion_log_id > last_id]
    actual = [
        (*r[:6], r.load_type, r.load_status, r.source_count, r.destination_count)
        for r in new_rows
    ]
    assert to_multiset(actual) == to_multiset(expected)
    assert all(
        bool(row.error_message) == (row.load_status == "FAILED") for row in new_rows
    )


def test_every_job_is_tested():
    assert TESTED_JOBS == set(JOBS)


@parametrize_jobs("ingest_active_feeds")
def test_run_logs_every_attempted_feed(rows, plain):
    assert_logged(rows, plain, plain.scheduled())


@parametrize_jobs("ingest_scheduled_reruns")
def test_second_run_rereads_every_file(rows, plain):
    expected = [
        (load_at, feed["data_ingestion_id"], *plain.load(feed, load_at)[:4])
        for load_at in (RUN_AT, RUN_AT + TEN_MINUTES)
        for feed in plain.scheduled()
    ]
    assert to_multiset(rows) == to_multiset(expected)


@parametrize_jobs("ingest_resume_after_stop")
def test_resumed_run_matches_uninterrupted_run(rows, plain):
    loaded_feeds = [
        feed
        for feed in plain.scheduled()
        if plain.load(feed, RUN_AT).status == "SUCCESS"
    ]
    expected = [
        (
            destination,
            len(plain.tables[destination]),
            sum(row["current_flag"] is True for row in plain.tables[destination]),
            sum(row["start_date"] == RUN_AT for row in plain.tables[destination]),
            sum(row["end_date"] == RUN_AT for row in plain.tables[destination]),
            load_count,
        )
        for destination, load_count in Counter(
            f["destination_path"].upper() for f in loaded_feeds
        ).items()
    ]
    assert to_multiset(rows) == to_multiset(expected)


@parametrize_jobs("stream_ingest_all_feeds")
def test_streaming_all_feeds_matches_one_run_per_interval(rows, plain):
    pending_loads = {
        (
            get_window_end(record["modified_at"], TEN_MINUTES),
            feed["data_ingestion_id"],
        ): feed
        for feed in plain.scheduled()
        for record in plain.records(feed)
    }
    expected = []
    for (load_at, feed_id), feed in sorted(pending_loads.items()):
        outcome = plain.load(
            feed,
            load_at,
            arrived=lambda ts, load_at=load_at: get_window_end(ts, TEN_MINUTES)
            == load_at,
        )
        expected.append((load_at, feed_id, plain.mode(feed), *outcome[:3]))
    assert to_multiset(rows) == to_multiset(expected)


@parametrize_jobs("stream_ingest_files")
def test_streaming_single_feed_matches_one_load_per_interval(rows, plain):
    feed = plain.named("orders")
    for load_at in sorted(
        {
            get_window_end(record["modified_at"], TEN_MINUTES)
            for record in plain.records(feed)
        }
    ):
        plain.load(
            feed,
            load_at,
            "INCREMENTAL",
            lambda ts, load_at=load_at: get_window_end(ts, TEN_MINUTES) == load_at,
        )
    assert to_multiset(rows) == table_rows(plain, "RAW.ORDERS")


@parametrize_jobs("backfill_full_loads")
def test_full_backfill_matches_nightly_full_loads(rows, plain):
    feed = plain.named("customer")
    for load_at in sorted(
        {
            get_window_end(r["modified_at"], DAY)
            for r, is_valid in plain.judged(feed) or []
            if is_valid
        }
    ):
        plain.load(feed, load_at, "FULL", lambda ts, load_at=load_at: ts < load_at)
    assert to_multiset(rows) == table_rows(plain, "RAW.CUSTOMER")


@parametrize_jobs("backfill_history_loads")
def test_history_backfill_matches_daily_scd2_loads(rows, plain):
    feed = plain.named("orders")
    for load_at in sorted(
        {
            get_window_end(r["modified_at"], DAY)
            for r, is_valid in plain.judged(feed) or []
            if is_valid
        }
    ):
        plain.load(
            feed,
            load_at,
            "SCD2",
            lambda ts, load_at=load_at: get_window_end(ts, DAY) == load_at,
        )
    assert to_multiset(rows) == table_rows(plain, "RAW.ORDERS")


@parametrize_jobs("load_dry_run")
def test_dry_run_counts_each_load_independently(rows, plain, snapshot):
    expected = [
        (
            feed["data_ingestion_id"],
            plain.mode(feed),
            *ReferenceLoader(snapshot).load(feed, RUN_AT)[4:],
        )
        for feed in plain.scheduled()
        if plain.load(feed, RUN_AT).status == "SUCCESS"
    ]
    assert to_multiset(rows) == to_multiset(expected)


@parametrize_jobs("empty_batch_guard")
def test_only_full_loads_accept_empty_batches(rows, plain, duck):
    valid_feed_ids = {
        row[0]
        for row in duck.sql(load_expected_sql("feed_config_check")).fetchall()
        if not row[1]
    }
    feeds = [
        feed
        for feed in plain.scheduled()
        if feed["data_ingestion_id"] in valid_feed_ids
    ]
    assert_logged(
        rows,
        plain,
        [f for f in feeds if not any(is_valid for _, is_valid in plain.judged(f))],
    )
    guarded_loads = [row for row in rows if row.load_type in ("INCREMENTAL", "BULK")]
    assert {row.error_message for row in guarded_loads} == {
        "No rows loaded into staging table."
    }


@parametrize_jobs("load_audit_log")
def test_audit_log_appends_to_existing_rows(rows, plain):
    assert_logged(rows, plain, plain.scheduled())
    assert (
        len(rows) == len(plain.read("load_log")) + len(plain.scheduled())
        and len(rows[0]) == 15
    )


@parametrize_jobs("files_to_region_report")
def test_region_report_includes_newly_loaded_rows(rows, plain, duck):
    for feed in plain.scheduled():
        plain.load(feed, RUN_AT)
    for name in ("region", "nation", "customer", "orders", "lineitem"):
        replace_rows(duck, name, plain.tables[f"RAW.{name.upper()}"])
    assert to_multiset(rows) == to_multiset(
        duck.sql(load_expected_sql(REPORT)).fetchall()
    )


@parametrize_jobs("refresh_models_after_load")
def test_incremental_refresh_matches_full_refresh(rows, plain, duck):
    def query_model_rows() -> dict[tuple, dict]:
        rows_by_key = {}
        for model, key_columns in UPSERT_KEYS.items():
            for row in duck.sql(load_expected_sql(model)).to_arrow_table().to_pylist():
                if None not in (key := [row[name] for name in key_columns]):
                    rows_by_key[(model, *key, None)[:3]] = row
        return rows_by_key

    previous_rows = query_model_rows()
    lookup_tables = ("RAW.REGION", "RAW.NATION", "RAW.PART")
    for feed in plain.scheduled():
        use_scd2 = (
            feed["destination_path"] or ""
        ).upper() in lookup_tables and plain.mode(feed) != "APPEND"
        plain.load(feed, RUN_AT, "SCD2" if use_scd2 else None)
    for name in (
        "region",
        "nation",
        "part",
        "orders",
        "customer",
        "supplier",
        "partsupp",
    ):
        loaded_rows = plain.tables[f"RAW.{name.upper()}"]
        replace_rows(
            duck,
            name,
            (
                loaded_rows
                if name in ("customer", "supplier", "partsupp")
                else get_latest_rows(loaded_rows)
            ),
        )

    expected = []
    for key, row in query_model_rows().items():
        changed_columns = [
            name
            for name in row
            if key in previous_rows and row[name] != previous_rows[key][name]
        ]
        if changed_columns or key not in previous_rows:
            expected.append(
                (*key, "updated" if changed_columns else "inserted", changed_columns)
            )
    assert to_multiset(rows) == to_multiset(expected)


@parametrize_jobs("refresh_all_models")
def test_refresh_materializes_every_model(rows, duck):
    layers = {**dict.fromkeys(BASE_MODELS, "base"), REPORT: "reporting"}
    row_counts = {
        model: len(duck.sql(load_expected_sql(model)).fetchall()) for model in layers
    }
    assert len(rows) == 9
    assert to_multiset(rows) == to_multiset(
        ("dev", layers[model], model, row_counts[model]) for model in layers
    )


@parametrize_jobs(*filter(has_expected_sql, JOBS))
def test_job_matches_expected_sql(job, running, duck):
    schema, rows = running[job].result()
    expected = duck.sql(load_expected_sql(job))
    expected_types = [
        SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert [(f.name, f.dataType.simpleString()) for f in schema] == list(
        zip(expected.columns, expected_types)
    )
    assert to_multiset(rows) == to_multiset(expected.fetchall())


@parametrize_jobs("sort_rows")
def test_line_items_are_sorted_by_ship_date(rows):
    ship_dates = [row.l_shipdate for row in rows]
    assert ship_dates == sorted(ship_dates)


@parametrize_jobs("region_report_approx")
def test_approx_region_report_is_within_tolerance(rows, duck):
    exact_counts = {
        row[:3]: row[3:]
        for row in duck.sql(load_expected_sql("exact_region_overview")).fetchall()
    }
    assert to_multiset(row[:3] for row in rows) == to_multiset(exact_counts)
    for row in rows:
        assert row[3:] == pytest.approx(exact_counts[row[:3]], rel=0.05, abs=2)


@parametrize_jobs("column_cardinality_approx")
def test_approx_column_cardinality_is_within_tolerance(rows, plain):
    line_items = plain.read("raw_lineitem")
    assert len({row.column_name for row in rows}) == len(rows) == 16
    for name, row_count, null_count, distinct_count in rows:
        values = [line_item[name] for line_item in line_items]
        assert (row_count, null_count) == (len(values), values.count(None))
        assert distinct_count == pytest.approx(
            len(set(values) - {None}), rel=0.05, abs=2
        )


@parametrize_jobs("hot_keys_approx")
def test_hot_keys_include_all_frequent_keys_and_no_rare_keys(rows, plain):
    table_by_prefix = {"o": "raw_orders", "l": "raw_lineitem", "ps": "raw_partsupp"}
    for column in ("o_custkey", "l_orderkey", "l_partkey", "l_suppkey", "ps_suppkey"):
        values = [
            row[column] for row in plain.read(table_by_prefix[column.split("_")[0]])
        ]
        counts = Counter(value for value in values if value is not None)
        estimates = {key: estimate for name, key, estimate in rows if name == column}
        assert {key for key in counts if counts[key] >= 0.01 * counts.total()} <= set(
            estimates
        )
        for key, estimate in estimates.items():
            assert counts[key] >= 0.005 * counts.total() >= abs(estimate - counts[key])


@parametrize_jobs("load_duration_quantiles")
def test_duration_quantiles_are_within_rank_error(rows, plain):
    durations = defaultdict(list)
    for load in plain.read("load_log"):
        feed_id, start, end = (
            load["data_ingestion_id"],
            load["load_start_time"],
            load["load_end_time"],
        )
        if (
            load["load_status"] == "SUCCESS"
            and None not in (feed_id, start, end)
            and end >= start
        ):
            durations[feed_id].append((end - start).total_seconds())
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (feed_id, len(d)) for feed_id, d in durations.items()
    )
    for feed_id, load_count, *estimates in rows:
        sorted_durations = sorted(durations[feed_id])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.005) * load_count))
            max_rank = min(load_count, math.ceil((quantile + 0.005) * load_count))
            assert (
                sorted_durations[min_rank - 1]
                <= estimate
                <= sorted_durations[max_rank - 1]
            )


@parametrize_jobs("load_duration_model")
def test_duration_model_predicts_every_holdout_load(rows, duck):
    holdout_sql = """
        SELECT data_ingestion_log_id, data_ingestion_id, source_count,
            epoch(load_end_time - load_start_time)
        FROM load_log
        WHERE load_status = 'SUCCESS' AND data_ingestion_id + source_count IS NOT NULL
            AND load_end_time > load_start_time AND load_start_time >= '1997-12-01'
    """
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        duck.sql(holdout_sql).fetchall()
    )
    assert all(0 <= row.predicted_seconds < math.inf for row in rows)


@parametrize_jobs("load_volume_anomalies")
def test_anomaly_label_matches_deviation_direction(rows, plain):
    assert rows or not plain.read("load_log")
    assert all(
        (row.anomaly == "small") == (row.source_count < row.usual_count) for row in rows
    )
