"""Tests for query plans and results under data skew (one key has a third of the rows), and for scan pushdown."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from feedhouse.frames import create_local_df
from feedhouse.functions.clock import moment
from feedhouse.models import customer_totals, region
from feedhouse.operators.dedup import get_latest_rows
from feedhouse.operators.joins import BatchKeys, skew_aware_join
from feedhouse.operators.load_merge import LOAD_AT, merge_batches
from feedhouse.operators.sketches import estimate_column_cardinality, find_hot_keys
from feedhouse.operators.tracking import Mode, with_tracking
from feedhouse.operators.version_join import join_version_as_of
from feedhouse.plans import common
from feedhouse.sources.records import get_valid_rows
from tests.feeds import T1, TRACKED_SCHEMA, make_feed
from tests.support import to_multiset, get_final_plan, settings

# Make the optimizer treat a few megabytes the way it treats terabytes under the default settings.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
ROW_COUNT = 90_000


@pytest.fixture
def skewed(spark):
    with settings(spark, LARGE_SCALE_CONF):
        df = spark.range(0, ROW_COUNT, numPartitions=12)
        yield with_tracking(
            df.selectExpr("if(id % 3 = 0, 0, id) AS k", "md5(string(id)) AS v")
        )


def max_rows_per_task(df) -> int:
    by_partition = df.select(F.spark_partition_id().alias("task"), "v").groupBy("task")
    return max(row[1] for row in by_partition.agg(F.count("*"), F.max("v")).collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_aware_join_splits_hot_key_when_right_side_is_deduplicated(skewed, how):
    dim_df = skewed.groupBy("k").count().filter("count > 0")
    assert (
        max_rows_per_task(skew_aware_join(skewed, dim_df, ["k"], how)) < ROW_COUNT / 10
    )


def test_join_keys_match_across_numeric_types(spark):
    long_df = spark.range(3).toDF("k")
    int_df = spark.range(2).selectExpr("int(id) AS k")
    assert skew_aware_join(int_df, long_df, ["k"]).count() == 2
    assert BatchKeys(int_df, ["k"], 2).concerned(long_df).count() == 2


def test_plain_join_leaves_hot_key_in_one_task(skewed):
    assert (
        max_rows_per_task(skewed.join(skewed.groupBy("k").count(), "k"))
        >= ROW_COUNT / 3
    )


def test_merge_distributes_existing_hot_key_rows_across_tasks(skewed):
    batch_df = get_latest_rows(skewed, ["k"]).withColumn(LOAD_AT, moment(T1))
    assert (
        max_rows_per_task(merge_batches(skewed, [(Mode.FULL, batch_df)], ["k"]))
        < ROW_COUNT / 10
    )


def test_large_batch_is_deduplicated_only_once(skewed):
    batch_df = get_latest_rows(skewed, ["k"]).withColumn(LOAD_AT, moment(T1))
    merged_df = merge_batches(
        skewed.filter("k < 9"), [(Mode.FULL, batch_df)], ["k"], single_load=True
    )
    assert "ReusedExchange" in get_final_plan(merged_df)


def test_small_batch_does_not_shuffle_unmatched_rows(spark, skewed):
    batch_keys = BatchKeys(spark.range(1, 3).toDF("k"), ["k"], size=2)
    assert batch_keys.concerned(skewed).count() == 2
    assert "Exchange hashpartitioning" not in get_final_plan(
        batch_keys.unconcerned(skewed).select("k")
    )


def test_large_batch_keys_are_not_broadcast(spark, skewed):
    batch_keys = BatchKeys(spark.range(3).toDF("k"), ["k"], size=10**9)
    assert "Broadcast" not in get_final_plan(batch_keys.concerned(skewed).select("k"))
    assert batch_keys.unconcerned(skewed).count() == ROW_COUNT - ROW_COUNT // 3 - 2


def test_sketches_stay_accurate_when_cardinality_far_exceeds_sketch_size(skewed):
    df = skewed.selectExpr(
        "if(k % 60 = 1, 1, nullif(k, 2)) AS k", "'' AS blank", "date(NULL) AS nothing"
    )
    profile = {
        row[0]: row[2:] for row in estimate_column_cardinality(df, df.columns).collect()
    }
    assert profile == {
        "k": (1, pytest.approx(58_501, rel=0.03)),
        "blank": (0, 1),
        "nothing": (ROW_COUNT, 0),
    }
    hot_key_counts = {
        row.key_value: row.approx_rows for row in find_hot_keys(df, ["k"]).collect()
    }
    assert hot_key_counts == pytest.approx({0: 30_000, 1: 1_500}, abs=0.001 * ROW_COUNT)


def test_as_of_join_matches_brute_force_on_long_overlapping_histories(spark):
    rng = random.Random(11)
    base_time = datetime(1969, 9, 1)

    def generate_validity_period() -> list[datetime | None]:
        start = base_time + timedelta(hours=8 * rng.randrange(900))
        bounds = [start, start + timedelta(hours=8 * rng.randrange(-3, 60))]
        return [None if rng.random() < 0.02 else bound for bound in bounds]

    versions = [
        (rng.choice([0, None, i % 90]), f"v{i}", None, *generate_validity_period())
        for i in range(400)
    ]
    days = [
        None,
        date.min,
        date.max,
        *[base_time.date() + timedelta(offset) for offset in range(-5, 330)],
    ]
    facts = [(key, day) for key in (None, 0, 0, 1, 2, 3, 99) for day in days]

    def get_value_as_of(key: int | None, day: date | None) -> str | None:
        if None in (key, day):
            return None
        as_of = datetime(day.year, day.month, day.day)
        valid_versions = [
            (start or datetime.min, v)
            for k, v, _, start, end in versions
            if k == key and (start or datetime.min) <= as_of < (end or datetime.max)
        ]
        return max(valid_versions)[1] if valid_versions else None

    input_dfs = create_local_df(spark, facts, "key bigint, day date"), create_local_df(
        spark, versions, TRACKED_SCHEMA
    )
    joined_df = join_version_as_of(
        *input_dfs, ("key", "k"), "day", ["v"], recent_versions=2
    )
    assert to_multiset(joined_df.select("key", "day", "version.v")) == to_multiset(
        (*fact, get_value_as_of(*fact)) for fact in facts
    )
    assert "row_number(), 2, Partial" in get_final_plan(joined_df)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    snapshot_path = str(data_dir / "sf0.001")
    sales = common.read_sales_tables(spark, snapshot_path)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        totals_plan = get_final_plan(
            customer_totals.customer_total_orders(sales.customer, sales.orders)
        )
        base_plan = get_final_plan(region.build_region_base(sales))
        stage_plan = get_final_plan(
            get_valid_rows(
                common.archive(spark, snapshot_path).records(make_feed()), make_feed()
            )
        )
    assert (
        "GreaterThanOrEqual(o_orderdate,1992-01-01)" in totals_plan
        and "o_comment" not in totals_plan
    )
    assert "l_comment" not in base_plan and "c_address" not in base_plan
    assert "StringStartsWith(file_path,feed1/)" in stage_plan
    assert stage_plan.count("regexp_extract_all") == 1
