"""Tests that larger inputs increase the partition count rather than partition size, without changing results."""

import re

import pytest

from daybrief.metrics.posts import post_reach
from daybrief.operators import spread
from daybrief.operators.skew import SkewProfile
from daybrief.plans.catalog import QUERIES, get_reference_sql
from tests.comparison import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_reference_sql,
)
from tests.samples import action, create_feed_df


@pytest.fixture
def check_spread(spark, awkward_dir, monkeypatch):
    """Return a helper that checks a query's partition counts and results.

    The rows-per-task target is lowered so that the feed alone needs more tasks than there are cores.
    """
    min_partitions = spark.sparkContext.defaultParallelism + 2
    monkeypatch.setattr(
        spread,
        "TASK_ROWS",
        spark.read.parquet(f"{awkward_dir}/feed_actions.parquet").count()
        / min_partitions,
    )

    def check_query(name):
        result_df = QUERIES[name](spark, awkward_dir)
        partition_counts = re.findall(
            r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(result_df)
        )
        assert partition_counts and min(map(int, partition_counts)) >= min_partitions
        assert_same_rows(
            result_df, run_reference_sql(get_reference_sql(QUERIES[name]), awkward_dir)
        )

    return check_query


def test_heavily_duplicated_rows_are_partially_aggregated(spark, low_skew_limit):
    duplicates_df = spark.range(40, numPartitions=4).selectExpr("id DIV 40 AS user_id")
    assert [
        tuple(row)
        for row in spread.repartition_with_counts(duplicates_df, 3, "user_id").collect()
    ] == [(0, 10)] * 4


def test_action_flow_partitions_scale_with_row_count(check_spread, low_skew_limit):
    check_spread("action_flow_daily")


def test_quality_audit_partitions_scale_with_row_count(check_spread, low_skew_limit):
    check_spread("log_quality_audit")


@pytest.mark.parametrize("name", ["local_day_metrics", "calendar_period_metrics"])
def test_calendar_metrics_partitions_scale_with_row_count(check_spread, name):
    check_spread(name)


@pytest.mark.parametrize("name", ["top_posts_daily", "post_lifecycle"])
def test_post_reach_partitions_scale_with_row_count(check_spread, low_skew_limit, name):
    check_spread(name)


def test_skewed_post_does_not_cause_second_shuffle_of_other_posts(
    spark, low_skew_limit
):
    skewed_rows = [
        action(user_id, 1, action_type, "03-01")
        for user_id, action_type in (
            (1, "view"),
            (2, "view"),
            (None, "view"),
            (3, "like"),
        )
    ]
    non_skewed_rows = [
        action(user_id, 2, "view", "03-01") for user_id in (1, 1, None)
    ] + [action(2, 2, "like", "03-01")]
    excluded_rows = [
        action(1, 3, "like", "03-01"),
        action(1, None, "view", "03-01"),
        action(1, 4, None, "03-01"),
    ]
    feed_df = (
        create_feed_df(spark, skewed_rows * 8 + non_skewed_rows + excluded_rows)
        .repartition(4)
        .localCheckpoint()
    )
    skew_profile = SkewProfile.measure(feed_df, "post_id")
    reach_df = post_reach(feed_df, tasks=3, skew=skew_profile)
    assert list(skew_profile.parts.values()) == [8]
    assert get_physical_plan(reach_df).count("REPARTITION_BY_NUM") == 1
    assert collect_sorted_rows(reach_df) == [(1, 24, 8, 2), (2, 3, 1, 1)]
    assert post_reach(feed_df.limit(0), tasks=3, skew=skew_profile).isEmpty()
