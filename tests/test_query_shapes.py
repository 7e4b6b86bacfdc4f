"""Check the physical plan properties that queries need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from daybrief.operators.skew import SkewProfile
from daybrief.plans.catalog import QUERIES, get_reference_sql
from tests.comparison import assert_same_rows, get_physical_plan, run_reference_sql

REPORT_TABLES = [
    "feed_kpis",
    "feed_daily",
    "messenger_daily",
    "audience_daily",
    "new_users_daily",
    "app_daily",
]
LARGE_SHUFFLE_QUERIES = [
    "app_scorecard",
    "segment_cube",
    "rolling_active_users",
    "cohort_retention",
    "onboarding_funnel",
    "user_sessions",
    "post_lifecycle",
    "like_view_attribution",
    "messenger_reply_times",
    "intraday_alerts",
    "approx_return_matrix",
    "action_flow_daily",
]
SKEW_AWARE_QUERIES = [
    "post_lifecycle",
    "like_view_attribution",
    "onboarding_funnel",
    "messenger_reply_times",
]


@pytest.mark.parametrize("name", REPORT_TABLES)
def test_all_scans_use_predicate_pushdown_and_column_pruning(spark, awkward_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    pushed_filters = re.findall(r"PushedFilters: (.*)", plan)
    read_schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert len(pushed_filters) == len(read_schemas) > 0
    assert all(
        "GreaterThanOrEqual(time" in filters and "LessThan(time" in filters
        for filters in pushed_filters
    )
    assert not any(
        "loaded_at" in schema or "receiver_id" in schema for schema in read_schemas
    )


@pytest.mark.parametrize("name", REPORT_TABLES + LARGE_SHUFFLE_QUERIES)
def test_plan_avoids_expensive_operators(spark, awkward_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    assert not re.search(
        r"CartesianProduct|NestedLoop|Expand|SinglePartition|Python", plan
    )


def test_top_posts_applies_partial_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_physical_plan(QUERIES["top_posts_daily"](spark, awkward_dir)),
    )


@pytest.mark.parametrize(
    "name", ["feed_kpis", "app_daily", "sql_query", "order_by_day"]
)
def test_results_are_sorted_by_event_date(spark, awkward_dir, name):
    dates = [row.event_date for row in QUERIES[name](spark, awkward_dir).collect()]
    assert len(dates) > 1 and dates == sorted(dates)


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_skew_handling_scans_each_log_at_most_twice(
    spark, awkward_dir, low_skew_limit, monkeypatch, name
):
    plans = []
    original_write = DataFrameWriter.parquet
    original_measure = SkewProfile.measure

    def write_spy(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def measure_spy(df, *keys):
        plans.append(get_physical_plan(df))
        assert (skew := original_measure(df, *keys)).parts
        return skew

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    monkeypatch.setattr(SkewProfile, "measure", measure_spy)
    plans.append(get_physical_plan(QUERIES[name](spark, awkward_dir)))
    scans = re.findall(r"Location: .*/(\w+_actions)", "\n".join(plans))
    assert scans and all(scans.count(log) <= 2 for log in scans)


def test_hot_posts_are_bucketed_and_ranked_from_single_view_time_scan(
    spark, awkward_dir, low_skew_limit
):
    result_df = QUERIES["post_lifecycle"](spark, awkward_dir)
    assert_same_rows(
        result_df,
        run_reference_sql(get_reference_sql(QUERIES["post_lifecycle"]), awkward_dir),
    )
    final_plan = (
        get_physical_plan(result_df)
        .partition("== Final Plan ==")[2]
        .partition("== Initial Plan ==")[0]
    )
    assert len(set(re.findall(r"Scan parquet +\((\d+)\)", final_plan))) == 2


def test_bootstrap_profiles_are_repartitioned_before_resampling(spark, awkward_dir):
    assert "REPARTITION_BY_NUM" in get_physical_plan(
        QUERIES["ctr_bootstrap_interval"](spark, awkward_dir)
    )
