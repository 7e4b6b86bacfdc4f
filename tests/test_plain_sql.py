"""Validate each catalog query against its reference SQL, where one exists."""

from functools import partial

import pytest

from daybrief.jobs.concurrency import run_concurrently
from daybrief.plans.catalog import QUERIES, get_reference_sql
from tests.comparison import assert_same_rows, run_reference_sql

QUERIES_WITH_REFERENCE_SQL = [
    name for name, query in QUERIES.items() if get_reference_sql(query)
]
QUERIES_REJECTING_EMPTY_LOGS = {
    "feed_report_job",
    "app_report_job",
    "report_outbox",
    "report_chart_layout",
}
SKEW_AWARE_QUERIES = [
    "like_view_attribution",
    "post_lifecycle",
    "messenger_reply_times",
    "onboarding_funnel",
    "invitation_chains",
    "messenger_components",
    "messenger_influence",
    "messenger_communities",
]


def check(spark, name, folder, least_rows=1):
    query = QUERIES[name]
    expected = run_reference_sql(get_reference_sql(query), folder)
    try:
        assert expected.num_rows >= least_rows
        assert_same_rows(query(spark, folder), expected)
    except AssertionError as error:
        error.add_note(f"over {folder}")
        raise


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, awkward_dir, empty_dir, name):
    checks = [
        partial(check, spark, name, data_dir),
        partial(check, spark, name, awkward_dir),
    ]
    if name not in QUERIES_REJECTING_EMPTY_LOGS:
        checks.append(partial(check, spark, name, empty_dir, least_rows=0))
    run_concurrently(spark, *checks)


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_splitting_hot_keys_preserves_results(spark, awkward_dir, low_skew_limit, name):
    check(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    sorted(QUERIES.keys() - QUERIES_WITH_REFERENCE_SQL - QUERIES_REJECTING_EMPTY_LOGS),
)
def test_queries_without_reference_sql_handle_empty_logs(spark, empty_dir, name):
    assert all(
        column.null_count == 0
        for column in QUERIES[name](spark, empty_dir).toArrow().columns
    )
