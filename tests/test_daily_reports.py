from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from daybrief.functions.measures import Segments
from daybrief.metrics import daily, reports
from daybrief.periods import Period
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.samples import (
    AS_OF,
    action,
    create_activity_df,
    at,
    parse_date,
    create_feed_df,
    message,
)
from tests.worked_example import (
    EXPECTED_APP_REPORT,
    FEED_ROWS,
    EXPECTED_FEED_REPORT,
    MESSAGE_ROWS,
)


@pytest.fixture(scope="module")
def activity(spark):
    return create_activity_df(spark, FEED_ROWS + MESSAGE_ROWS)


def test_app_daily_keeps_partial_days_when_enabled(activity):
    _ = None
    assert collect_sorted_rows(
        daily.app_daily(activity, AS_OF, keep_partial_days=True)
    ) == [
        (parse_date("03-02"), 1, 1, 1.0, 2, 1, 1, 1, 2, 1, 1, 1, 1, 0),
        (parse_date("03-04"), 1, 0, _, 1, 1, 1, 1, 1, 0, 1, _, _, _),
        (parse_date("03-05"), 0, 1, 0.0, 1, 1, _, _, 1, 1, 0, 1, 1, 0),
        (parse_date("03-06"), 0, 0, _, 1, 1, _, _, 1, 0, 1, _, _, _),
        (parse_date("03-07"), _, _, _, _, _, 1, 1, 1, 0, 1, 1, 1, 0),
        (parse_date("03-08"), 1, 2, 0.5, 1, 1, 3, 3, 3, 1, 2, 1, 0, 1),
        (parse_date("03-09"), 1, 3, 1 / 3, 4, 3, 2, 3, 5, 4, 2, 3, 1, 1),
    ]


def test_app_daily_drops_days_missing_feed_messages_or_new_users(activity):
    dates = collect_sorted_rows(daily.app_daily(activity, AS_OF), "event_date")
    assert dates == [
        (parse_date("03-02"),),
        (parse_date("03-08"),),
        (parse_date("03-09"),),
    ]


def test_report_text_matches_expected(spark, activity):
    kpis_df = daily.feed_kpis(create_feed_df(spark, FEED_ROWS), AS_OF)
    assert collect_sorted_rows(reports.feed_report_text(kpis_df, AS_OF)) == [
        (parse_date("03-09"), EXPECTED_FEED_REPORT)
    ]
    assert collect_sorted_rows(
        reports.app_report_text(daily.app_daily(activity, AS_OF), AS_OF)
    ) == [(parse_date("03-09"), EXPECTED_APP_REPORT)]


def test_missing_baseline_day_renders_as_na(activity):
    as_of = parse_date("03-09")
    report_df = reports.app_report_text(
        daily.app_daily(activity, as_of), as_of, "{app_dau}: {app_dau_dod:+.2%}"
    )
    assert collect_sorted_rows(report_df, "text") == [("3: n/a",)]


def test_scorecard_is_empty_when_report_day_is_dropped(activity):
    assert daily.app_scorecard(
        daily.app_daily(activity, parse_date("03-08")), parse_date("03-08")
    ).isEmpty()


def test_existing_user_counts_as_new_after_lookback_window_advances(activity):
    by_run_date_df = daily.app_daily_by_run_date(
        activity, Period(parse_date("03-03"), AS_OF)
    )
    assert collect_sorted_rows(
        by_run_date_df.where(col("event_date") == parse_date("03-02")),
        "as_of",
        "new_users",
    ) == [(AS_OF, 1)]


def test_new_users_are_counted_once_when_per_source_is_disabled(activity):
    new_users_df = daily.new_users_daily(activity, AS_OF, per_source=False)
    assert collect_sorted_rows(new_users_df)[-2:] == [
        (parse_date("03-08"), 1, 0, 1),
        (parse_date("03-09"), 2, 0, 1),
    ]


@pytest.mark.parametrize(("days", "lookback_days"), [(3, 5), (5, 2)])
def test_batched_run_dates_match_individual_runs(activity, days, lookback_days):
    batched_df = daily.app_daily_by_run_date(
        activity, Period(parse_date("03-09"), AS_OF), days, lookback_days
    )
    for as_of in (parse_date("03-09"), AS_OF):
        single_run_df = daily.app_daily(activity, as_of, days, lookback_days)
        assert_same_rows(
            batched_df.where(col("as_of") == as_of).drop("as_of"), single_run_df
        )


USERS = st.none() | st.integers(1, 5)
TIMES = st.none() | st.integers(0, 72).map(
    lambda hours: at("03-10") - timedelta(hours=hours)
)
SYSTEMS = st.sampled_from(["Android", "iOS", "Web", None])
SOURCES = st.sampled_from(["organic", "ads", "", None])
ACTIONS = st.builds(
    action,
    USERS,
    USERS,
    st.sampled_from(["view", "like", None]),
    TIMES,
    SYSTEMS,
    SOURCES,
)
MESSAGES = st.builds(message, USERS, USERS, TIMES, SYSTEMS, SOURCES)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(ACTIONS | MESSAGES, min_size=20, max_size=60))
def test_app_daily_invariants(spark, rows):
    def compute_daily_metrics(events):
        return (
            daily.app_daily(
                create_activity_df(spark, events), AS_OF, keep_partial_days=True
            )
            .toPandas()
            .fillna(0)
        )

    base_pdf, duplicated_pdf = (
        compute_daily_metrics(events).set_index("event_date").sort_index()
        for events in (rows, rows[::-1] * 2)
    )
    assert (
        base_pdf[["feed_dau", "messenger_dau", "android_dau", "ios_dau", "new_users"]].T
        <= base_pdf.app_dau
    ).all(axis=None)
    assert (base_pdf.app_dau <= base_pdf.feed_dau + base_pdf.messenger_dau).all()
    base_pdf[["likes", "views", "messages"]] *= 2
    assert base_pdf.equals(duplicated_pdf)


def test_app_daily_supports_custom_segment_values(activity):
    daily_df = daily.app_daily(
        activity,
        AS_OF,
        segments=Segments(android="Web", ads="referral", organic="none"),
    )
    assert collect_sorted_rows(
        daily_df, "event_date", "android_dau", "ios_dau", "new_organic", "new_ads"
    )[-1][1:] == (1, 2, 0, 1)
