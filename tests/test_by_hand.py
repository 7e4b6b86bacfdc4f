"""Test named queries against hand-computed results on small synthetic boundary cases."""

import pytest

from daybrief.plans.catalog import QUERIES
from tests.comparison import collect_sorted_rows
from tests.samples import (
    ONE_MICROSECOND,
    action,
    at,
    parse_date,
    message,
    write_data_folder,
)


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query_name, *rows):
        feed_rows, message_rows = (
            [row for row in rows if ("action" in row) == is_feed]
            for is_feed in (True, False)
        )
        return collect_sorted_rows(
            QUERIES[query_name](
                spark,
                write_data_folder(
                    tmp_path, feed_actions=feed_rows, message_actions=message_rows
                ),
            )
        )

    return run_query


def view(user_id, event_time, *os_and_source, post=1):
    return action(user_id, post, "view", event_time, *os_and_source)


def make_like(user_id, event_time, *os_and_source, post=1):
    return action(user_id, post, "like", event_time, *os_and_source)


def test_onboarding_funnel(answer):
    converts_at_window_end = (
        view(1, "03-01 10:00", "iOS", "ads"),
        make_like(1, "03-01 10:00"),
        message(1, 2, at("03-08") - ONE_MICROSECOND),
    )
    likes_too_early_and_too_late = (
        make_like(2, "03-01 09:00"),
        view(2, "03-01 10:00", "iOS", "ads"),
        make_like(2, "03-08"),
    )
    messages_before_like = (
        view(3, "03-01 10:00", "iOS", "ads"),
        message(3, 1, "03-01 10:30"),
        make_like(3, "03-01 11:00"),
    )
    other_rows = (
        message(4, 1, "03-03", "iOS", "Ads"),
        view(5, "03-04"),
        view(None, "03-04"),
    )
    rows = (
        *converts_at_window_end,
        *likes_too_early_and_too_late,
        *messages_before_like,
        *other_rows,
    )
    assert answer("onboarding_funnel", *rows) == [
        (parse_date("03-01"), "ads", True, 3, 3, 2, 1),
        (parse_date("03-03"), "other", True, 1, 0, 0, 0),
        (parse_date("03-04"), "organic", False, 1, 1, 0, 0),
    ]


def test_cohort_retention(answer):
    returns_within_period = view(1, "03-07"), message(1, 2, "03-09", "iOS", "ads")
    returns_after_period = view(2, "03-07"), view(2, "03-10")
    both_channels = view(3, "03-09"), view(3, "03-09 10:00", "iOS", "ads")
    assert answer(
        "cohort_retention",
        *returns_within_period,
        *returns_after_period,
        *both_channels,
    ) == [
        (parse_date("03-07"), "organic", 0, 2, 2, 1.0),
        (parse_date("03-07"), "organic", 1, 2, 0, 0.0),
        (parse_date("03-07"), "organic", 2, 2, 1, 0.5),
        (parse_date("03-09"), "ads", 0, 1, 1, 1.0),
    ]


def test_user_sessions(answer):
    start = at("03-01 23:45")
    just_before_timeout = at("03-02 00:15") - ONE_MICROSECOND
    at_next_timeout = at("03-02 00:45") - ONE_MICROSECOND
    rows = (
        view(1, start),
        view(1, start),
        message(1, 2, just_before_timeout),
        make_like(1, at_next_timeout),
        view(1, None),
    )
    assert answer("user_sessions", *rows) == [
        (1, 1, start, just_before_timeout, 3, 2, 0, 1),
        (1, 2, at_next_timeout, at_next_timeout, 1, 0, 1, 0),
    ]


def test_action_flow_daily(answer):
    same_timestamp_rows = (
        make_like(1, "03-01 23:50"),
        view(1, "03-01 23:50"),
        view(1, "03-01 23:50", post=2),
    )
    rows = (
        *same_timestamp_rows,
        message(1, 2, "03-02 00:10"),
        action(1, 1, None, "03-02 00:40"),
        view(2, "03-01 08:00"),
    )
    assert answer("action_flow_daily", *rows) == [
        (parse_date("03-01"), "like", "message", 1, 1, 1.0),
        (parse_date("03-01"), "start", "view", 2, 2, 1.0),
        (parse_date("03-01"), "view", "end", 1, 1, 0.5),
        (parse_date("03-01"), "view", "like", 1, 1, 0.5),
        (parse_date("03-02"), "message", "end", 1, 1, 1.0),
        (parse_date("03-02"), "other", "end", 1, 1, 1.0),
        (parse_date("03-02"), "start", "other", 1, 1, 1.0),
    ]


def test_post_lifecycle(answer):
    first_view_at = at("03-01 10:00")
    one_day_later = at("03-02 10:00")
    views = (
        view(1, first_view_at),
        view(None, "03-01 11:00"),
        view(1, one_day_later - ONE_MICROSECOND),
        view(2, one_day_later),
    )
    actual = answer(
        "post_lifecycle",
        *views,
        view(4, "03-10"),
        make_like(3, first_view_at),
        make_like(3, first_view_at, post=2),
    )
    assert actual == [
        (1, 4, 1, 2, first_view_at, one_day_later, 0.75, at("03-01 11:00"))
    ]


def test_messenger_reply_times(answer):
    same_timestamp_rows = (
        message(1, 2, "03-01 10:00"),
        message(1, 2, "03-01 10:00"),
        message(2, 1, "03-01 10:00"),
    )
    next_day_reply_rows = message(1, 2, "03-01 10:01"), message(2, 1, "03-02 10:01")
    assert answer(
        "messenger_reply_times",
        *same_timestamp_rows,
        *next_day_reply_rows,
        message(3, 3, "03-03"),
    ) == [
        (parse_date("03-01"), 3, 2, 2 / 3, 60.0),
        (parse_date("03-02"), 1, 0, 0.0, None),
    ]


def test_messenger_communities(answer):
    """A label propagates one hop along a chain of users in each of the ten iterations."""
    edges = [(1, 2), (3, 4), *((user_id, user_id + 1) for user_id in range(100, 112))]
    mutual_messages = (
        message(*pair, None) for src, dst in edges for pair in ((src, dst), (dst, src))
    )
    assert answer(
        "messenger_communities",
        *mutual_messages,
        message(2, 3, None),
        message(5, 5, None),
    ) == [
        *((1, 1, 2), (2, 1, 2), (3, 3, 2), (4, 3, 2)),
        *((user_id, 100, 11) for user_id in range(100, 111)),
        *((111, 101, 1), (112, 102, 1)),
    ]


def test_ctr_change_drivers(answer):
    prior_week_rows = (
        *[view(1, "03-01")] * 2,
        make_like(1, "03-01"),
        *[view(2, "03-01", "iOS", "ads")] * 2,
    )
    current_day_rows = (
        view(1, "03-08"),
        make_like(1, "03-08"),
        *[view(None, "03-08", None, "Ads")] * 3,
    )
    assert answer(
        "ctr_change_drivers", *prior_week_rows, *current_day_rows, view(1, "03-09")
    ) == [
        (parse_date("03-08"), "Android", "organic", 0.25, 1.0, 0.5, 0.5, -0.125, 0.125),
        (parse_date("03-08"), "iOS", "ads", 0.0, 0.0, 0.5, 0.0, 0.0, 0.0),
        (parse_date("03-08"), "other", "other", 0.75, 0.0, 0.0, 0.0, 0.0, 0.0),
    ]


def test_ctr_source_test(answer):
    ads_rows = (
        view(1, "03-04", "iOS", "ads"),
        make_like(1, "03-10 23:59", "iOS", "ads"),
        view(2, "03-05", "iOS", "ads"),
    )
    organic_rows = view(3, "03-04"), view(4, "03-04"), make_like(4, "03-03 23:59")
    excluded_rows = (
        view(5, "03-04"),
        view(5, "03-05", "iOS", "ads"),
        make_like(6, "03-04"),
        view(None, "03-04"),
    )
    assert answer("ctr_source_test", *ads_rows, *organic_rows, *excluded_rows) == [
        (parse_date("03-04"), 2, 2, 0.5, 0.0, 0.5, 1.0)
    ]


def test_intraday_alerts(answer):
    user_counts_by_hour = {
        10: [2] * 7 + [4] * 7 + [7],
        11: [2] * 7 + [4] * 7 + [8],
        12: [0] * 3 + [1] * 11,
    }
    rows = [
        view(user_id, f"01-{day:02} {hour}:59:59")
        for hour, daily_counts in user_counts_by_hour.items()
        for day, user_count in enumerate(daily_counts, 1)
        for user_id in range(user_count)
    ]
    hourly_rows = answer("intraday_alerts", *rows)
    assert len(hourly_rows) == 2 * 2 * 55 * 24
    assert hourly_rows[9:13] == [
        ("feed", "Android", at("01-15 09:00"), 0, 0, 0, "none"),
        ("feed", "Android", at("01-15 10:00"), 7, 2, 4, "none"),
        ("feed", "Android", at("01-15 11:00"), 8, 2, 4, "high"),
        ("feed", "Android", at("01-15 12:00"), 0, 1, 1, "low"),
    ]


def test_audience_state_projection(answer):
    """The daily user stays active, new users become idle, and no transitions out of idle are observed."""
    daily_views = (
        view(1, f"{month:02}-{day:02}")
        for month, num_days in ((2, 29), (3, 9))
        for day in range(1, num_days + 1)
    )
    projection = answer(
        "audience_state_projection", *daily_views, view(2, "03-09"), view(3, "03-08")
    )
    assert [row[:2] for row in projection[:4]] == [
        (parse_date("03-10"), state) for state in ("active", "dormant", "idle", "new")
    ]
    expected = [
        user_count for step in range(30) for user_count in (1, 0, 2 + step / 14, 1 / 14)
    ]
    assert [row[2] for row in projection] == pytest.approx(expected)


def test_unrecognized_values(answer):
    cyrillic_android = "\u0410ndroid"
    cyrillic_like = "l\u0456ke"
    rows = action(1, 1, cyrillic_like, "03-01", cyrillic_android), action(
        1, 1, "hide", "03-01", " IOS\t", None
    )
    assert [
        row[:4]
        for row in answer(
            "unrecognized_values", *rows, message(2, 1, "03-01", "iOS", None)
        )
    ] == [
        ("action", "hide", None, 1),
        ("action", cyrillic_like, "like", 1),
        ("os", " IOS\t", "iOS", 1),
        ("os", cyrillic_android, "Android", 1),
        ("source", None, None, 2),
    ]
