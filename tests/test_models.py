"""Evaluate the models on held-out days and check for data leakage."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from daybrief.models import automation
from daybrief.models.churn import churn_prediction
from daybrief.models.forecast import hourly_audience_forecast
from daybrief.models.likes import like_propensity
from daybrief.models.logistic import fit_logistic_regression
from daybrief.models.segments import FEATURE_COLUMNS, user_segments
from daybrief.operators import skew
from daybrief.periods import Period
from daybrief.plans import inputs, models
from daybrief.plans import sql_parts as sql
from tests.comparison import assert_same_rows, collect_sorted_rows, run_reference_sql
from tests.samples import (
    AS_OF,
    action,
    create_activity_df,
    at,
    parse_date,
    create_df,
    message,
    make_account_review,
    write_data_folder,
)

LAST_WEEK = Period.before(AS_OF, 7)

CHURNED_SQL = f"""{sql.WITH_LOGS}
SELECT user_id, max(event_date) < DATE '2024-03-03' AS churned FROM history
GROUP BY user_id HAVING bool_or(event_date BETWEEN DATE '2024-02-25' AND DATE '2024-03-02')"""
LIKED_SQL = f"""{sql.WITH_LOGS}
SELECT event_date, user_id, post_id, {sql.LIKES} > 0 AS liked FROM history
WHERE post_id IS NOT NULL AND {sql.in_last_days(7)} GROUP BY ALL HAVING {sql.VIEWS} > 0"""
COUNTS_SQL = f"""{sql.WITH_LOGS}
SELECT user_id, count(DISTINCT event_date) AS active_days, {sql.VOLUMES} FROM history GROUP BY user_id"""
HOURLY_SQL = f"""{sql.WITH_LOGS}
SELECT os, date_trunc('hour', time) AS hour_start, {sql.USERS} AS active_users
FROM history WHERE os IN ('Android', 'iOS') GROUP BY ALL"""


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    ("query", "facts", "learned", "highest"),
    [
        (models.churn_prediction, CHURNED_SQL, "churn_probability", 1),
        (models.like_propensity, LIKED_SQL, "like_probability", 1),
        (models.user_segments, COUNTS_SQL, "segment", 4),
    ],
    ids=["churn", "likes", "segments"],
)
@pytest.mark.usefixtures("low_skew_limit")
def test_edge_cases_match_reference_sql_with_predictions_in_range(
    spark, awkward_dir, query, facts, learned, highest
):
    result_df = query(spark, awkward_dir)
    assert_same_rows(result_df.drop(learned), run_reference_sql(facts, awkward_dir))
    assert all(
        0 <= value <= highest for (value,) in collect_sorted_rows(result_df, learned)
    )


def test_churn_prediction_is_accurate_without_leakage(spark, data_dir):
    predictions_df = models.churn_prediction(spark, data_dir)
    predictions_pdf = predictions_df.toPandas()
    assert (
        compute_roc_auc(predictions_pdf.churned, predictions_pdf.churn_probability)
        >= 0.75
    )
    assert predictions_pdf.churn_probability.mean() == pytest.approx(
        predictions_pdf.churned.mean(), abs=0.05
    )

    train_df = inputs.activity(spark, data_dir).where(
        col("event_date") < LAST_WEEK.first
    )
    assert_same_rows(
        churn_prediction(train_df, LAST_WEEK.first).drop("churned"),
        predictions_df.drop("churned"),
    )


def test_churn_falls_back_to_base_rate_without_history(spark):
    activity_df = create_activity_df(
        spark, [message(1, 2, "03-01"), message(2, 1, "03-02"), message(2, 1, "03-09")]
    )
    assert collect_sorted_rows(churn_prediction(activity_df, LAST_WEEK.first)) == [
        (1, True, 0.5),
        (2, False, 0.5),
    ]


def test_like_propensity_is_accurate_without_leakage(spark, data_dir):
    predictions_df = models.like_propensity(spark, data_dir)
    predictions_pdf = predictions_df.toPandas()
    assert (
        compute_roc_auc(predictions_pdf.liked, predictions_pdf.like_probability) >= 0.63
    )
    assert predictions_pdf.like_probability.mean() == pytest.approx(
        predictions_pdf.liked.mean(), abs=0.04
    )

    is_holdout_day = col("event_date") == parse_date("03-06")
    masked_feed_df = inputs.feed(spark, data_dir).where(
        ~(is_holdout_day & (col("action") == "like"))
    )
    scores_df = (
        like_propensity(masked_feed_df, LAST_WEEK).where(is_holdout_day).drop("liked")
    )
    assert_same_rows(scores_df, predictions_df.where(is_holdout_day).drop("liked"))


def test_segments_form_compact_reproducible_clusters(spark, data_dir):
    segments_df = models.user_segments(spark, data_dir)
    segments_pdf = segments_df.toPandas()
    features = np.log1p(segments_pdf[list(FEATURE_COLUMNS)])
    centroids = features.groupby(segments_pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[segments_pdf.index, segments_pdf.segment].sum()
        <= 0.3 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    assert_same_rows(
        user_segments(inputs.activity(spark, data_dir).repartition(3), inputs.HISTORY),
        segments_df,
    )


def test_fewer_distinct_users_than_segments(spark):
    activity_df = create_activity_df(
        spark,
        [message(1, 2, "03-01"), message(2, 1, "03-02"), *[message(3, 1, "03-02")] * 9],
    )
    assert collect_sorted_rows(
        user_segments(activity_df, inputs.HISTORY), "user_id", "segment"
    ) == [(1, 0), (2, 0), (3, 1)]


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, data_dir):
    forecast_df = models.hourly_audience_forecast(spark, data_dir)
    forecast_pdf = forecast_df.toArrow().to_pandas().set_index(["os", "hour_start"])
    actuals_pdf = run_reference_sql(HOURLY_SQL, data_dir).to_pandas()

    def get_lagged_counts(lag_days):
        shifted_pdf = actuals_pdf.assign(
            hour_start=actuals_pdf.hour_start + timedelta(days=lag_days)
        )
        return shifted_pdf.set_index(["os", "hour_start"]).active_users.reindex(
            forecast_pdf.index, fill_value=0
        )

    assert len(forecast_pdf) == 2 * 7 * 24 and forecast_pdf.active_users.equals(
        get_lagged_counts(0)
    )
    assert (
        abs(forecast_pdf.forecast - forecast_pdf.active_users).sum()
        < 0.9 * abs(get_lagged_counts(7) - forecast_pdf.active_users).sum()
    )

    train_df = inputs.activity(spark, data_dir).where(
        col("event_date") < LAST_WEEK.first
    )
    train_only_forecast_df = hourly_audience_forecast(
        train_df, inputs.HISTORY.first, LAST_WEEK
    )
    assert_same_rows(
        train_only_forecast_df.drop("active_users"), forecast_df.drop("active_users")
    )


def test_forecast_preserves_weekly_seasonality_despite_outage(spark):
    rows = [
        message(user_id, 0, at("02-05 20:00") + timedelta(days=n), os="iOS")
        for n in range(27)
        for user_id in range(12 if n % 7 == 5 else 6)
        if n != 10
    ]
    forecast_df = hourly_audience_forecast(
        create_activity_df(spark, [*rows, message(None, 0, None)]),
        parse_date("02-05"),
        LAST_WEEK,
    )
    nonzero_rows = collect_sorted_rows(
        forecast_df.where("forecast <> 0"), "hour_start", "os", "forecast"
    )
    assert [(hour_start.hour, os) for hour_start, os, _ in nonzero_rows] == [
        (20, "iOS")
    ] * 7
    assert [value for _, _, value in nonzero_rows] == pytest.approx(
        [6] * 6 + [12], rel=0.1
    )


def test_flags_automated_accounts_but_not_humans(spark):
    rng = random.Random(5)

    def make_session(user_id, start, gaps, action_types):
        timestamps = (
            start + timedelta(seconds=int(offset)) for offset in np.cumsum(gaps)
        )
        return [
            action(user_id, 1, rng.choice(action_types), timestamp)
            for timestamp in timestamps
        ]

    def sample_human_gaps(n):
        return [rng.lognormvariate(3, 1.2) + 1 for _ in range(n)]

    typical_actions = ["view"] * 5 + ["like"]
    rows = [
        action(None, 1, "view", "03-01"),
        action(7, 1, "view", None),
        action(999, 1, "like", "03-01"),
    ]
    for user_id in range(60):
        for n in range(4):
            rows += make_session(
                user_id,
                at("03-01 09:00") + timedelta(days=n),
                sample_human_gaps(rng.randint(5, 20)),
                typical_actions,
            )
    rows += make_session(100, at("03-01 09:00"), [120] * 59, typical_actions)
    rows += (
        make_session(101, at("03-01 09:00"), sample_human_gaps(40), typical_actions) * 3
    )
    for n in range(20):
        rows += make_session(
            103, at("02-01 09:00") + timedelta(days=n), sample_human_gaps(12), ["like"]
        )
    for n in range(60):
        rows += make_session(
            104, at("01-01 09:00") + timedelta(days=n), sample_human_gaps(12), ["view"]
        )
    for hour in range(48):
        rows += make_session(
            102,
            at("03-01") + timedelta(hours=hour),
            sample_human_gaps(4),
            typical_actions,
        )
    rows += make_session(105, at("01-01"), [12 * 3600] * 138, typical_actions)
    for n in range(20):
        rows += make_session(
            106,
            at("02-01 09:55") + timedelta(days=n),
            [rng.randint(59, 61) for _ in range(12)],
            typical_actions,
        )

    scores_df = automation.automated_account_scores(create_activity_df(spark, rows))
    flagged_rows = collect_sorted_rows(
        scores_df.where("looks_automated"), "user_id", "main_signal"
    )
    expected_signals = [
        "regularity",
        "pace",
        "stamina",
        "liking",
        "scraping",
        "regularity",
        "beat",
    ]
    assert flagged_rows == list(enumerate(expected_signals, 100))


@pytest.mark.parametrize("broadcast_limit", [0, 10])
def test_excludes_only_flagged_accounts(
    spark, awkward_dir, low_skew_limit, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_limit)
    feed_df = inputs.feed(spark, awkward_dir)
    scores_df = spark.sql(
        "VALUES (1L, true), (2L, false), (3L, true) AS t(user_id, looks_automated)"
    )
    expected_df = feed_df.where("user_id IS NULL OR user_id NOT IN (1, 3)")
    assert_same_rows(
        automation.exclude_automated_accounts(feed_df, scores_df), expected_df
    )


def test_flagged_account_count_is_within_expected_range(spark, data_dir):
    assert (
        1
        <= models.automated_account_scores(spark, data_dir)
        .where("looks_automated")
        .count()
        <= 10
    )


def test_review_agreement_uses_latest_conclusive_verdict_per_account(spark):
    score_rows = [(1, 25.0), (2, 6.0), (3, 5.99), (4, 7.0), (5, 0.0), (6, 6.5)]
    scores_df = spark.createDataFrame(
        score_rows, "user_id bigint, automation_score double"
    )
    reviews = [
        make_account_review(1, 1, "03-01", " AUTOMATED "),
        make_account_review(2, 1, "03-02", "unclear"),
        make_account_review(3, 2, "03-01", "automated"),
        make_account_review(4, 2, "03-01", "person"),
        make_account_review(6, 3, "03-01", "person"),
        make_account_review(5, 3, "03-02", "automated"),
        make_account_review(7, 4, "03-01", "shared"),
        make_account_review(8, 6, "03-01", None),
        make_account_review(9, None, "03-01", "automated"),
        make_account_review(10, 999, "03-01", "automated"),
    ]
    actual_rows = automation.review_agreement(
        scores_df, create_df(spark, "account_reviews", reviews * 2)
    ).collect()
    assert list(map(tuple, actual_rows)) == [
        *((threshold, 5, 2, 2, 0, 0.5, 1.0) for threshold in range(1, 6)),
        (6, 4, 1, 2, 1, 1 / 3, 0.5),
        (7, 2, 1, 1, 1, 0.5, 0.5),
        *((threshold, 1, 1, 0, 1, 1.0, 0.5) for threshold in range(8, 11)),
    ]


def test_report_excludes_only_accounts_flagged_before_run_date(spark, tmp_path):
    def make_views(user_id, start, offsets):
        return [
            action(user_id, 1, "view", at(start) + timedelta(seconds=offset))
            for offset in offsets
        ]

    human_rows = [
        row
        for user_id in range(10)
        for row in make_views(user_id, "03-09 09:00", (n**3 for n in range(20)))
    ]
    bot_rows = make_views(100, "03-09 09:00", range(0, 7200, 120))
    future_bot_rows = make_views(200, "03-09 09:00", [0])
    logs = {
        "feed_actions": human_rows + bot_rows + future_bot_rows,
        "message_actions": [message(1, 2, "03-09 09:00")],
    }
    input_dir = write_data_folder(tmp_path, **logs)
    expected = [(parse_date("03-09"), 201, 11, 11)]
    columns = ("event_date", "views", "app_dau", "new_users")
    assert (
        collect_sorted_rows(
            models.app_daily_without_automated(spark, input_dir), *columns
        )
        == expected
    )

    write_data_folder(
        tmp_path, feed_actions=make_views(200, "03-10", range(0, 200_000, 120))
    )
    assert collect_sorted_rows(
        models.automated_account_scores(spark, input_dir).where("looks_automated"),
        "user_id",
    ) == [(100,), (200,)]
    assert (
        collect_sorted_rows(
            models.app_daily_without_automated(spark, input_dir), *columns
        )
        == expected
    )


def test_training_and_scoring_use_same_feature_rounding(spark):
    train_df = spark.range(400).select(
        (col("id") % 20 / 100).alias("x"), (col("id") % 20 > 9).alias("label")
    )
    for decimals, distinct_scores in ((1, 3), (2, 20)):
        probability = fit_logistic_regression(
            train_df, {"x": col("x")}, "label", decimals
        )
        assert train_df.select(probability).distinct().count() == distinct_scores
