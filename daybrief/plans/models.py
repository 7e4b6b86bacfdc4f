"""Query plans for predictions, forecasts and segmentation. Backtests use the report's last week as the holdout."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from daybrief.metrics.daily import LOOKBACK_DAYS, app_daily
from daybrief.models import automation, churn, forecast, likes, segments
from daybrief.periods import Period
from daybrief.plans import inputs
from daybrief.plans import sql_parts as sql
from daybrief.plans.inputs import HISTORY, RUN_DATE


def churn_prediction(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return last week's churn probability and actual outcome for each user active the week before."""
    return churn.churn_prediction(
        inputs.activity(spark, data_dir), Period.before(as_of, 7).first
    )


def like_propensity(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the predicted like probability and actual outcome for posts viewed in the last week."""
    return likes.like_propensity(inputs.feed(spark, data_dir), Period.before(as_of, 7))


def user_segments(
    spark: SparkSession, data_dir: str, period: Period = HISTORY, seed: int = 0
) -> DataFrame:
    """Cluster users into five segments by visit frequency and view, like and message volume."""
    return segments.user_segments(inputs.activity(spark, data_dir), period, seed=seed)


def hourly_audience_forecast(
    spark: SparkSession, data_dir: str, period: Period = HISTORY
) -> DataFrame:
    """Forecast hourly active users per OS for the period's last week from the preceding weeks."""
    last_week = Period(period.last - timedelta(days=6), period.last)
    return forecast.hourly_audience_forecast(
        inputs.activity(spark, data_dir), period.first, last_week
    )


def automated_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's automation score from its event rate, active hours, regularity and action mix."""
    return automation.automated_account_scores(inputs.activity(spark, data_dir))


def automation_review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged accounts and measure agreement with moderator reviews at each automation score threshold."""
    scores = automated_account_scores(spark, data_dir)
    return automation.review_agreement(scores, inputs.account_reviews(spark, data_dir))


def app_daily_without_automated(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute daily app metrics, excluding accounts flagged as automated from activity before the run date."""
    activity = inputs.activity(spark, data_dir)
    scores = automation.automated_account_scores(
        activity.filter(activity["event_date"] < as_of)
    )
    lookback_activity = activity.filter(Period.before(as_of, LOOKBACK_DAYS).covers())
    return app_daily(
        automation.exclude_automated_accounts(lookback_activity, scores), as_of
    )


def audience_state_projection(
    spark: SparkSession, data_dir: str, period: Period = HISTORY
) -> DataFrame:
    """Project user counts per activity state for the next 30 days at current acquisition and transition rates."""
    return forecast.audience_state_projection(inputs.activity(spark, data_dir), period)


AUDIENCE_STATE_PROJECTION_SQL = f"""{sql.WITH_LOGS},
names(state) AS (VALUES ('new'), ('active'), ('idle'), ('dormant')),
states AS MATERIALIZED (
    SELECT user_id, day, CASE WHEN day = min(event_date) THEN 'new' WHEN day = max(event_date) THEN 'active'
        WHEN day - max(event_date) <= 6 THEN 'idle' ELSE 'dormant' END AS state
    FROM calendar JOIN (SELECT DISTINCT user_id, event_date FROM history) ON event_date <= day
    GROUP BY user_id, day),
moves AS (
    SELECT one.state AS origin, two.state AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY one.state) AS rate
    FROM states AS one JOIN states AS two ON two.user_id = one.user_id AND two.day = one.day + 1
    WHERE two.day > {sql.LAST_DAY} - 28 GROUP BY one.state, two.state),
rates AS MATERIALIZED (
    SELECT one.state AS origin, two.state AS target,
        coalesce(rate, (one.state = two.state AND one.state NOT IN (SELECT origin FROM moves))::INT) AS rate
    FROM names AS one CROSS JOIN names AS two
    LEFT JOIN moves ON moves.origin = one.state AND moves.target = two.state),
arrivals AS (SELECT count(*) / 28 FROM states WHERE state = 'new' AND day > {sql.LAST_DAY} - 28),
projection(forecast_date, state, expected_users) AS (
    SELECT {sql.LAST_DAY}, names.state, count(user_id)::DOUBLE
    FROM names LEFT JOIN states ON states.state = names.state AND day = {sql.LAST_DAY} GROUP BY names.state
    UNION ALL
    SELECT forecast_date + 1, target, if(target = 'new', (FROM arrivals), sum(expected_users * rate))
    FROM projection JOIN rates ON origin = state
    WHERE forecast_date < {sql.LAST_DAY} + 30 GROUP BY forecast_date, target)
SELECT * FROM projection WHERE forecast_date > {sql.LAST_DAY}"""
