"""User acquisition, onboarding and retention queries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from daybrief.metrics import growth
from daybrief.periods import Period
from daybrief.plans import inputs
from daybrief.plans import sql_parts as sql
from daybrief.plans.inputs import HISTORY

_WITH_COHORTS = f"""{sql.WITH_LOGS},
cohorts AS (
    SELECT user_id, event_date AS cohort_date, CASE WHEN bool_or(source = 'ads') THEN 'ads'
        WHEN bool_or(source = 'organic') THEN 'organic' ELSE 'other' END AS channel
    FROM (SELECT * FROM history QUALIFY event_date = min(event_date) OVER (PARTITION BY user_id))
    GROUP BY user_id, event_date)"""


def cohort_retention(
    spark: SparkSession, data_dir: str, period: Period = HISTORY
) -> DataFrame:
    """Compute daily retention by cohort date and acquisition channel."""
    return growth.cohort_retention(inputs.activity(spark, data_dir), period)


COHORT_RETENTION_SQL = f"""{_WITH_COHORTS}
SELECT cohort_date, channel, (day - cohort_date)::INT AS age_days, count(*) AS cohort_users,
    count(visits.user_id) AS retained_users, retained_users / cohort_users AS retention
FROM cohorts JOIN calendar ON day >= cohort_date
LEFT JOIN (SELECT DISTINCT user_id, event_date FROM history) AS visits
    ON visits.user_id = cohorts.user_id AND event_date = day
GROUP BY cohort_date, channel, day"""


def weekly_growth_accounting(
    spark: SparkSession, data_dir: str, period: Period = HISTORY
) -> DataFrame:
    """Count first-time, retained, resurrected and churned users per week."""
    return growth.weekly_growth_accounting(inputs.activity(spark, data_dir), period)


WEEKLY_GROWTH_ACCOUNTING_SQL = f"""{sql.WITH_LOGS},
weeks AS (SELECT day AS week_start FROM calendar WHERE isodow(day) = 1 AND day + 6 <= {sql.LAST_DAY}),
users AS (SELECT list(DISTINCT date_trunc('week', event_date)::DATE) AS seen FROM history GROUP BY user_id),
states AS (
    SELECT week_start, week_start IN seen AS is_here, (week_start - 7) IN seen AS was_here,
        week_start = list_min(seen) AS is_first
    FROM weeks LEFT JOIN users ON true)
SELECT week_start, count(*) FILTER (is_here) AS active_users, count(*) FILTER (is_first) AS first_time,
    count(*) FILTER (is_here AND was_here) AS retained,
    count(*) FILTER (is_here AND NOT was_here AND NOT is_first) AS resurrected,
    count(*) FILTER (was_here AND NOT is_here) AS churned
FROM states GROUP BY week_start"""


def new_user_breakdown(
    spark: SparkSession, data_dir: str, period: Period = HISTORY
) -> DataFrame:
    """Measure how much the latest report overcounts new users by including those who returned or changed source."""
    as_of = period.last + timedelta(days=1)
    return growth.new_user_breakdown(
        inputs.activity(spark, data_dir), as_of, period.first
    )


NEW_USER_BREAKDOWN_SQL = f"""{sql.WITH_LOGS},
newcomers AS (
    SELECT DISTINCT user_id AS newcomer, min(event_date) AS day
    FROM history WHERE {sql.in_last_days(30)} GROUP BY user_id, source),
classed AS (
    SELECT day, CASE
        WHEN EXISTS (FROM history WHERE user_id = newcomer AND event_date < day AND {sql.in_last_days(30)}) THEN 1
        WHEN EXISTS (FROM history WHERE user_id = newcomer AND event_date < {sql.AS_OF} - 30) THEN 2
        ELSE 3 END AS class
    FROM newcomers WHERE day >= {sql.AS_OF} - 8)
SELECT day AS event_date, count(*) AS new_users, count(*) FILTER (class = 1) AS changed_source,
    count(*) FILTER (class = 2) AS came_back, count(*) FILTER (class = 3) AS first_time
FROM classed GROUP BY day"""


def onboarding_funnel(
    spark: SparkSession, data_dir: str, period: Period = HISTORY
) -> DataFrame:
    """Compute new users' first-week funnel from view to like to message, by cohort date and channel."""
    return growth.onboarding_funnel(inputs.activity(spark, data_dir), period)


ONBOARDING_FUNNEL_SQL = f"""{_WITH_COHORTS},
first_week AS (SELECT * FROM history JOIN cohorts USING (user_id) WHERE event_date <= cohort_date + 6),
viewing AS (
    SELECT *, min(time) FILTER (action = 'view') OVER (PARTITION BY user_id) AS viewed_at FROM first_week),
liking AS (
    SELECT *, min(time) FILTER (action = 'like' AND time >= viewed_at) OVER (PARTITION BY user_id) AS liked_at
    FROM viewing)
SELECT cohort_date, channel, cohort_date + 6 <= {sql.LAST_DAY} AS complete, {sql.USERS} AS cohort_users,
    {sql.USERS} FILTER (viewed_at IS NOT NULL) AS viewed, {sql.USERS} FILTER (liked_at IS NOT NULL) AS liked,
    {sql.USERS} FILTER (log_name = 'message' AND time >= liked_at) AS messaged
FROM liking GROUP BY cohort_date, channel"""


def source_attribution(
    spark: SparkSession, data_dir: str, period: Period = HISTORY
) -> DataFrame:
    """Attribute users to sources under any-touch, first-touch, last-touch and equal-credit models."""
    return growth.source_attribution(inputs.activity(spark, data_dir), period)


SOURCE_ATTRIBUTION_SQL = f"""{sql.WITH_LOGS},
users AS (
    SELECT list(DISTINCT source) AS sources, first(source ORDER BY time, source) AS earliest,
        first(source ORDER BY time DESC, source) AS latest
    FROM history WHERE source IS NOT NULL GROUP BY user_id)
SELECT source, count(*) AS any_touch, count(*) FILTER (source = earliest) AS first_touch,
    count(*) FILTER (source = latest) AS last_touch, sum(1 / len(sources)) AS split_credit
FROM (SELECT *, unnest(sources) AS source FROM users) GROUP BY source"""


def invitation_chains(
    spark: SparkSession, data_dir: str, period: Period = HISTORY
) -> DataFrame:
    """Infer each user's inviter from messages, and trace each invitation chain to its root user and source."""
    return growth.invitation_chains(inputs.activity(spark, data_dir), period)


INVITATION_CHAINS_SQL = f"""{sql.WITH_LOGS},
arrivals AS (
    SELECT user_id, min(time) AS arrived, first(source ORDER BY time, source NULLS LAST) AS source
    FROM history GROUP BY user_id),
users AS (
    SELECT user_id, source, (
        SELECT sent.user_id FROM history AS sent
        WHERE sent.receiver_id = arrivals.user_id AND sent.time < arrived
        ORDER BY sent.time, sent.user_id LIMIT 1) AS inviter_id
    FROM arrivals),
chains(user_id, inviter_id, root_id, depth, root_source) AS (
    SELECT user_id, inviter_id, user_id, 0, source FROM users WHERE inviter_id IS NULL
    UNION ALL
    SELECT users.user_id, users.inviter_id, root_id, depth + 1, root_source
    FROM chains JOIN users ON users.inviter_id = chains.user_id)
SELECT * FROM chains"""
