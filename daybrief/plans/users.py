"""User-level profiles, sessions and engagement metrics."""

from pyspark.sql import DataFrame, SparkSession

from daybrief.metrics import users
from daybrief.periods import Period
from daybrief.plans import inputs
from daybrief.plans import sql_parts as sql
from daybrief.plans.inputs import HISTORY


def user_activity_summary(
    spark: SparkSession, data_dir: str, period: Period = HISTORY
) -> DataFrame:
    """Summarize activity in one row per user, for lookups and outreach segmentation."""
    return users.user_activity_summary(inputs.activity(spark, data_dir), period)


USER_ACTIVITY_SUMMARY_SQL = f"""{sql.WITH_LOGS},
visits AS (SELECT DISTINCT user_id, event_date FROM history),
streaks(user_id, event_date, days) AS (
    SELECT user_id, event_date, 1::BIGINT FROM visits
    UNION ALL
    SELECT visits.user_id, visits.event_date, days + 1
    FROM streaks JOIN visits ON visits.user_id = streaks.user_id AND visits.event_date = streaks.event_date + 1)
SELECT user_id, min(event_date) AS first_day, max(event_date) AS last_day,
    count(DISTINCT event_date) AS active_days, longest_streak, {sql.VOLUMES}, count(DISTINCT post_id) AS posts,
    count(DISTINCT receiver_id) FILTER (receiver_id <> user_id) AS contacts
FROM history JOIN (SELECT user_id, max(days) AS longest_streak FROM streaks GROUP BY user_id) USING (user_id)
GROUP BY user_id, longest_streak"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize user activity with a 30-minute inactivity timeout and count the events in each session."""
    return users.user_sessions(inputs.activity(spark, data_dir))


USER_SESSIONS_SQL = f"""{sql.WITH_LOGS},
starts AS (
    SELECT user_id, time FROM activity WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY user_id, time
    QUALIFY coalesce(time - lag(time) OVER (PARTITION BY user_id ORDER BY time) >= INTERVAL 30 MINUTE, true)),
sessions AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY time) AS session_no FROM starts)
SELECT user_id, session_no, min(time) AS session_start, max(time) AS session_end, count(*) AS row_count,
    {sql.VOLUMES}
FROM activity ASOF JOIN sessions USING (user_id, time) WHERE time IS NOT NULL GROUP BY user_id, session_no"""


def action_flow_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily transitions between actions within sessions, including session starts and ends."""
    return users.action_flow_daily(inputs.activity(spark, data_dir))


ACTION_FLOW_DAILY_SQL = f"""{sql.WITH_LOGS},
steps AS (
    SELECT DISTINCT user_id, time, event_date,
        if(log_name = 'message', 'message', if(action IN ('view', 'like'), action, 'other')) AS step
    FROM activity WHERE user_id IS NOT NULL AND time IS NOT NULL),
linked AS (
    SELECT *, coalesce(time - lag(time) OVER visit >= INTERVAL 30 MINUTE, true) AS opens,
        if(lead(time) OVER visit - time < INTERVAL 30 MINUTE, lead(step) OVER visit, 'end') AS next_step
    FROM steps
    WINDOW visit AS (PARTITION BY user_id ORDER BY time, list_position(['view', 'like', 'other', 'message'], step)))
SELECT event_date, from_step, to_step, count(*) AS moves, {sql.USERS} AS move_users,
    count(*) / sum(count(*)) OVER (PARTITION BY event_date, from_step) AS share
FROM (
    SELECT user_id, event_date, step AS from_step, next_step AS to_step FROM linked
    UNION ALL SELECT user_id, event_date, 'start', step FROM linked WHERE opens)
GROUP BY event_date, from_step, to_step"""


def engagement_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily percentiles of per-user activity, since the mean alone hides typical and heavy usage."""
    return users.engagement_percentiles(inputs.activity(spark, data_dir))


ENGAGEMENT_PERCENTILES_SQL = f"""{sql.WITH_LOGS},
samples AS (
    SELECT event_date, metric, list_sort(list(value)) AS sorted, count(*) AS n
    FROM (
        SELECT event_date, user_id, 'views' AS metric, {sql.VIEWS} AS value FROM feed GROUP BY 1, 2
        UNION ALL SELECT event_date, user_id, 'likes', {sql.LIKES} FROM feed GROUP BY 1, 2
        UNION ALL SELECT event_date, user_id, 'messages', count(*) FROM messenger GROUP BY 1, 2)
    WHERE event_date IS NOT NULL AND user_id IS NOT NULL GROUP BY event_date, metric)
SELECT event_date, metric, n AS user_count, list_avg(sorted) AS mean_value, sorted[(50 * n + 99) // 100] AS p50,
    sorted[(90 * n + 99) // 100] AS p90, sorted[(99 * n + 99) // 100] AS p99, sorted[n] AS max_value
FROM samples"""
