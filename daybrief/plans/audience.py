"""Audience metrics over the full history, by time zone, segment, rolling window and calendar period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from daybrief.metrics import audience
from daybrief.periods import Period
from daybrief.plans import inputs
from daybrief.plans import sql_parts as sql
from daybrief.plans.inputs import HISTORY

REPORTING_ZONES = ("UTC", "+03:00", "Asia/Kolkata", "America/New_York")

WITH_AUDIENCES = f"""{sql.WITH_LOGS},
audiences AS (
    SELECT * FROM (SELECT event_date, {sql.USERS} AS app_dau FROM activity WHERE time IS NOT NULL GROUP BY 1)
    LEFT JOIN (SELECT event_date, {sql.USERS} AS feed_dau FROM feed GROUP BY 1) USING (event_date)
    LEFT JOIN (SELECT event_date, {sql.USERS} AS messenger_dau FROM messenger GROUP BY 1) USING (event_date))"""


def dau_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard's DAU changes for the full history, including days that the report drops."""
    return audience.dau_change_history(inputs.activity(spark, data_dir))


DAU_CHANGE_HISTORY_SQL = f"""{WITH_AUDIENCES}
SELECT *, {sql.changes("audiences", dod=1, wow=7)} FROM audiences AS today"""


def local_day_metrics(
    spark: SparkSession, data_dir: str, zones: Sequence[str] = REPORTING_ZONES
) -> DataFrame:
    """Aggregate the daily metrics by local date in each reporting time zone."""
    return audience.local_day_metrics(inputs.activity(spark, data_dir), zones)


LOCAL_DAY_METRICS_SQL = f"""{sql.WITH_LOGS},
zones(time_zone, rules) AS (VALUES
    ('UTC', 'UTC'), ('+03:00', 'Etc/GMT-3'), ('Asia/Kolkata', 'Asia/Kolkata'),
    ('America/New_York', 'America/New_York'))
SELECT time_zone, timezone(rules, timezone('UTC', time))::DATE AS local_date, {sql.VOLUMES},
    {sql.USERS} AS app_dau
FROM activity, zones WHERE time IS NOT NULL GROUP BY ALL"""


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of daily metrics over OS and source, for dashboard drill-down."""
    return audience.segment_cube(inputs.activity(spark, data_dir))


SEGMENT_CUBE_SQL = f"""{sql.WITH_LOGS}
SELECT event_date, coalesce(system, 'all') AS os_group, coalesce(channel, 'all') AS source_group,
    {sql.VOLUMES}, {sql.CTR} AS ctr, count(DISTINCT post_id) AS posts, {sql.USERS} AS app_dau
FROM (SELECT *, {sql.OS_GROUP} AS system, {sql.SOURCE_GROUP} AS channel FROM activity WHERE time IS NOT NULL)
GROUP BY event_date, CUBE (system, channel)"""


def rolling_active_users(
    spark: SparkSession, data_dir: str, period: Period = HISTORY
) -> DataFrame:
    """Return DAU, WAU, MAU, cumulative users and stickiness (DAU/MAU) for each day."""
    return audience.rolling_active_users(inputs.activity(spark, data_dir), period)


ROLLING_ACTIVE_USERS_SQL = f"""{sql.WITH_LOGS}
SELECT day AS event_date, {sql.USERS} FILTER (seen = day) AS dau, {sql.USERS} FILTER (seen > day - 7) AS wau,
    {sql.USERS} FILTER (seen > day - 30) AS mau, {sql.USERS} AS total_users, dau / nullif(mau, 0) AS stickiness
FROM calendar LEFT JOIN (SELECT DISTINCT user_id, event_date AS seen FROM history) ON seen <= day
GROUP BY day"""


def calendar_period_metrics(
    spark: SparkSession, data_dir: str, period: Period = HISTORY
) -> DataFrame:
    """Aggregate metrics by calendar week and month, since distinct user counts are not additive across days."""
    return audience.calendar_period_metrics(inputs.activity(spark, data_dir), period)


CALENDAR_PERIOD_METRICS_SQL = f"""{sql.WITH_LOGS},
grains(grain, span) AS (VALUES ('week', INTERVAL 7 DAY), ('month', INTERVAL 1 MONTH)),
periods AS (
    SELECT grain, span, date_trunc(grain, event_date)::DATE AS period_start,
        date_trunc(grain, event_date) + span <= {sql.LAST_DAY} + 1 AS complete, {sql.VOLUMES}, {sql.CTR} AS ctr,
        count(DISTINCT post_id) AS posts, {sql.USERS} FILTER (log_name = 'feed') AS feed_users,
        {sql.USERS} FILTER (log_name = 'message') AS messenger_users, {sql.USERS} AS app_users
    FROM activity, grains WHERE {sql.IN_HISTORY} GROUP BY ALL)
SELECT this.* EXCLUDE (span),
    if(this.complete, (this.app_users - base.app_users) / nullif(base.app_users, 0), NULL) AS app_users_change
FROM periods AS this
LEFT JOIN periods AS base ON base.grain = this.grain AND base.period_start + base.span = this.period_start"""


def product_overlap_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily users of the feed only, the messenger only, and both products."""
    return audience.product_overlap_daily(inputs.activity(spark, data_dir))


PRODUCT_OVERLAP_DAILY_SQL = f"""{sql.WITH_LOGS},
users AS (
    SELECT event_date, list_sort(list(DISTINCT log_name)) AS used
    FROM activity WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY event_date, user_id)
SELECT event_date, count(*) FILTER (used = ['feed']) AS feed_only,
    count(*) FILTER (used = ['message']) AS messenger_only, count(*) FILTER (len(used) = 2) AS both_products,
    both_products / count(*) AS both_share
FROM users GROUP BY event_date"""
