"""Query plans for log data quality: invalid rows, late-arriving data and outages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from daybrief.metrics import quality
from daybrief.periods import Period
from daybrief.plans import inputs
from daybrief.plans import sql_parts as sql
from daybrief.plans.inputs import HISTORY


def log_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, future timestamps, unrecognized values and duplicates per log and load date."""
    return quality.log_quality_audit(inputs.activity(spark, data_dir))


LOG_QUALITY_AUDIT_SQL = f"""{sql.WITH_LOGS}
SELECT log_name, loaded_at::DATE AS load_date, count(*) AS row_count,
    count(*) FILTER (user_id IS NULL) AS null_user, count(*) FILTER (time IS NULL) AS null_time,
    count(*) FILTER (if(log_name = 'feed', post_id, receiver_id) IS NULL) AS null_target,
    count(*) FILTER (time > loaded_at) AS future_time,
    count(*) FILTER (log_name = 'feed') - {sql.VIEWS} - {sql.LIKES} AS other_action,
    count(*) FILTER ({sql.OS_GROUP} = 'other') AS other_os,
    count(*) FILTER ({sql.SOURCE_GROUP} = 'other') AS other_source,
    count(*) - count(DISTINCT activity) AS repeated_rows
FROM activity GROUP BY log_name, load_date"""


def unrecognized_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unrecognized action, OS and source values, with fuzzy matches to known values where available."""
    return quality.unrecognized_values(inputs.activity(spark, data_dir))


UNRECOGNIZED_VALUES_SQL = rf"""{sql.WITH_LOGS},
known(field, value) AS (VALUES
    ('action', 'view'), ('action', 'like'), ('os', 'Android'), ('os', 'iOS'), ('source', 'organic'), ('source', 'ads')),
strays AS (
    -- DuckDB measures distances in bytes, so each character beyond ASCII is first made one.
    SELECT *, lower(regexp_replace(regexp_replace(value, '[^\x00-\x7F]', '?', 'g'), '^\s+|\s+$', '', 'g')) AS plain
    FROM (FROM activity UNPIVOT INCLUDE NULLS (value FOR field IN (action, os, source)))
    ANTI JOIN known USING (field, value) WHERE log_name = 'feed' OR field <> 'action')
SELECT strays.field, strays.value, known.value AS likely_meant, count(*) AS row_count, {sql.USERS} AS users,
    min(loaded_at) AS first_loaded_at
FROM strays LEFT JOIN known ON known.field = strays.field AND levenshtein(plain, lower(known.value)) <= 1
GROUP BY ALL"""


def report_restatement(
    spark: SparkSession, data_dir: str, period: Period = HISTORY
) -> DataFrame:
    """Compare each day's reported metrics with restated totals that include late-arriving rows."""
    return quality.report_restatement(inputs.activity(spark, data_dir), period)


REPORT_RESTATEMENT_SQL = f"""{sql.WITH_LOGS},
marked AS (SELECT *, {sql.LOADED_IN_TIME} AS seen FROM activity WHERE {sql.IN_HISTORY})
SELECT event_date, {sql.VOLUMES}, {sql.USERS} AS app_dau,
    count(*) FILTER (seen AND action = 'view') AS reported_views,
    count(*) FILTER (seen AND action = 'like') AS reported_likes,
    count(user_id) FILTER (seen AND log_name = 'message') AS reported_messages,
    {sql.USERS} FILTER (seen) AS reported_app_dau, count(*) FILTER (seen) / count(*) AS completeness
FROM marked GROUP BY event_date"""


def intraday_alerts(
    spark: SparkSession, data_dir: str, period: Period = HISTORY
) -> DataFrame:
    """Detect hourly outages and spikes that daily metrics would hide. The first 14 days serve as a baseline."""
    alert_period = Period(
        period.first + timedelta(days=quality.ALERT_BASELINE_DAYS), period.last
    )
    return quality.intraday_alerts(inputs.activity(spark, data_dir), alert_period)


INTRADAY_ALERTS_SQL = f"""{sql.WITH_LOGS},
counts AS (
    SELECT log_name, os, hour_start, {sql.USERS} AS active_users
    FROM (SELECT * FROM {sql.hours(sql.FIRST_DAY, sql.LAST_DAY)},
        (VALUES ('feed'), ('message')) AS logs(log_name), (VALUES ('Android'), ('iOS')) AS systems(os))
    LEFT JOIN (SELECT *, date_trunc('hour', time) AS hour_start FROM activity) USING (log_name, os, hour_start)
    GROUP BY ALL),
quartiles AS (
    SELECT now.*, list_sort(list(past.active_users))[4] AS q1, list_sort(list(past.active_users))[11] AS q3
    FROM counts AS now JOIN counts AS past
        ON now.log_name = past.log_name AND now.os = past.os AND hour(now.hour_start) = hour(past.hour_start)
        AND now.hour_start::DATE - past.hour_start::DATE BETWEEN 1 AND 14
    WHERE now.hour_start >= {sql.FIRST_DAY} + 14 GROUP BY ALL)
SELECT *, CASE WHEN active_users < q1 - 1.5 * (q3 - q1) THEN 'low'
    WHEN active_users > q3 + 1.5 * (q3 - q1) THEN 'high' ELSE 'none' END AS alert
FROM quartiles"""
