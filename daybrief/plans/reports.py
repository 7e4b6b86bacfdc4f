"""Query plans for the metrics, text and chart data of the daily feed and app reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybrief.metrics import daily, reports
from daybrief.plans import inputs
from daybrief.plans import sql_parts as sql
from daybrief.plans.inputs import RUN_DATE
from daybrief.sources.schemas import FEED, MESSAGES
from daybrief.sources.sql import run_sql

# Example Spark SQL query, used as the default for :func:`sql_query`.
FEED_WEEK_QUERY = """
SELECT row_number() OVER (ORDER BY event_date) AS position,
       event_date,
       count_if(action = 'like') AS likes,
       count_if(action = 'view') AS views,
       try_divide(count_if(action = 'like'), count_if(action = 'view')) AS ctr,
       count(DISTINCT user_id) AS feed_dau
FROM feed_actions
WHERE event_date >= date_sub(:as_of, 7) AND event_date < :as_of
GROUP BY event_date
ORDER BY position"""


def feed_kpis(spark: SparkSession, data_dir: str, as_of: date = RUN_DATE) -> DataFrame:
    """Compute daily feed likes, views, CTR and DAU for the seven days before ``as_of``."""
    return daily.feed_kpis(inputs.feed(spark, data_dir), as_of).orderBy("event_date")


FEED_KPIS_SQL = f"""{sql.WITH_LOGS}
SELECT event_date, {sql.FEED_METRICS} FROM feed WHERE {sql.in_last_days(7)} GROUP BY event_date"""


def feed_daily(spark: SparkSession, data_dir: str, as_of: date = RUN_DATE) -> DataFrame:
    """Compute daily feed likes, views, CTR, DAU and distinct posts for the app report's eight-day window."""
    return daily.feed_daily(inputs.feed(spark, data_dir), as_of)


FEED_DAILY_SQL = f"""{sql.WITH_LOGS}
SELECT event_date, {sql.FEED_METRICS}, count(DISTINCT post_id) AS posts
FROM feed WHERE {sql.in_last_days(8)} GROUP BY event_date"""


def messenger_daily(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Count daily distinct senders and total messages for the app report's eight-day window."""
    return daily.messenger_daily(inputs.messages(spark, data_dir), as_of)


MESSENGER_DAILY_SQL = f"""{sql.WITH_LOGS}
SELECT event_date, {sql.USERS} AS messenger_dau, {sql.MESSAGES} AS messages
FROM messenger WHERE {sql.in_last_days(8)} GROUP BY event_date"""


def audience_daily(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute DAU across feed and messenger, in total and by OS, for the app report's eight-day window."""
    return daily.audience_daily(inputs.activity(spark, data_dir), as_of)


AUDIENCE_DAILY_SQL = f"""{sql.WITH_LOGS}
SELECT event_date, {sql.USERS} AS app_dau,
    {sql.USERS} FILTER (os = 'Android') AS android_dau, {sql.USERS} FILTER (os = 'iOS') AS ios_dau
FROM activity WHERE {sql.in_last_days(8)} GROUP BY event_date"""


def new_users_daily(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Count daily new users, in total and by acquisition source, for the app report's eight-day window."""
    return daily.new_users_daily(inputs.activity(spark, data_dir), as_of)


NEW_USERS_DAILY_SQL = f"""{sql.WITH_LOGS},
arrivals AS (
    SELECT * FROM activity WHERE {sql.in_last_days(30)}
    QUALIFY event_date = min(event_date) OVER (PARTITION BY user_id, source))
SELECT event_date, {sql.USERS} AS new_users,
    {sql.USERS} FILTER (source = 'organic') AS new_organic, {sql.USERS} FILTER (source = 'ads') AS new_ads
FROM arrivals WHERE {sql.in_last_days(8)} GROUP BY event_date"""


def app_daily(spark: SparkSession, data_dir: str, as_of: date = RUN_DATE) -> DataFrame:
    """Compute the 13 daily metrics used by the app report's text and charts."""
    return daily.app_daily(inputs.activity(spark, data_dir), as_of).orderBy(
        "event_date"
    )


APP_DAILY_SQL = f"""
SELECT * FROM ({FEED_DAILY_SQL})
JOIN ({MESSENGER_DAILY_SQL}) USING (event_date)
JOIN ({AUDIENCE_DAILY_SQL}) USING (event_date)
JOIN ({NEW_USERS_DAILY_SQL}) USING (event_date)"""


def app_scorecard(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return metrics for the day before ``as_of``, with day-over-day and week-over-week DAU changes."""
    return daily.app_scorecard(
        daily.app_daily(inputs.activity(spark, data_dir), as_of), as_of
    )


APP_SCORECARD_SQL = f"""
WITH days AS ({APP_DAILY_SQL})
SELECT *, {sql.changes("days", dod=1, wow=7)} FROM days AS today WHERE event_date = {sql.AS_OF} - 1"""


def feed_report_text(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Render the feed report text for the day before ``as_of``."""
    return reports.feed_report_text(
        daily.feed_kpis(inputs.feed(spark, data_dir), as_of), as_of
    )


FEED_REPORT_TEXT_SQL = f"""
SELECT event_date, concat_ws(chr(10), 'Feed report for ' || event_date, 'Views: ' || views, 'Likes: ' || likes,
    'DAU: ' || feed_dau, 'CTR: ' || {sql.percent("ctr")}) AS text
FROM ({FEED_KPIS_SQL}) WHERE event_date = {sql.AS_OF} - 1"""


def app_report_text(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    template: str = reports.APP_TEMPLATE,
) -> DataFrame:
    """Render the app scorecard as report text using ``template``."""
    return reports.app_report_text(
        daily.app_daily(inputs.activity(spark, data_dir), as_of), as_of, template
    )


def _audience_line_sql(metric: str) -> str:
    return f"""'DAU: ' || {metric} || ' (' || {sql.percent(f"{metric}_dod", "+")} || ' day over day, '
        || {sql.percent(f"{metric}_wow", "+")} || ' week over week)'"""


APP_REPORT_TEXT_SQL = f"""
SELECT event_date, concat_ws(chr(10),
    'App report for ' || event_date, {_audience_line_sql("app_dau")},
    'Android users: ' || android_dau, 'iOS users: ' || ios_dau,
    'New users: ' || new_users, 'New from ads: ' || new_ads, 'New organic: ' || new_organic, '',
    'Feed', 'Views: ' || views, 'Likes: ' || likes, {_audience_line_sql("feed_dau")},
    'CTR: ' || {sql.percent("ctr")}, 'Posts: ' || posts, '',
    'Messenger', {_audience_line_sql("messenger_dau")}, 'Messages: ' || messages) AS text
FROM ({APP_SCORECARD_SQL})"""


def feed_chart_series(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the feed report's chart series: views, likes, DAU and CTR over seven days."""
    return reports.feed_chart_series(
        daily.feed_kpis(inputs.feed(spark, data_dir), as_of)
    )


FEED_CHART_SERIES_SQL = f"""
SELECT metric AS panel, metric, event_date, value
FROM ({FEED_KPIS_SQL}) UNPIVOT INCLUDE NULLS (value FOR metric IN (ctr, views, likes, feed_dau))"""


def app_chart_series(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the app report's chart series: DAU by OS and new users by source."""
    return reports.app_chart_series(
        daily.app_daily(inputs.activity(spark, data_dir), as_of)
    )


APP_CHART_SERIES_SQL = f"""
SELECT if(metric LIKE 'new%', 'new_users', 'dau') AS panel, metric, event_date, value::DOUBLE AS value
FROM ({APP_DAILY_SQL})
UNPIVOT (value FOR metric IN (app_dau, android_dau, ios_dau, new_users, new_organic, new_ads))"""


def sql_query(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    text: str = FEED_WEEK_QUERY,
) -> DataFrame:
    """Run Spark SQL against ``feed_actions`` and ``message_actions``. Defaults to the seven-day feed KPI query."""
    tables = {
        FEED.table: inputs.feed(spark, data_dir),
        MESSAGES.table: inputs.messages(spark, data_dir),
    }
    return run_sql(spark, text, as_of, tables)


SQL_QUERY_SQL = f"SELECT (row_number() OVER (ORDER BY event_date))::INT AS position, * FROM ({FEED_KPIS_SQL})"
