"""Individual report steps, from raw log to rendered text, for tracing how a metric is derived."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit

from daybrief.functions import measures as m
from daybrief.functions import text
from daybrief.metrics import daily
from daybrief.metrics.audience import audience_history
from daybrief.metrics.reports import FEED_TEMPLATE
from daybrief.operators import activity, series
from daybrief.periods import Period, report_day
from daybrief.plans import inputs, reports
from daybrief.plans import sql_parts as sql
from daybrief.plans.audience import WITH_AUDIENCES
from daybrief.plans.inputs import RUN_DATE
from daybrief.sources.schemas import FEED, MESSAGES

_SHARED_COLUMNS = ("event_date", "user_id", "os", "source")
_FEED_DAYS = f"""{sql.WITH_LOGS},
days AS (SELECT event_date, {sql.FEED_METRICS} FROM feed WHERE time IS NOT NULL GROUP BY event_date)"""


def scan_feed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed log and validate it against its declared schema."""
    return inputs.feed(spark, data_dir).select(*FEED.schema.names)


SCAN_FEED_ACTIONS_SQL = (
    "SELECT user_id, post_id, action, time, os, source, loaded_at FROM feed_actions"
)


def scan_message_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messenger log and validate it against its declared schema."""
    return inputs.messages(spark, data_dir).select(*MESSAGES.schema.names)


SCAN_MESSAGE_ACTIONS_SQL = (
    "SELECT user_id, time, os, source, receiver_id, loaded_at FROM message_actions"
)


def event_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest event time per day; rows without a time are grouped under a null date."""
    by_day = inputs.activity(spark, data_dir).groupBy("event_date")
    return by_day.agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )


EVENT_DAY_SQL = f"""{sql.WITH_LOGS}
SELECT event_date, min(time) AS first_time, max(time) AS last_time FROM activity GROUP BY event_date"""


def relative_day(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return each event date with its age in days on the run date and a flag for each report window."""
    window_days = {
        "in_feed_report": daily.FEED_REPORT_DAYS,
        "in_app_report": daily.APP_REPORT_DAYS,
        "in_lookback": daily.LOOKBACK_DAYS,
    }
    return group_by_day(spark, data_dir).select(
        "event_date",
        datediff(lit(as_of), "event_date").alias("days_ago"),
        *(
            Period.before(as_of, days).covers().alias(name)
            for name, days in window_days.items()
        ),
    )


RELATIVE_DAY_SQL = f"""{sql.WITH_LOGS}
SELECT DISTINCT event_date, ({sql.AS_OF} - event_date)::INT AS days_ago, {sql.in_last_days(7)} AS in_feed_report,
    {sql.in_last_days(8)} AS in_app_report, {sql.in_last_days(30)} AS in_lookback
FROM activity WHERE time IS NOT NULL"""


def trailing_days(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Filter the feed to the last seven complete days, the only rows the feed report reads."""
    week = Period.before(as_of, daily.FEED_REPORT_DAYS)
    return inputs.feed(spark, data_dir).filter(week.covers()).select(*FEED.schema.names)


TRAILING_DAYS_SQL = f"{sql.WITH_LOGS} SELECT * EXCLUDE (event_date, log_name) FROM feed WHERE {sql.in_last_days(7)}"


def project_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns that the messenger log shares with the feed."""
    return inputs.messages(spark, data_dir).select(*_SHARED_COLUMNS)


PROJECT_ACTIVITY_SQL = (
    f"{sql.WITH_LOGS} SELECT event_date, user_id, os, source FROM messenger"
)


def union_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both logs on their shared columns, keeping duplicates."""
    return inputs.activity(spark, data_dir).select("log_name", *_SHARED_COLUMNS)


UNION_ACTIVITY_SQL = (
    f"{sql.WITH_LOGS} SELECT log_name, event_date, user_id, os, source FROM activity"
)


def segment_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows by action, OS and source; anything but an exact known value is grouped as 'other'."""
    known_values = {"action": m.ACTIONS, "os": m.SYSTEMS, "source": m.CHANNELS}
    segments = (
        m.known_or_other(column, values).alias(f"{column}_group")
        for column, values in known_values.items()
    )
    return (
        inputs.feed(spark, data_dir)
        .groupBy(*segments)
        .agg(count("*").alias("row_count"))
    )


SEGMENT_PREDICATE_SQL = f"""
SELECT CASE WHEN action IN ('view', 'like') THEN action ELSE 'other' END AS action_group,
    {sql.OS_GROUP} AS os_group, {sql.SOURCE_GROUP} AS source_group, count(*) AS row_count
FROM feed_actions GROUP BY ALL"""


def group_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each log for every day with activity."""
    by_day = _filter_dated_rows(inputs.activity(spark, data_dir)).groupBy("event_date")
    return by_day.agg(
        count_if(m.in_feed()).alias("feed_rows"),
        count_if(m.in_messenger()).alias("message_rows"),
    )


GROUP_BY_DAY_SQL = f"""{sql.WITH_LOGS}
SELECT event_date, count(*) FILTER (log_name = 'feed') AS feed_rows,
    count(*) FILTER (log_name = 'message') AS message_rows
FROM activity WHERE time IS NOT NULL GROUP BY event_date"""


def conditional_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count likes and views per day."""
    return (
        _filter_dated_rows(inputs.feed(spark, data_dir))
        .groupBy("event_date")
        .agg(m.count_likes(), m.count_views())
    )


CONDITIONAL_COUNT_SQL = f"{_FEED_DAYS} SELECT event_date, likes, views FROM days"


def non_null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messenger rows and messages (rows with a non-null sender) per day."""
    by_day = _filter_dated_rows(inputs.messages(spark, data_dir)).groupBy("event_date")
    return by_day.agg(count("*").alias("message_rows"), m.messages())


NON_NULL_COUNT_SQL = f"""{sql.WITH_LOGS}
SELECT event_date, count(*) AS message_rows, count(user_id) AS messages
FROM messenger WHERE time IS NOT NULL GROUP BY event_date"""


def exact_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct feed users and posts per day."""
    feed_df = _filter_dated_rows(inputs.feed(spark, data_dir))
    dau_df = _compute_daily_feed_kpis(feed_df).select("event_date", "feed_dau")
    return series.join_daily(dau_df, activity.post_totals(feed_df, "event_date"))


EXACT_DISTINCT_SQL = f"""{sql.WITH_LOGS}
SELECT event_date, {sql.USERS} AS feed_dau, count(DISTINCT post_id) AS posts
FROM feed WHERE time IS NOT NULL GROUP BY event_date"""


def conditional_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per day, overall and by OS. A user active on both platforms counts toward each."""
    totals_df = activity.activity_totals(
        _filter_dated_rows(inputs.activity(spark, data_dir)), "event_date"
    )
    return totals_df.select("event_date", *daily.AUDIENCE_COLUMNS)


CONDITIONAL_DISTINCT_SQL = f"""{sql.WITH_LOGS}
SELECT event_date, {sql.USERS} AS app_dau,
    {sql.USERS} FILTER (os = 'Android') AS android_dau, {sql.USERS} FILTER (os = 'iOS') AS ios_dau
FROM activity WHERE time IS NOT NULL GROUP BY event_date"""


def distinct_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate both logs to one row per log, day, user and OS."""
    return activity.distinct_user_days(inputs.activity(spark, data_dir), "os")


DISTINCT_USER_DAYS_SQL = f"""{sql.WITH_LOGS}
SELECT DISTINCT log_name, event_date, user_id, os FROM activity WHERE time IS NOT NULL"""


def first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-seen date of each (user, source) pair over the full feed history."""
    first_seen_df = activity.first_seen(
        _filter_dated_rows(inputs.feed(spark, data_dir))
    )
    return first_seen_df.select("user_id", "source", "event_date")


FIRST_SEEN_SQL = f"""{sql.WITH_LOGS}
SELECT user_id, source, min(event_date) AS event_date FROM feed WHERE time IS NOT NULL GROUP BY ALL"""


def first_seen_across_logs(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the first-seen date of each (user, source) pair in the lookback window, per log and overall."""
    lookback = Period.before(as_of, daily.LOOKBACK_DAYS)
    return activity.first_seen(
        inputs.activity(spark, data_dir).filter(lookback.covers())
    )


FIRST_SEEN_ACROSS_LOGS_SQL = f"""{sql.WITH_LOGS}
SELECT user_id, source, min(event_date) FILTER (log_name = 'feed') AS feed_first_day,
    min(event_date) FILTER (log_name = 'message') AS messenger_first_day, min(event_date) AS event_date
FROM activity WHERE {sql.in_last_days(30)} GROUP BY user_id, source"""


def having_recent_days(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Count new (user, source) pairs on each of the last eight days, using a 30-day lookback."""
    first_seen_df = first_seen_across_logs(spark, data_dir, as_of)
    daily_counts_df = first_seen_df.groupBy("event_date").agg(
        count("*").alias("new_pairs")
    )
    return daily_counts_df.filter(Period.before(as_of, daily.APP_REPORT_DAYS).covers())


HAVING_RECENT_DAYS_SQL = f"""
SELECT event_date, count(*) AS new_pairs FROM ({FIRST_SEEN_ACROSS_LOGS_SQL})
GROUP BY event_date HAVING {sql.in_last_days(8)}"""


def join_daily(spark: SparkSession, data_dir: str, as_of: date = RUN_DATE) -> DataFrame:
    """Build the app report table, keeping the partial days it normally drops; nulls mark the missing metrics."""
    return daily.app_daily(
        inputs.activity(spark, data_dir), as_of, keep_partial_days=True
    )


JOIN_DAILY_SQL = f"""
SELECT * FROM ({reports.FEED_DAILY_SQL})
FULL JOIN ({reports.MESSENGER_DAILY_SQL}) USING (event_date)
FULL JOIN ({reports.AUDIENCE_DAILY_SQL}) USING (event_date)
FULL JOIN ({reports.NEW_USERS_DAILY_SQL}) USING (event_date)"""


def order_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily feed report metrics in ascending date order."""
    return _compute_daily_feed_kpis(inputs.feed(spark, data_dir)).orderBy("event_date")


ORDER_BY_DAY_SQL = f"{_FEED_DAYS} SELECT * FROM days ORDER BY event_date"


def metrics_on_day(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the feed report metrics for the report day only."""
    return series.filter_to_day(
        _compute_daily_feed_kpis(inputs.feed(spark, data_dir)), report_day(as_of)
    )


METRICS_ON_DAY_SQL = (
    f"{_FEED_DAYS} SELECT * FROM days WHERE event_date = {sql.AS_OF} - 1"
)


def ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily likes, views and CTR; CTR is null on days without views."""
    return conditional_count(spark, data_dir).withColumn("ctr", m.ctr())


RATIO_SQL = f"{_FEED_DAYS} SELECT event_date, likes, views, ctr FROM days"


def relative_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's views, the previous day's views and the relative change between them."""
    views_df = series.with_baselines(
        conditional_count(spark, data_dir), ["views"], {"base": 1}
    )
    change = m.relative_change(col("views"), col("views_base"))
    return views_df.filter("observed").select(
        "event_date", "views", "views_base", change.alias("views_change")
    )


RELATIVE_CHANGE_SQL = f"""{_FEED_DAYS}
SELECT today.event_date, today.views, base.views AS views_base,
    (today.views - base.views) / nullif(base.views, 0) AS views_change
FROM days AS today LEFT JOIN days AS base ON base.event_date = today.event_date - 1"""


def day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three daily audience metrics with their day-over-day changes."""
    audience_df = audience_history(inputs.activity(spark, data_dir))
    return series.with_changes(audience_df, daily.AUDIENCES, series.DAY_OVER_DAY)


DAY_OVER_DAY_SQL = f"{WITH_AUDIENCES} SELECT *, {sql.changes('audiences', dod=1)} FROM audiences AS today"


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three daily audience metrics with their week-over-week changes (same weekday)."""
    audience_df = audience_history(inputs.activity(spark, data_dir))
    return series.with_changes(audience_df, daily.AUDIENCES, series.WEEK_OVER_WEEK)


WEEK_OVER_WEEK_SQL = f"{WITH_AUDIENCES} SELECT *, {sql.changes('audiences', wow=7)} FROM audiences AS today"


def format_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the daily CTR as a percentage, as shown in the reports."""
    return ratio(spark, data_dir).select(
        "event_date", "ctr", text.fill_template("{ctr:.2%}").alias("text")
    )


FORMAT_PERCENT_SQL = (
    f"{_FEED_DAYS} SELECT event_date, ctr, {sql.percent('ctr')} AS text FROM days"
)


def format_signed_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the daily change in views as a signed percentage, matching the app report's format."""
    formatted = text.fill_template("{views_change:+.2%}").alias("text")
    return relative_change(spark, data_dir).select(
        "event_date", "views_change", formatted
    )


FORMAT_SIGNED_PERCENT_SQL = f"""
SELECT event_date, views_change, {sql.percent("views_change", "+")} AS text FROM ({RELATIVE_CHANGE_SQL})"""


def fill_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the feed report text for every day in the log."""
    kpis_df = _compute_daily_feed_kpis(inputs.feed(spark, data_dir))
    return kpis_df.select("event_date", text.fill_template(FEED_TEMPLATE).alias("text"))


FILL_TEMPLATE_SQL = f"""{_FEED_DAYS}
SELECT event_date, concat_ws(chr(10), 'Feed report for ' || event_date, 'Views: ' || views, 'Likes: ' || likes,
    'DAU: ' || feed_dau, 'CTR: ' || {sql.percent("ctr")}) AS text
FROM days"""


def _filter_dated_rows(df: DataFrame) -> DataFrame:
    return df.filter(m.all_not_null("event_date"))


def _compute_daily_feed_kpis(feed: DataFrame) -> DataFrame:
    return daily.feed_kpis_from_user_days(
        daily.feed_user_days(_filter_dated_rows(feed))
    )
