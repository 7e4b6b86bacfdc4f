"""Streaming jobs. By default, each job processes all available input and then stops.

When rerun with the same ``out_dir``, a job resumes from its checkpoint and reads only new files.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from daybrief.periods import Period
from daybrief.plans import inputs
from daybrief.plans import sql_parts as sql
from daybrief.plans.inputs import HISTORY
from daybrief.storage.scratch import new_scratch_path
from daybrief.streaming.daily import ClosedDayAudience, FeedKpis, FirstSeenRegistry
from daybrief.streaming.ingest import FeedDeduplicator, LineIngest
from daybrief.streaming.live import FeedSessions, SlidingActivity, ViewConversion


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a streaming job.

    With an ``interval`` such as '15 minutes', the job keeps polling for input and does not return. ``batch_bytes``
    splits a backlog into micro-batches of that size, oldest files first, which bounds the size of the state.
    """

    interval: str | None = None
    batch_bytes: int = 2 << 30

    @property
    def reader_options(self) -> dict[str, str]:
        return {"maxBytesPerTrigger": str(self.batch_bytes)}


CATCH_UP = Pace()


def stream_landing_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Ingest collector lines as they arrive and return hourly counts of stored and rejected lines."""
    job = LineIngest(spark, out_dir or new_scratch_path(spark, "line-ingest"))
    return job.run(
        inputs.landing_stream(spark, data_dir, **pace.reader_options),
        interval=pace.interval,
    )


STREAM_LANDING_INGEST_SQL = f"""
WITH {sql.PARSED_LINES}
SELECT date_trunc('hour', loaded_at) AS load_hour,
    count(*) FILTER (status = 'ok' AND log_name = 'feed') AS feed_events,
    count(*) FILTER (status = 'ok' AND log_name = 'message') AS message_events,
    count(*) FILTER (status <> 'ok') AS rejected_lines
FROM lines GROUP BY load_hour"""


def stream_feed_kpis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Compute daily feed KPIs incrementally, ahead of the morning report; late rows update their event date's KPIs."""
    job = FeedKpis(spark, out_dir or new_scratch_path(spark, "feed-kpis"))
    return job.run(
        inputs.feed_stream(spark, data_dir, **pace.reader_options),
        interval=pace.interval,
    )


STREAM_FEED_KPIS_SQL = f"""{sql.WITH_LOGS}
SELECT event_date, {sql.FEED_METRICS} FROM feed WHERE time IS NOT NULL GROUP BY event_date"""


def stream_audience_day_close(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Update each day's DAU until its report cutoff, and count rows that arrive after the cutoff."""
    job = ClosedDayAudience(spark, out_dir or new_scratch_path(spark, "closed-days"))
    return job.run(
        *inputs.log_streams(spark, data_dir, **pace.reader_options),
        interval=pace.interval,
    )


STREAM_AUDIENCE_DAY_CLOSE_SQL = f"""{sql.WITH_LOGS}
SELECT event_date, {sql.USERS} FILTER (in_time) AS app_dau,
    {sql.USERS} FILTER (in_time AND os = 'Android') AS android_dau,
    {sql.USERS} FILTER (in_time AND os = 'iOS') AS ios_dau, count(*) FILTER (NOT in_time) AS late_rows
FROM (SELECT *, {sql.LOADED_IN_TIME} AS in_time FROM activity WHERE time IS NOT NULL) GROUP BY event_date"""


def stream_first_seen(
    spark: SparkSession,
    data_dir: str,
    period: Period = HISTORY,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Track first-seen and last-seen times for each (user, source) pair since the start of ``period``."""
    job = FirstSeenRegistry(
        spark, out_dir or new_scratch_path(spark, "first-seen"), since=period.first
    )
    return job.run(
        *inputs.log_streams(spark, data_dir, **pace.reader_options),
        interval=pace.interval,
    )


STREAM_FIRST_SEEN_SQL = f"""{sql.WITH_LOGS}
SELECT user_id, source, min(time) AS first_time, max(time) AS last_time,
    first(log_name ORDER BY time, log_name) AS first_log
FROM activity WHERE user_id IS NOT NULL AND time BETWEEN {sql.FIRST_DAY} AND loaded_at
GROUP BY user_id, source"""


def stream_drop_resends(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Deduplicate feed events resent by client and loader retries."""
    job = FeedDeduplicator(spark, out_dir or new_scratch_path(spark, "clean-feed"))
    return job.run(
        inputs.feed_stream(spark, data_dir, **pace.reader_options),
        interval=pace.interval,
    )


STREAM_DROP_RESENDS_SQL = """
SELECT DISTINCT user_id, post_id, action, time, os, source
FROM feed_actions WHERE time BETWEEN loaded_at - INTERVAL 7 DAY AND loaded_at"""


def stream_sliding_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Count active users and events in one-hour windows that slide every 15 minutes."""
    job = SlidingActivity(spark, out_dir or new_scratch_path(spark, "sliding-activity"))
    return job.run(
        *inputs.log_streams(spark, data_dir, **pace.reader_options),
        interval=pace.interval,
    )


STREAM_SLIDING_ACTIVITY_SQL = f"""{sql.WITH_LOGS}
SELECT time_bucket(INTERVAL 15 MINUTE, time) - quarters * INTERVAL 15 MINUTE AS window_start, {sql.VOLUMES},
    {sql.USERS} AS active_users
FROM activity, range(4) AS back(quarters)
WHERE time BETWEEN loaded_at - INTERVAL 2 HOUR AND loaded_at GROUP BY window_start"""


def stream_session_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Compute feed session counts and mean duration by start date, including open sessions."""
    job = FeedSessions(spark, out_dir or new_scratch_path(spark, "feed-sessions"))
    return job.run(
        inputs.feed_stream(spark, data_dir, **pace.reader_options),
        interval=pace.interval,
    )


STREAM_SESSION_METRICS_SQL = """
WITH moments AS (
    SELECT user_id, time, count(*) AS n,
        time - lag(time) OVER (PARTITION BY user_id ORDER BY time) >= INTERVAL 30 MINUTE AS after_pause
    FROM feed_actions WHERE user_id IS NOT NULL AND time BETWEEN loaded_at - INTERVAL 24 HOUR AND loaded_at
    GROUP BY user_id, time),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY time) AS number FROM moments),
spans AS (
    SELECT user_id, min(time) AS opened, max(time) AS closed, sum(n) AS n FROM numbered GROUP BY user_id, number)
SELECT opened::DATE AS event_date, count(*) AS sessions, count(DISTINCT user_id) AS session_users,
    sum(n)::BIGINT AS row_count, avg((epoch_us(closed) - epoch_us(opened)) / 1e6) AS mean_seconds
FROM spans GROUP BY event_date"""


def stream_view_conversion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Compute the hourly view-to-like conversion rate with a ten-minute attribution window."""
    job = ViewConversion(spark, out_dir or new_scratch_path(spark, "view-conversion"))
    return job.run(
        inputs.feed_stream(spark, data_dir, **pace.reader_options),
        interval=pace.interval,
    )


STREAM_VIEW_CONVERSION_SQL = """
WITH admitted AS (
    SELECT DISTINCT user_id, post_id, action, time FROM feed_actions
    WHERE user_id IS NOT NULL AND post_id IS NOT NULL AND time BETWEEN loaded_at - INTERVAL 24 HOUR AND loaded_at)
SELECT date_trunc('hour', seen.time) AS hour_start, count(*) AS views,
    count(*) FILTER (liked.time <= seen.time + INTERVAL 10 MINUTE) AS converted, converted / views AS conversion
FROM (FROM admitted WHERE action = 'view') AS seen
ASOF LEFT JOIN (FROM admitted WHERE action = 'like') AS liked
    ON liked.user_id = seen.user_id AND liked.post_id = seen.post_id AND seen.time <= liked.time
GROUP BY hour_start"""
