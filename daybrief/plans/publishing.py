"""Report publishing jobs. Each writes to ``out_dir`` or a new scratch directory and reads the result back."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybrief.jobs.attachment import export_breakdown
from daybrief.jobs.deliveries import DeliveryLog
from daybrief.jobs.outbox import CHART_SEQ, Outbox
from daybrief.jobs.reports import (
    APP_REPORT,
    FEED_REPORT,
    run_app_report,
    run_feed_report,
)
from daybrief.jobs.rollup import ActivityRollup
from daybrief.jobs.snapshots import AppSnapshots
from daybrief.metrics.charts import LAYOUT_COLUMNS
from daybrief.metrics.daily import APP_REPORT_DAYS
from daybrief.periods import Period
from daybrief.plans import inputs, reports
from daybrief.plans import sql_parts as sql
from daybrief.plans.inputs import HISTORY, RUN_DATE
from daybrief.sources.schemas import FEED, MESSAGES
from daybrief.storage.scratch import new_scratch_path

DESTINATION = "product-team"


def feed_report_job(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the daily feed report and return its text and chart points from the outbox."""
    outbox_dir = out_dir or new_scratch_path(spark, "outbox")
    entries = run_feed_report(
        spark, as_of, inputs.source(data_dir, FEED.table), DESTINATION, outbox_dir
    )
    return entries.drop("report", "destination", "panel", *LAYOUT_COLUMNS)


FEED_REPORT_JOB_SQL = f"""
SELECT {sql.AS_OF} AS as_of, 1 AS seq, event_date, 'text' AS metric, NULL::DOUBLE AS value, text
FROM ({reports.FEED_REPORT_TEXT_SQL})
UNION ALL SELECT {sql.AS_OF}, 2, event_date, metric, value, NULL FROM ({reports.FEED_CHART_SERIES_SQL})"""


def app_report_job(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the daily app report and return its text and chart points from the outbox."""
    feed = inputs.source(data_dir, FEED.table)
    messages = inputs.source(data_dir, MESSAGES.table)
    entries = run_app_report(
        spark,
        as_of,
        feed,
        messages,
        DESTINATION,
        out_dir or new_scratch_path(spark, "outbox"),
    )
    return entries.drop("report", "destination", *LAYOUT_COLUMNS)


APP_REPORT_JOB_SQL = f"""
SELECT {sql.AS_OF} AS as_of, 1 AS seq, event_date, NULL::VARCHAR AS panel, 'text' AS metric,
    NULL::DOUBLE AS value, text
FROM ({reports.APP_REPORT_TEXT_SQL})
UNION ALL SELECT {sql.AS_OF}, 2, event_date, panel, metric, value, NULL FROM ({reports.APP_CHART_SERIES_SQL})"""


def report_outbox(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish both reports to one outbox and return the four messages queued for delivery."""
    feed, app = (
        outbox.messages(as_of)
        for outbox in _publish_reports(spark, data_dir, as_of, out_dir)
    )
    return feed.union(app)


def report_chart_layout(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish both reports and return their chart points with titles, panel numbers and line numbers."""
    feed, app = (
        outbox.read(as_of)
        for outbox in _publish_reports(spark, data_dir, as_of, out_dir)
    )
    chart_points = feed.union(app).filter(
        (col("seq") == CHART_SEQ) & (col("destination") == DESTINATION)
    )
    return chart_points.select(
        "report", *LAYOUT_COLUMNS, "metric", "event_date", "value"
    )


REPORT_CHART_LAYOUT_SQL = f"""
WITH lines(panel_no, panel_title, line_no, metric) AS (VALUES
    (1, 'Views', 1, 'views'), (2, 'Likes', 1, 'likes'), (3, 'DAU', 1, 'feed_dau'), (4, 'CTR', 1, 'ctr'),
    (1, 'DAU', 1, 'app_dau'), (1, 'DAU', 2, 'android_dau'), (1, 'DAU', 3, 'ios_dau'),
    (2, 'New users', 1, 'new_users'), (2, 'New users', 2, 'new_organic'), (2, 'New users', 3, 'new_ads'))
SELECT report, chart_title, lines.*, event_date, value
FROM lines JOIN (
    SELECT 'feed' AS report, 'Key metrics for 7 days' AS chart_title, * FROM ({reports.FEED_CHART_SERIES_SQL})
    UNION ALL SELECT 'app', 'App statistics for the week', * FROM ({reports.APP_CHART_SERIES_SQL})) USING (metric)"""


def report_file_export(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the app report's daily breakdown by OS and source to CSV and return the exported rows."""
    feed = inputs.source(data_dir, FEED.table)
    messages = inputs.source(data_dir, MESSAGES.table)
    return export_breakdown(
        spark, as_of, feed, messages, out_dir or new_scratch_path(spark, "attachments")
    )


REPORT_FILE_EXPORT_SQL = f"""{sql.WITH_LOGS}
SELECT event_date, os, source, {sql.VOLUMES}, {sql.CTR} AS ctr, {sql.USERS} AS app_dau
FROM activity WHERE {sql.in_last_days(8)} GROUP BY event_date, os, source"""


def app_report_backfill(
    spark: SparkSession,
    data_dir: str,
    period: Period = HISTORY,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill app report snapshots for each run date whose eight-day window falls within the period."""
    run_dates = Period(
        period.first + timedelta(days=APP_REPORT_DAYS), period.last + timedelta(days=1)
    )
    snapshots = AppSnapshots(spark, out_dir or new_scratch_path(spark, "app-snapshots"))
    snapshots.backfill(inputs.activity(spark, data_dir), run_dates)
    return snapshots.read()


APP_REPORT_BACKFILL_SQL = f"""{sql.WITH_LOGS},
runs AS (SELECT day + 1 AS as_of FROM calendar WHERE day + 1 >= {sql.FIRST_DAY} + 8),
seen AS (
    SELECT *, event_date = min(event_date) OVER (PARTITION BY as_of, user_id, source) AS is_new
    FROM runs JOIN activity ON {sql.in_last_days(30, "as_of")})
SELECT as_of, event_date, {sql.LIKES} AS likes, {sql.VIEWS} AS views, {sql.CTR} AS ctr,
    {sql.USERS} FILTER (log_name = 'feed') AS feed_dau, count(DISTINCT post_id) AS posts,
    {sql.USERS} FILTER (log_name = 'message') AS messenger_dau, {sql.MESSAGES} AS messages,
    {sql.USERS} AS app_dau, {sql.USERS} FILTER (os = 'Android') AS android_dau,
    {sql.USERS} FILTER (os = 'iOS') AS ios_dau, {sql.USERS} FILTER (is_new) AS new_users,
    {sql.USERS} FILTER (is_new AND source = 'organic') AS new_organic,
    {sql.USERS} FILTER (is_new AND source = 'ads') AS new_ads
FROM seen WHERE {sql.in_last_days(8, "as_of")}
GROUP BY as_of, event_date HAVING count(DISTINCT log_name) = 2 AND bool_or(is_new)"""


def app_daily_from_rollup(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Roll up the logs by day, user and source, then compute daily app metrics from the rollup alone."""
    rollup = ActivityRollup(spark, out_dir or new_scratch_path(spark, "rollup"))
    rollup.mirror(inputs.log_paths(data_dir))
    return rollup.app_daily(as_of)


APP_DAILY_FROM_ROLLUP_SQL = reports.APP_DAILY_SQL


def scheduled_report_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay report runs and return the final deliveries for each chat after retries and manual reruns."""
    delivery_log = DeliveryLog(spark, out_dir or new_scratch_path(spark, "deliveries"))
    delivery_log.replay(
        inputs.report_runs(spark, data_dir), inputs.activity(spark, data_dir)
    )
    return delivery_log.read()


SCHEDULED_REPORT_RUNS_SQL = f"""{sql.WITH_LOGS},
entries AS (
    SELECT *, count(*) OVER entry AS writes
    FROM report_runs JOIN (VALUES (1), (2)) AS parts(seq)
        ON outcome = 'done' OR (outcome = 'failed_after_text' AND seq = 1)
    WINDOW entry AS (PARTITION BY report, as_of, chat_id, seq)
    QUALIFY row_number() OVER (entry ORDER BY started_at DESC, attempt_id DESC) = 1)
SELECT report, as_of, chat_id, seq, attempt_id, writes, {sql.VIEWS} AS views, {sql.LIKES} AS likes,
    {sql.USERS} FILTER (report = 'app' OR log_name = 'feed') AS dau
FROM entries LEFT JOIN activity ON event_date = as_of - 1 AND loaded_at <= started_at
GROUP BY report, as_of, chat_id, seq, attempt_id, writes"""


def _publish_reports(
    spark: SparkSession, data_dir: str, as_of: date, out_dir: str | None
) -> list[Outbox]:
    outbox_dir = out_dir or new_scratch_path(spark, "outbox")
    feed_report_job(spark, data_dir, as_of, outbox_dir)
    app_report_job(spark, data_dir, as_of, outbox_dir)
    return [Outbox(spark, outbox_dir, report) for report in (FEED_REPORT, APP_REPORT)]
