"""Log storage jobs. Each writes to ``out_dir``, or to a new scratch directory, and reads its result back."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybrief.jobs.daily_totals import DailyTotals
from daybrief.jobs.erasure import erase_accounts, get_accounts_by_latest_verdict
from daybrief.jobs.log_store import LogStore
from daybrief.jobs.panel import write_panel
from daybrief.metrics.daily import LOOKBACK_DAYS
from daybrief.operators.activity import user_totals
from daybrief.periods import Period
from daybrief.plans import inputs
from daybrief.plans import sql_parts as sql
from daybrief.plans.inputs import RUN_DATE
from daybrief.sources.schemas import FEED, MESSAGES
from daybrief.storage.editions import VersionedDirectory
from daybrief.storage.scratch import new_scratch_path


def partitioned_log_store(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write both logs partitioned by date, so that reports can prune partitions, and return the last 30 days."""
    store = _load_logs(spark, data_dir, out_dir or new_scratch_path(spark, "log-store"))
    return store.read(Period.before(as_of, LOOKBACK_DAYS).days()).select(
        "log_name",
        "event_date",
        "user_id",
        "post_id",
        "receiver_id",
        "action",
        "time",
        "os",
        "source",
        "loaded_at",
    )


PARTITIONED_LOG_STORE_SQL = f"""{sql.WITH_LOGS}
SELECT log_name, event_date, user_id, post_id, receiver_id, action, time, os, source, loaded_at
FROM activity WHERE {sql.in_last_days(30)}"""


def landing_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Route raw collector lines to the two logs or to quarantine, and return the outcome for each line."""
    store = LogStore(spark, out_dir or new_scratch_path(spark, "log-store"))
    store.ingest(inputs.landing_lines(spark, data_dir))
    return store.ingested_lines().drop("loaded_at")


LANDING_INGEST_SQL = f"WITH {sql.PARSED_LINES} SELECT * EXCLUDE (loaded_at) FROM lines"


def landing_merge_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest raw collector lines into the stored logs, and return the daily totals with affected days refreshed."""
    store = _load_logs(spark, data_dir, out_dir or new_scratch_path(spark, "log-store"))
    totals = DailyTotals(store)
    totals.refresh()
    store.ingest(inputs.landing_lines(spark, data_dir))
    totals.refresh()
    return totals.read()


LANDING_MERGE_REFRESH_SQL = f"""{sql.WITH_LOGS}, {sql.PARSED_LINES}
SELECT time::DATE AS event_date, count(*) FILTER (action = 'view' AND log_name = 'feed') AS views,
    count(*) FILTER (action = 'like' AND log_name = 'feed') AS likes, {sql.MESSAGES} AS messages,
    {sql.USERS} AS app_dau, count(line_id) AS added_rows
FROM (SELECT * FROM activity UNION ALL BY NAME SELECT * FROM lines) WHERE time IS NOT NULL GROUP BY 1"""


def sampled_user_panel(
    spark: SparkSession,
    data_dir: str,
    rate: float = 0.1,
    seed: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a user sample (10% by default) as a small data directory for prototyping; return row counts per user."""
    logs = {
        FEED: inputs.feed(spark, data_dir),
        MESSAGES: inputs.messages(spark, data_dir),
    }
    panel_dir = write_panel(
        VersionedDirectory(spark, out_dir or new_scratch_path(spark, "panel")),
        logs,
        rate,
        seed,
    )
    return user_totals(inputs.activity(spark, panel_dir)).select(
        "user_id", "feed_rows", "message_rows"
    )


def account_erasure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the logs, erase accounts whose latest moderation verdict is 'automated', and return the erasure receipt."""
    store = _load_logs(spark, data_dir, out_dir or new_scratch_path(spark, "log-store"))
    return erase_accounts(
        store,
        get_accounts_by_latest_verdict(
            inputs.account_reviews(spark, data_dir), "automated"
        ),
    ).receipt


ACCOUNT_ERASURE_SQL = f"""{sql.WITH_LOGS},
erased AS (
    SELECT user_id AS id FROM account_reviews WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY reviewed_at DESC, review_id DESC) = 1
        AND verdict = 'automated'),
marked AS (
    SELECT *, user_id IS NULL OR user_id NOT IN (FROM erased) AS kept, receiver_id IN (FROM erased) AS masked
    FROM activity)
SELECT log_name, event_date, count(*) FILTER (NOT kept) AS erased_rows,
    count(*) FILTER (kept AND masked) AS masked_rows, count(*) FILTER (kept) AS kept_rows,
    {sql.USERS} FILTER (kept) AS kept_users, count(DISTINCT receiver_id) FILTER (kept AND NOT masked) AS kept_receivers
FROM marked GROUP BY log_name, event_date"""


def _load_logs(spark: SparkSession, data_dir: str, folder: str) -> LogStore:
    store = LogStore(spark, folder)
    store.mirror(inputs.log_paths(data_dir))
    return store
