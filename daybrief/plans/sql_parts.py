"""Shared SQL fragments for the reference queries."""

from daybrief.plans.inputs import HISTORY, RUN_DATE

AS_OF = f"DATE '{RUN_DATE}'"
FIRST_DAY = f"DATE '{HISTORY.first}'"
LAST_DAY = f"DATE '{HISTORY.last}'"
IN_HISTORY = f"event_date BETWEEN {FIRST_DAY} AND {LAST_DAY}"

# Leading CTEs: both logs, their union, its rows in the history period with a non-null user ID, and a date spine.
WITH_LOGS = f"""
WITH RECURSIVE
feed AS (SELECT *, time::DATE AS event_date, 'feed' AS log_name FROM feed_actions),
messenger AS (SELECT *, time::DATE AS event_date, 'message' AS log_name FROM message_actions),
activity AS (SELECT * FROM (SELECT * FROM feed UNION ALL BY NAME SELECT * FROM messenger)),
history AS (SELECT * FROM activity WHERE user_id IS NOT NULL AND {IN_HISTORY}),
calendar AS (SELECT day::DATE AS day FROM generate_series({FIRST_DAY}, {LAST_DAY}, INTERVAL 1 DAY) AS t(day))"""

VIEWS = "count(*) FILTER (action = 'view')"
LIKES = "count(*) FILTER (action = 'like')"
MESSAGES = "count(user_id) FILTER (log_name = 'message')"
CTR = f"{LIKES} / nullif({VIEWS}, 0)"
USERS = "count(DISTINCT user_id)"
VOLUMES = f"{VIEWS} AS views, {LIKES} AS likes, {MESSAGES} AS messages"
FEED_METRICS = f"{LIKES} AS likes, {VIEWS} AS views, {CTR} AS ctr, {USERS} AS feed_dau"
OS_GROUP = "CASE WHEN os IN ('Android', 'iOS') THEN os ELSE 'other' END"
SOURCE_GROUP = "CASE WHEN source IN ('organic', 'ads') THEN source ELSE 'other' END"
LOADED_IN_TIME = "loaded_at <= event_date + INTERVAL 35 HOUR"

_ID_FIELDS = ("user_id", "post_id", "receiver_id")
_TEXT_FIELDS = ("action", "os", "source")
_HAS_INVALID_FIELD = " OR ".join(
    [
        f"""json_type(body, '$.{name}') <> 'NULL' AND (json_type(body, '$.{name}') NOT IN ('BIGINT', 'UBIGINT')
            OR try_cast(body ->> '{name}' AS BIGINT) IS NULL)"""
        for name in _ID_FIELDS
    ]
    + [
        f"json_type(body, '$.{name}') NOT IN ('NULL', 'VARCHAR')"
        for name in _TEXT_FIELDS
    ]
)

# CTEs ending in ``lines``: deduplicated collector lines with their validation status and parsed fields.
PARSED_LINES = rf"""
bodies AS (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM landing_lines),
judged AS (
    SELECT line_id, log_name, loaded_at,
        CASE WHEN log_name IS NULL OR log_name NOT IN ('feed', 'message') THEN 'unknown_log'
             WHEN body IS NULL OR json_type(body) <> 'OBJECT' THEN 'malformed'
             WHEN {_HAS_INVALID_FIELD} THEN 'bad_field'
             WHEN strftime(try_cast(body ->> 'time' AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = (body ->> 'time')
                 THEN 'ok'
             ELSE 'bad_time' END AS status,
        CASE WHEN status = 'ok' THEN body END AS event
    FROM bodies),
lines AS (
    SELECT line_id, log_name, status, (event ->> 'user_id')::BIGINT AS user_id,
        (event ->> 'post_id')::BIGINT AS post_id, (event ->> 'receiver_id')::BIGINT AS receiver_id,
        event ->> 'action' AS action, (event ->> 'time')::TIMESTAMP AS time, event ->> 'os' AS os,
        event ->> 'source' AS source, loaded_at
    FROM judged)"""


def in_last_days(days: int, as_of: str = AS_OF) -> str:
    return f"event_date BETWEEN {as_of} - {days} AND {as_of} - 1"


def changes(table: str, **lags: int) -> str:
    """Build SQL for each DAU metric's relative change from lagged rows of ``table`` to the row aliased ``today``."""
    columns = []
    for metric in ("app_dau", "feed_dau", "messenger_dau"):
        for suffix, days in lags.items():
            baseline = f"(SELECT {metric} FROM {table} AS base WHERE base.event_date = today.event_date - {days})"
            columns.append(
                f"(today.{metric} - {baseline}) / nullif({baseline}, 0) AS {metric}_{suffix}"
            )
    return ", ".join(columns)


def percent(ratio: str, sign: str = "") -> str:
    return f"coalesce(printf('%{sign}.2f%%', {ratio} * 100), 'n/a')"


def hours(first_day: str, last_day: str) -> str:
    """Build a SQL table expression with one ``hour_start`` row per hour in the inclusive date range."""
    return f"generate_series({first_day}, {last_day} + INTERVAL 23 HOUR, INTERVAL 1 HOUR) AS hours(hour_start)"
