"""Query plans for post reach, post lifecycle and like-to-view attribution."""

from pyspark.sql import DataFrame, SparkSession

from daybrief.metrics import posts
from daybrief.periods import Period
from daybrief.plans import inputs
from daybrief.plans import sql_parts as sql
from daybrief.plans.inputs import HISTORY


def like_view_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each like to the latest view at or before it and compute the delay, keeping unmatched likes."""
    return posts.like_view_attribution(inputs.feed(spark, data_dir))


LIKE_VIEW_ATTRIBUTION_SQL = """
WITH likes AS (
    SELECT user_id, post_id, time AS like_time, count(*) AS like_rows FROM feed_actions
    WHERE action = 'like' AND user_id IS NOT NULL AND post_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL)
SELECT likes.*, seen.time AS view_time, (epoch_us(like_time) - epoch_us(seen.time)) / 1e6 AS delay_seconds
FROM likes ASOF LEFT JOIN (SELECT * FROM feed_actions WHERE action = 'view' AND time IS NOT NULL) AS seen
    ON seen.user_id = likes.user_id AND seen.post_id = likes.post_id AND like_time >= seen.time"""


def top_posts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten posts by unique viewers for each day."""
    return posts.top_posts_daily(inputs.feed(spark, data_dir))


TOP_POSTS_DAILY_SQL = f"""{sql.WITH_LOGS},
reach AS (
    SELECT event_date, post_id, {sql.USERS} FILTER (action = 'view') AS viewers, {sql.VIEWS} AS views,
        {sql.LIKES} AS likes, {sql.CTR} AS ctr
    FROM feed WHERE post_id IS NOT NULL AND time IS NOT NULL GROUP BY event_date, post_id HAVING views > 0)
SELECT event_date,
    (row_number() OVER (PARTITION BY event_date ORDER BY viewers DESC, views DESC, post_id))::INT AS place,
    post_id, viewers, views, likes, ctr
FROM reach QUALIFY place <= 10"""


def post_lifecycle(
    spark: SparkSession, data_dir: str, period: Period = HISTORY
) -> DataFrame:
    """Compute each post's reach, share of views in its first 24 hours, and first, median and last view times."""
    return posts.post_lifecycle(inputs.feed(spark, data_dir), period)


POST_LIFECYCLE_SQL = f"""{sql.WITH_LOGS},
posts AS (
    SELECT post_id, {sql.VIEWS} AS views, {sql.LIKES} AS likes, {sql.USERS} FILTER (action = 'view') AS viewers,
        list_sort(list(time) FILTER (action = 'view')) AS times
    FROM feed WHERE post_id IS NOT NULL AND {sql.IN_HISTORY} GROUP BY post_id HAVING views > 0),
spans AS (SELECT *, times[1] AS first_view, times[views] AS last_view FROM posts)
SELECT * EXCLUDE (times), len([t FOR t IN times IF t < first_view + INTERVAL 24 HOUR]) / views AS early_share,
    times[(views + 1) // 2] AS half_time
FROM spans"""
