"""Queries on the reliability of the reported click-through rate (CTR) and the drivers of its changes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybrief.metrics import ctr
from daybrief.plans import inputs
from daybrief.plans import sql_parts as sql
from daybrief.plans.inputs import RUN_DATE


def unique_ctr_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily CTR over distinct user-post pairs, deduplicating the repeat events in the reported CTR."""
    return ctr.unique_ctr_daily(inputs.feed(spark, data_dir))


UNIQUE_CTR_DAILY_SQL = f"""{sql.WITH_LOGS},
pairs AS (
    SELECT event_date, {sql.VIEWS} > 0 AS viewed, {sql.LIKES} > 0 AS liked
    FROM feed WHERE user_id IS NOT NULL AND post_id IS NOT NULL GROUP BY event_date, user_id, post_id)
SELECT event_date, raw_ctr, count(*) FILTER (viewed) AS viewed_pairs,
    count(*) FILTER (viewed AND liked) AS liked_pairs, count(*) FILTER (liked AND NOT viewed) AS unviewed_pairs,
    liked_pairs / nullif(viewed_pairs, 0) AS unique_ctr
FROM (SELECT event_date, {sql.CTR} AS raw_ctr FROM feed WHERE time IS NOT NULL GROUP BY event_date)
LEFT JOIN pairs USING (event_date) GROUP BY event_date, raw_ctr"""


def heavy_account_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily feed metrics with and without heavy (shared or unusually active) accounts."""
    return ctr.heavy_account_impact(inputs.feed(spark, data_dir))


HEAVY_ACCOUNT_IMPACT_SQL = f"""{sql.WITH_LOGS},
users AS (
    SELECT event_date, user_id, count(*) AS n
    FROM feed WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL),
medians AS (SELECT event_date, list_sort(list(n))[(count(*) + 1) // 2] AS median_rows FROM users GROUP BY 1),
marked AS (
    SELECT *, n > 20 * median_rows AS heavy
    FROM feed JOIN users USING (event_date, user_id) JOIN medians USING (event_date))
SELECT event_date, median_rows, {sql.USERS} FILTER (heavy) AS heavy_users,
    count(*) FILTER (heavy) / count(*) AS heavy_share, {sql.VIEWS} AS views, {sql.LIKES} AS likes,
    {sql.CTR} AS ctr, count(*) FILTER (action = 'view' AND NOT heavy) AS clean_views,
    count(*) FILTER (action = 'like' AND NOT heavy) AS clean_likes,
    clean_likes / nullif(clean_views, 0) AS clean_ctr
FROM marked GROUP BY event_date, median_rows"""


def ctr_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the week-over-week CTR change into mix and rate effects per segment."""
    return ctr.ctr_change_drivers(inputs.feed(spark, data_dir))


CTR_CHANGE_DRIVERS_SQL = f"""{sql.WITH_LOGS},
segments AS (
    SELECT event_date, {sql.OS_GROUP} AS os_group, {sql.SOURCE_GROUP} AS source_group,
        {sql.VIEWS} / sum({sql.VIEWS}) OVER (PARTITION BY event_date) AS share, {sql.CTR} AS rate
    FROM feed WHERE time IS NOT NULL GROUP BY 1, 2, 3 HAVING {sql.VIEWS} > 0),
earlier AS (SELECT * REPLACE (event_date + 7 AS event_date) FROM segments)
SELECT event_date, os_group, source_group,
    coalesce(segments.share, 0) AS view_share, coalesce(segments.rate, 0) AS ctr,
    coalesce(earlier.share, 0) AS base_share, coalesce(earlier.rate, 0) AS base_ctr,
    (view_share - base_share) * base_ctr AS mix_effect, view_share * (ctr - base_ctr) AS rate_effect
FROM segments FULL JOIN earlier USING (event_date, os_group, source_group)
WHERE event_date IN (SELECT event_date FROM segments INTERSECT SELECT event_date FROM earlier)"""


def ctr_source_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Welch's t-statistic for the weekly CTR difference between paid and organic users."""
    return ctr.ctr_source_test(inputs.feed(spark, data_dir))


CTR_SOURCE_TEST_SQL = f"""{sql.WITH_LOGS},
users AS (
    SELECT date_trunc('week', event_date)::DATE AS week_start, min(source) AS channel, {sql.CTR} AS rate
    FROM feed
    WHERE user_id IS NOT NULL AND action IN ('view', 'like') AND source IN ('ads', 'organic')
    GROUP BY week_start, user_id HAVING {sql.VIEWS} > 0 AND count(DISTINCT source) = 1),
sides AS (
    SELECT week_start, channel, count(*) AS n, avg(rate) AS mean, var_samp(rate) AS variance
    FROM users GROUP BY week_start, channel HAVING n >= 2)
SELECT week_start, ads.n AS ads_users, organic.n AS organic_users, ads.mean AS ads_mean,
    organic.mean AS organic_mean, sqrt(ads.variance / ads.n + organic.variance / organic.n) AS std_error,
    (ads_mean - organic_mean) / nullif(std_error, 0) AS t_value
FROM sides AS ads JOIN sides AS organic USING (week_start)
WHERE ads.channel = 'ads' AND organic.channel = 'organic'"""


def ctr_bootstrap_interval(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE, seed: int = 0
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each day in the feed report's CTR chart."""
    return ctr.ctr_bootstrap_interval(inputs.feed(spark, data_dir), as_of, seed=seed)
