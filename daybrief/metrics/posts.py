"""Post performance metrics: reach, engagement decay and like-to-view attribution."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from daybrief.functions import measures as m
from daybrief.functions.clock import HOUR, seconds_between, slot_number, slot_start
from daybrief.operators.asof import join_asof
from daybrief.operators.quantiles import (
    contains_quantile,
    quantile,
    rank_buckets,
    rank_within_buckets,
)
from daybrief.operators.skew import SkewProfile
from daybrief.operators.spread import repartition_with_counts, estimate_partition_count
from daybrief.periods import Period
from daybrief.storage.scratch import durable_table

# A view is early if it occurs less than this long after the post's first view.
EARLY_VIEW_WINDOW = timedelta(hours=24)
# Bucket width for ranking the view timestamps of hot posts.
VIEW_BUCKET_WIDTH = timedelta(minutes=1)
# A view converts if a like follows within this time.
CONVERSION_WINDOW = timedelta(minutes=10)


def post_reach(
    feed: DataFrame,
    *keys: str,
    tasks: int | None = None,
    skew: SkewProfile | None = None
) -> DataFrame:
    """Count views, likes and distinct viewers for each viewed post, grouped by ``keys``.

    Rows are repartitioned by post and user, which also spreads hot posts across partitions. Passing ``tasks``
    (the partition count) and ``skew`` (the posts' skew profile) each avoids an extra inspection of the feed.
    """
    post_keys = [*keys, "post_id"]
    is_viewer = col("views") > 0
    events = feed.filter(
        m.all_not_null("post_id") & col("action").isin(*m.ACTIONS)
    ).select(*post_keys, "user_id", "action")
    is_skewed = bool(skew and skew.parts)
    repartitioned = repartition_with_counts(
        events,
        tasks or estimate_partition_count(feed),
        *post_keys,
        "user_id",
        skew=skew,
        in_parts=is_skewed,
    )
    user_totals = repartitioned.groupBy(
        *repartitioned.drop("action", "count").columns
    ).agg(
        m.sum_where(m.is_view(), "count").alias("views"),
        m.sum_where(m.is_like(), "count").alias("likes"),
    )
    viewers = m.count_users_where(is_viewer)
    if is_skewed:
        # Only users of hot posts can span partitions and need merging by user. Count the other users directly.
        user_totals = user_totals.groupBy(
            *post_keys, when(skew.is_hot(), col("user_id")).alias("user_id")
        ).agg(
            m.count_users_where(is_viewer & ~skew.is_hot()).alias("counted"),
            *m.sum_columns("views", "likes"),
        )
        viewers += F.sum("counted")
    return (
        user_totals.groupBy(*post_keys)
        .agg(*m.sum_columns("views", "likes"), viewers.alias("viewers"))
        .filter(col("views") > 0)
    )


def top_posts_daily(feed: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` posts per day by distinct viewers. Ties are broken by most views, then smallest post ID.

    Spark applies the limit in every task before the shuffle, so no single task receives all of a day's posts.
    """
    rank_window = Window.partitionBy("event_date").orderBy(
        desc("viewers"), desc("views"), "post_id"
    )
    return (
        post_reach(
            feed.filter(m.all_not_null("event_date")),
            "event_date",
            tasks=estimate_partition_count(feed),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "event_date",
            "place",
            "post_id",
            "viewers",
            "views",
            "likes",
            m.ctr().alias("ctr"),
        )
    )


def post_lifecycle(feed: DataFrame, period: Period) -> DataFrame:
    """Compute each viewed post's reach, share of early views and median view timestamp."""
    events = feed.filter(period.covers() & m.all_not_null("post_id"))
    views = durable_table(events.filter(m.is_view()).groupBy("post_id", "time").count())
    skew = SkewProfile.measure(views, "post_id")
    bucket = coalesce(
        when(skew.is_hot(), slot_number("time", VIEW_BUCKET_WIDTH)), lit(0)
    )
    bucketed_views = views.withColumn("band", bucket)
    if skew.parts:
        # Partial aggregation barely shrinks narrow buckets, so bucket totals reuse the ranking's scan and shuffle.
        bucketed_views = bucketed_views.repartition("post_id", "band")

    post_window = Window.partitionBy("post_id")
    buckets = rank_buckets(bucketed_views, ["post_id"], "time").withColumns(
        {
            "first_view": F.min("low").over(post_window),
            "last_view": F.max("high").over(post_window),
            "next_low": lead("low").over(post_window.orderBy("band")),
        }
    )
    cutoff = col("first_view") + lit(EARLY_VIEW_WINDOW)
    contains_last_early_view = (col("low") < cutoff) & (
        coalesce("next_low", cutoff) >= cutoff
    )
    ranked = rank_within_buckets(
        buckets.filter(contains_quantile(50) | contains_last_early_view),
        bucketed_views,
        ["post_id"],
        "time",
    )
    decay_metrics = ranked.groupBy("post_id", "first_view", "last_view").agg(
        F.max(when(col("time") < cutoff, col("rank") / col("total"))).alias(
            "early_share"
        ),
        quantile("time", 50).alias("half_time"),
    )
    return post_reach(events, tasks=estimate_partition_count(feed), skew=skew).join(
        decay_metrics, "post_id"
    )


def like_view_attribution(feed: DataFrame) -> DataFrame:
    """Match each like to the user's latest view of the post at or before the like, or null if there is none."""
    join_keys = ("user_id", "post_id")
    events = feed.filter(
        m.all_not_null(*join_keys, "time") & col("action").isin(*m.ACTIONS)
    )
    event_counts = durable_table(
        events.groupBy(*join_keys, "time").agg(m.count_views(), m.count_likes())
    )
    likes = event_counts.filter(col("likes") > 0).select(
        *join_keys, "time", col("likes").alias("like_rows")
    )
    matched = join_asof(
        likes,
        event_counts.filter(col("views") > 0),
        SkewProfile.measure(event_counts, *join_keys),
        "view_time",
    )
    return matched.select(
        *join_keys,
        col("time").alias("like_time"),
        "like_rows",
        "view_time",
        seconds_between("view_time", "time").alias("delay_seconds"),
    )


def hourly_view_conversion(
    feed: DataFrame,
    window: timedelta = CONVERSION_WINDOW,
    counted: Column | None = None,
) -> DataFrame:
    """Count distinct views per hour and those followed by the same user's like of the post within ``window``.

    ``counted`` marks rows that were already aggregated. If given, the result is the delta to add to those totals.

    Time is bucketed into slots of width ``window``, so a view can only convert through a like in its own slot or the
    next. Likes are replicated to the previous slot, and each (user, post, slot) partition is scanned once in reverse
    time order. One task processes the whole partition, so deduplicate the feed first if rows are heavily duplicated.
    """
    keys = ["user_id", "post_id", "slot"]
    time = col("time")
    is_view = col("is_view")
    events = (
        feed.filter(
            m.all_not_null("user_id", "post_id", "time")
            & col("action").isin(*m.ACTIONS)
        )
        .withColumns(
            {
                "is_view": m.is_view(),
                "counted": lit(False) if counted is None else counted,
            }
        )
        .withColumn(
            "ahead", explode(when(m.is_like(), lit([0, 1])).otherwise(lit([0])))
        )
        .withColumn("slot", slot_number(time, window) - col("ahead"))
        .select(*keys, time, is_view, "counted")
        .repartition(*keys)
    )
    # On timestamp ties, likes sort before views, and already counted views sort before their duplicates.
    desc_window = Window.partitionBy(*keys).orderBy(
        time.desc(), is_view, desc("counted")
    )
    running_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    views = events.withColumns(
        {
            "is_copy": lag(is_view, default=False).over(desc_window)
            & (lag(time).over(desc_window) == time),
            "next_like": F.min(when(~is_view, time)).over(running_window),
            "next_counted_like": F.min(when(~is_view & col("counted"), time)).over(
                running_window
            ),
        }
    ).filter(is_view & ~col("is_copy"))
    is_converted = col("next_like") <= time + lit(window)
    was_converted = col("counted") & (col("next_counted_like") <= time + lit(window))
    hourly_counts = views.groupBy(slot_number(time, HOUR).alias("hour")).agg(
        count_if(~col("counted")).alias("views"),
        (count_if(is_converted) - count_if(was_converted)).alias("converted"),
    )
    return hourly_counts.select(
        slot_start("hour", HOUR).alias("hour_start"), "views", "converted"
    )
