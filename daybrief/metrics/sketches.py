"""Approximate metrics from bounded-size sketches, for queries whose exact result requires shuffling every user."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from daybrief.functions import measures as m
from daybrief.functions.clock import event_day, seconds_between
from daybrief.metrics.audience import ACTIVE_WINDOWS
from daybrief.operators.activity import filter_identified_activity
from daybrief.operators.series import build_date_spine
from daybrief.periods import Period
from daybrief.storage.scratch import durable

# Log2 of the sketch sizes. The standard errors are about 0.8%, 1.1% and 0.55%, respectively.
AUDIENCE_SKETCH_BITS = 14
POST_SKETCH_BITS = 13
RETURN_SKETCH_BITS = 15
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2000


def audience_sketches(activity: DataFrame, period: Period) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of user IDs per day and OS group (Android, iOS or other)."""
    os_group = m.known_or_other("os", m.SYSTEMS).alias("os_group")
    sketch = hll_sketch_agg("user_id", AUDIENCE_SKETCH_BITS).alias("sketch")
    return (
        filter_identified_activity(activity, period)
        .groupBy("event_date", os_group)
        .agg(sketch)
    )


def estimate_active_users(sketches: DataFrame, period: Period) -> DataFrame:
    """Estimate DAU, WAU and MAU for Android, iOS and all operating systems from :func:`audience_sketches`."""
    window_end_dates = sequence(
        "event_date", date_add("event_date", max(ACTIVE_WINDOWS.values()) - 1)
    )
    merged = (
        sketches.filter(period.covers())
        .withColumn("os_group", explode(array("os_group", lit(m.ALL))))
        .select(
            "os_group",
            "sketch",
            posexplode(window_end_dates).alias("age", "event_date"),
        )
        .filter(period.covers() & (col("os_group") != m.OTHER))
        .groupBy("event_date", "os_group")
        .agg(
            *(
                hll_union_agg(when(col("age") < days, col("sketch"))).alias(name)
                for name, days in ACTIVE_WINDOWS.items()
            )
        )
    )
    # The estimate of an unmerged sketch depends on update order. A self-union forces estimation from
    # the registers alone, which makes the result independent of row order.
    estimates = merged.withColumns(
        {name: hll_sketch_estimate(hll_union(name, name)) for name in ACTIVE_WINDOWS}
    )
    spine = build_date_spine(sketches.sparkSession, period).withColumn(
        "os_group", explode(lit([*m.SYSTEMS, m.ALL]))
    )
    return spine.join(estimates, spine.columns, "left").fillna(0)


def approx_post_reach(feed: DataFrame) -> DataFrame:
    """Count exact views and likes per post, and estimate distinct viewers and likers with Theta sketches.

    A sketch is exact until it reaches capacity, so only the counts for very popular posts are approximate.
    """
    audience_filters = {"viewers": m.is_view(), "likers": m.is_like()}
    estimates = (
        theta_sketch_estimate(
            theta_sketch_agg(when(condition, col("user_id")), POST_SKETCH_BITS)
        ).alias(name)
        for name, condition in audience_filters.items()
    )
    return (
        feed.filter(m.all_not_null("post_id"))
        .groupBy("post_id")
        .agg(m.count_views(), m.count_likes(), *estimates)
    )


def approx_return_matrix(
    activity: DataFrame, period: Period, max_days: int = 30
) -> DataFrame:
    """Estimate active-user overlap between each day and each of the next ``max_days`` days with Theta sketches."""
    sketch = theta_sketch_agg("user_id", RETURN_SKETCH_BITS)
    daily_sketches = durable(
        filter_identified_activity(activity, period).groupBy("event_date").agg(sketch)
    )
    return_dates = sequence(date_add("base_date", 1), date_add("base_date", max_days))
    overlap = theta_sketch_estimate(theta_intersection("base", "later"))
    return (
        daily_sketches.toDF("base_date", "base")
        .withColumn("base_users", theta_sketch_estimate("base"))
        .withColumn("return_date", explode(return_dates))
        .join(daily_sketches.toDF("return_date", "later"), "return_date")
        .select(
            "base_date",
            "return_date",
            "base_users",
            least(overlap, "base_users").alias("returned_users"),
        )
    )


def approx_load_delay_quantiles(activity: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 load delay in seconds, per log and load date."""
    percentiles = (50, 90, 99)
    delays = percentile_approx(
        seconds_between("time", "loaded_at"),
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        activity.filter(m.all_not_null("time"))
        .groupBy("log_name", event_day("loaded_at").alias("load_date"))
        .agg(
            count("*").alias("row_count"),
            *(delays[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def approx_heavy_hitters(feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find users and posts with at least ``min_share`` of a day's rows, using a frequent-items sketch.

    The sketch is sized to keep its error below ``0.25 * min_share``. A threshold of ``0.75 * min_share``
    therefore gives no false negatives, and no false positives with a true share below ``0.5 * min_share``.
    """
    entities = (
        feed.select(
            "event_date", col("user_id").alias("user"), col("post_id").alias("post")
        )
        .unpivot("event_date", None, "kind", "entity_id")
        .filter(m.all_not_null("event_date", "entity_id"))
    )
    top_k = lit(int(2 / min_share))
    max_items_tracked = lit(int(15 / min_share))
    frequent_items = call_function(
        "approx_top_k", col("entity_id"), top_k, max_items_tracked
    )
    return (
        entities.groupBy("event_date", "kind")
        .agg(count("*").alias("rows"), frequent_items.alias("frequent"))
        .select(
            "event_date",
            "kind",
            "rows",
            inline("frequent").alias("entity_id", "row_estimate"),
        )
        .filter(col("row_estimate") >= col("rows") * (0.75 * min_share))
        .drop("rows")
    )
