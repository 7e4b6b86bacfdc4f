"""Click-through rate (CTR) diagnostics: robustness checks, statistical uncertainty and change attribution."""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count,
    count_if,
    least,
    lit,
    pandas_udf,
    percentile,
    posexplode,
    sqrt,
    trunc,
    try_divide,
    var_samp,
    when,
    xxhash64,
)

from daybrief.functions import measures as m
from daybrief.metrics.daily import FEED_REPORT_DAYS, feed_user_days
from daybrief.operators.activity import filter_identified_activity
from daybrief.operators.quantiles import quantile, with_ranks
from daybrief.operators.series import with_baselines
from daybrief.periods import Period

# An account is heavy if its daily event count exceeds this multiple of that day's per-user median.
HEAVY_ACCOUNT_FACTOR = 20


def unique_ctr_daily(feed: DataFrame) -> DataFrame:
    """Compute daily CTR deduplicated by (user, post) pair, alongside the raw event-level CTR shown in the report."""
    pairs = feed.where(m.all_not_null("event_date")).groupBy(
        "event_date", "user_id", "post_id"
    )
    has_ids = m.all_not_null("user_id", "post_id")
    viewed = col("views") > 0
    liked = col("likes") > 0
    return (
        pairs.agg(m.count_views(), m.count_likes())
        .groupBy("event_date")
        .agg(
            try_divide(F.sum("likes"), F.sum("views")).alias("raw_ctr"),
            count_if(has_ids & viewed).alias("viewed_pairs"),
            count_if(has_ids & viewed & liked).alias("liked_pairs"),
            count_if(has_ids & ~viewed & liked).alias("unviewed_pairs"),
        )
        .withColumn("unique_ctr", m.ctr("liked_pairs", "viewed_pairs"))
    )


def heavy_account_impact(
    feed: DataFrame, factor: int = HEAVY_ACCOUNT_FACTOR
) -> DataFrame:
    """Compute daily views, likes and CTR with and without accounts above ``factor`` times the median event count."""
    histogram = (
        feed.where(m.all_not_null("user_id", "event_date"))
        .groupBy("event_date", "user_id")
        .agg(count("*").alias("rows"), m.count_views(), m.count_likes())
        .groupBy("event_date", "rows")
        .agg(count("*").alias("count"), *m.sum_columns("views", "likes"))
    )
    median = quantile("rows", 50).over(Window.partitionBy("event_date"))
    is_heavy = col("rows") > col("median_rows") * factor
    views, likes = F.sum("views"), F.sum("likes")
    clean_views = m.sum_where(~is_heavy, "views")
    clean_likes = m.sum_where(~is_heavy, "likes")
    return (
        with_ranks(histogram, ["event_date"], "rows")
        .withColumns({"median_rows": median, "all_rows": col("rows") * col("count")})
        .groupBy("event_date", "median_rows")
        .agg(
            m.sum_where(is_heavy, "count").alias("heavy_users"),
            (m.sum_where(is_heavy, "all_rows") / F.sum("all_rows")).alias(
                "heavy_share"
            ),
            views.alias("views"),
            likes.alias("likes"),
            try_divide(likes, views).alias("ctr"),
            clean_views.alias("clean_views"),
            clean_likes.alias("clean_likes"),
            try_divide(clean_likes, clean_views).alias("clean_ctr"),
        )
    )


def ctr_change_drivers(feed: DataFrame) -> DataFrame:
    """Decompose each day's week-over-week CTR change into per-segment contributions.

    ``mix_effect`` comes from the change in the segment's view share, and ``rate_effect`` from the change in its CTR.
    """
    segment_cols = {
        "os_group": m.known_or_other("os", m.SYSTEMS),
        "source_group": m.known_or_other("source", m.CHANNELS),
    }
    segment_metrics = (
        feed.where(m.all_not_null("event_date") & col("action").isin(*m.ACTIONS))
        .withColumns(segment_cols)
        .groupBy("event_date", *segment_cols)
        .agg(m.count_views(), m.count_likes())
        .where(col("views") > 0)
        .select("event_date", *segment_cols, "views", m.ctr().alias("ctr"))
    )
    day_window = Window.partitionBy("event_date")
    week_over_week = with_baselines(
        segment_metrics, ["views", "ctr"], {"base": 7}, list(segment_cols)
    ).fillna(0)
    shares = week_over_week.select(
        "event_date",
        *segment_cols,
        try_divide("views", F.sum("views").over(day_window)).alias("view_share"),
        "ctr",
        try_divide("views_base", F.sum("views_base").over(day_window)).alias(
            "base_share"
        ),
        col("ctr_base").alias("base_ctr"),
    )
    return shares.where(m.all_not_null("view_share", "base_share")).withColumns(
        {
            "mix_effect": (col("view_share") - col("base_share")) * col("base_ctr"),
            "rate_effect": col("view_share") * (col("ctr") - col("base_ctr")),
        }
    )


def ctr_source_test(feed: DataFrame) -> DataFrame:
    """Run a weekly Welch's t-test comparing the mean CTR of ads users and organic users.

    The unit of analysis is the user, since one user's views are not independent. Users seen under both sources in a
    week are excluded, as are weeks with fewer than two users in either group.
    """
    is_ads = col("source") == m.ADS
    is_eligible = col("action").isin(*m.ACTIONS) & col("source").isin(*m.CHANNELS)
    user_weeks = (
        feed.where(m.all_not_null("user_id", "event_date") & is_eligible)
        .groupBy(trunc("event_date", "week").alias("week_start"), "user_id")
        .agg(
            m.count_views(),
            m.count_likes(),
            bool_and(is_ads).alias(m.ADS),
            bool_and(~is_ads).alias(m.ORGANIC),
        )
    )
    agg_funcs = {"users": count, "mean": avg, "variance": var_samp}
    channel_stats = user_weeks.groupBy("week_start").agg(
        *(
            agg_func(when(col(channel), m.ctr())).alias(f"{channel}_{name}")
            for name, agg_func in agg_funcs.items()
            for channel in (m.ADS, m.ORGANIC)
        )
    )
    std_error = sqrt(
        sum(
            try_divide(f"{channel}_variance", f"{channel}_users")
            for channel in m.CHANNELS
        )
    )
    t_value = try_divide(col("ads_mean") - col("organic_mean"), std_error)
    return (
        channel_stats.where(least("ads_users", "organic_users") >= 2)
        .withColumns({"std_error": std_error, "t_value": t_value})
        .drop("ads_variance", "organic_variance")
    )


def ctr_bootstrap_interval(
    feed: DataFrame,
    as_of: date,
    days: int = FEED_REPORT_DAYS,
    resamples: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Compute daily CTR among viewers with a 95% confidence interval, using a Poisson bootstrap over users.

    Viewers with the same view and like counts are interchangeable, and the draws for ``n`` of them sum to one
    Poisson draw with mean ``n``. Cost therefore scales with the number of distinct profiles rather than users.
    """
    viewers = feed_user_days(
        filter_identified_activity(feed, Period.before(as_of, days))
    ).where(col("views") > 0)
    profile_keys = ("event_date", "views", "likes")
    draws = _poisson_draws(col("count"), xxhash64(lit(seed), *profile_keys), resamples)

    def weighted_ctr(weight_col: str) -> Column:
        return try_divide(
            F.sum(col(weight_col) * col("likes")), F.sum(col(weight_col) * col("views"))
        )

    resampled = (
        viewers.groupBy(*profile_keys)
        .count()
        # The profiles would fit in one partition, but each explodes into thousands of rows, so repartition first.
        .repartition(
            int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            xxhash64(*profile_keys),
        )
        .select("*", posexplode(draws).alias("resample", "drawn"))
        .groupBy("event_date", "resample")
        .agg(
            F.sum("count").alias("viewers"),
            weighted_ctr("count").alias("ctr"),
            weighted_ctr("drawn").alias("resampled_ctr"),
        )
    )
    return resampled.groupBy("event_date", "viewers", "ctr").agg(
        percentile("resampled_ctr", 0.025).alias("ctr_low"),
        percentile("resampled_ctr", 0.975).alias("ctr_high"),
    )


def _poisson_draws(mean: Column, seed: Column, size: int) -> Column:
    """Return an array of Poisson draws, seeded per row so that task retries and reruns are deterministic."""

    @pandas_udf("array<bigint>")
    def sample_poisson(means: pd.Series, seeds: pd.Series) -> pd.Series:
        rngs = map(np.random.default_rng, seeds.astype("uint64"))
        return pd.Series(
            [rng.poisson(n, size) for rng, n in zip(rngs, means, strict=True)]
        )

    return sample_poisson(mean, seed)
