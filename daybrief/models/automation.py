"""Unsupervised detection of automated accounts, based on deviation from typical account behaviour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    explode,
    floor,
    get,
    greatest,
    lag,
    lit,
    lower,
    percentile,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    trim,
    try_divide,
    when,
)

from daybrief.functions import measures as m
from daybrief.functions.clock import SECOND, slot_number
from daybrief.operators.skew import join_lookup
from daybrief.storage.scratch import durable

# Minimum rows for an account to contribute to the baseline. At this row count, its score is weighted by 0.5.
MIN_EVIDENCE_ROWS = 20
# Accounts scoring at least this many robust standard deviations are flagged as automated.
AUTOMATION_THRESHOLD = 6.0
# Floor on a feature's robust standard deviation, so a low-variance population does not inflate small deviations.
MIN_SPREAD = 0.15
# A pause is regular if its log duration is within this tolerance of the previous pause's.
REGULARITY_TOLERANCE = 0.1
# Scores are evaluated against moderator verdicts at every integer threshold up to this value.
MAX_THRESHOLD = 10
# Moderator verdicts that count as a definite label.
CONCLUSIVE_VERDICTS = ("automated", "person", "shared")
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def automated_account_scores(
    activity: DataFrame, threshold: float = AUTOMATION_THRESHOLD
) -> DataFrame:
    """Return each account's behaviour metrics, ``automation_score``, ``main_signal`` and ``looks_automated`` flag.

    Six features are standardized by the population's median and IQR: high action rate, long active hours,
    evenly spaced actions, steady cadence between breaks, liking without viewing, and viewing without liking.
    The score is the L2 norm of the positive z-scores, downweighted for accounts with few rows. To exclude
    flagged accounts from a report, pass the result to :func:`exclude_automated_accounts`.
    """
    accounts = durable(account_behaviour(activity))
    views, likes = col("views"), col("likes")
    like_log_odds = when(
        views + likes >= MIN_EVIDENCE_ROWS, F.log((likes + 1) / (views + 1))
    )
    features = {
        "pace": F.log("rows_per_hour"),
        "stamina": F.log("hours_per_day"),
        "regularity": -F.log(col("gap_spread") + 0.1),
        "beat": -F.log(1.1 - col("beat_share")),
        "liking": like_log_odds,
        "scraping": -like_log_odds,
    }
    baseline = accounts.filter(col("row_count") >= MIN_EVIDENCE_ROWS)
    # Round to two decimals before computing exact quartiles, to bound the size of the aggregation buffer.
    quartiles = baseline.agg(
        *(percentile(F.round(x, 2), [0.25, 0.5, 0.75]) for x in features.values())
    ).first()
    z_scores = {
        name: _clipped_robust_z_score(x, q)
        for (name, x), q in zip(features.items(), quartiles, strict=True)
    }

    evidence_weight = col("row_count") / (col("row_count") + MIN_EVIDENCE_ROWS)
    score = evidence_weight * sqrt(sum(z**2 for z in z_scores.values()))
    top_signal = greatest(
        *(struct(z.alias("x"), lit(name).alias("name")) for name, z in z_scores.items())
    )
    return accounts.withColumns(
        {
            "automation_score": score,
            "main_signal": when(score > 0, top_signal["name"]),
            "looks_automated": score >= threshold,
        }
    )


def exclude_automated_accounts(log: DataFrame, scores: DataFrame) -> DataFrame:
    """Remove log rows from accounts flagged as automated. Rows with a null ``user_id`` are kept."""
    flagged_users = scores.filter("looks_automated").select("user_id")
    return join_lookup(log, flagged_users, "user_id", "left_anti").select(*log.columns)


def review_agreement(scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Evaluate the scores against moderator verdicts at each integer ``threshold``, for threshold tuning.

    A ``flagged`` account is ``confirmed`` if its latest conclusive verdict is 'automated', and ``refuted`` if it is
    another conclusive verdict; ``missed`` accounts were judged automated but score below the threshold. Verdicts are
    trimmed and lowercased. Reviews are biased towards high-volume accounts, so ``precision`` and ``recall`` apply
    only to reviewed accounts, not the whole population.
    """
    verdicts = (
        reviews.withColumn("verdict", lower(trim("verdict")))
        .filter(col("verdict").isin(*CONCLUSIVE_VERDICTS))
        .groupBy("user_id")
        .agg(
            F.max(struct("reviewed_at", "review_id", "verdict"))["verdict"].alias(
                "verdict"
            )
        )
    )
    score_bins = scores.join(verdicts, "user_id", "left").groupBy(
        floor("automation_score").alias("band"), "verdict"
    )
    is_flagged = col("band") >= col("threshold")
    is_automated = col("verdict") == "automated"
    outcomes = {
        "flagged": is_flagged,
        "confirmed": is_flagged & is_automated,
        "refuted": is_flagged & ~is_automated,
        "missed": ~is_flagged & is_automated,
    }
    true_positives = col("confirmed")
    return (
        score_bins.count()
        .withColumn("threshold", explode(sequence(lit(1), lit(MAX_THRESHOLD))))
        .groupBy("threshold")
        .agg(
            *(
                m.sum_where(condition, "count").alias(name)
                for name, condition in outcomes.items()
            )
        )
        .withColumn(
            "precision", try_divide(true_positives, true_positives + col("refuted"))
        )
        .withColumn(
            "recall", try_divide(true_positives, true_positives + col("missed"))
        )
        .orderBy("threshold")
    )


def account_behaviour(activity: DataFrame) -> DataFrame:
    """Compute each account's action rate, active hours, timing regularity and counts by action type.

    ``gap_spread`` is the standard deviation of the log pause durations, which is 0 for evenly spaced actions.
    Pauses are measured between all consecutive active seconds. These are collected per clock hour, which caps
    each array at 3,600 elements, and the last second of the previous active hour is carried forward.

    ``beat_share`` is the fraction of consecutive pause pairs with similar durations, among pairs that end in the same
    hour. It stays near 1 for a bot that runs in shifts, even when overnight breaks make its ``gap_spread`` look human.
    """
    previous_second = lag(element_at("seconds", -1)).over(
        Window.partitionBy("user_id").orderBy("hour")
    )
    hourly_stats = (
        activity.filter(m.all_not_null("user_id", "time"))
        .withColumn("second", slot_number("time", SECOND))
        .groupBy("user_id", "event_date", floor(col("second") / 3600).alias("hour"))
        .agg(
            count("*").alias("rows"),
            m.count_views(),
            m.count_likes(),
            m.messages(),
            sort_array(collect_set("second")).alias("seconds"),
        )
        .withColumn("second_before", previous_second)
        .withColumn("pauses", array_compact(transform("seconds", _log_pause)))
    )
    daily_stats = hourly_stats.groupBy("user_id", "event_date").agg(
        *m.sum_columns("rows", "views", "likes", "messages"),
        count("*").alias("hours"),
        F.sum(size("pauses")).alias("gaps"),
        F.sum(greatest(size("pauses") - 1, lit(0))).alias("gap_pairs"),
        F.sum(size(F.filter("pauses", _is_regular_pause))).alias("beats"),
        F.sum(aggregate("pauses", lit(0.0), lambda acc, x: acc + x)).alias("gap_sum"),
        F.sum(aggregate("pauses", lit(0.0), lambda acc, x: acc + x * x)).alias(
            "gap_squares"
        ),
    )
    row_count = F.sum("rows")
    gap_count = F.sum("gaps")
    gap_pair_count = F.sum("gap_pairs")
    variance = greatest(
        F.sum("gap_squares") / gap_count - (F.sum("gap_sum") / gap_count) ** 2, lit(0.0)
    )
    return daily_stats.groupBy("user_id").agg(
        row_count.alias("row_count"),
        *m.sum_columns("views", "likes", "messages"),
        count("*").alias("active_days"),
        (row_count / F.sum("hours")).alias("rows_per_hour"),
        avg("hours").alias("hours_per_day"),
        when(gap_count >= MIN_EVIDENCE_ROWS // 2, F.round(sqrt(variance), 6)).alias(
            "gap_spread"
        ),
        when(
            gap_pair_count >= MIN_EVIDENCE_ROWS, F.sum("beats") / gap_pair_count
        ).alias("beat_share"),
    )


def _log_pause(second: Column, index: Column) -> Column:
    return F.log(second - coalesce(get("seconds", index - 1), "second_before"))


def _is_regular_pause(pause: Column, index: Column) -> Column:
    return F.abs(pause - get("pauses", index - 1)) <= REGULARITY_TOLERANCE


def _clipped_robust_z_score(feature: Column, quartiles: list[float] | None) -> Column:
    """Return the feature's robust z-score, or 0 if it is negative or unknown."""
    if quartiles is None:
        return lit(0.0)
    q1, median, q3 = quartiles
    return greatest(
        (feature - median) / max((q3 - q1) / _NORMAL_IQR, MIN_SPREAD), lit(0.0)
    )
