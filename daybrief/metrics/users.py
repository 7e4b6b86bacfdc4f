"""User-level behaviour metrics: activity profiles, sessions, engagement and OS usage."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count_if,
    date_sub,
    inline,
    lag,
    lead,
    lit,
    nullifzero,
    pmod,
    struct,
    when,
)

from daybrief.functions import measures as m
from daybrief.functions.clock import event_day, micros_between, slot_number, slot_start
from daybrief.operators.activity import filter_identified_activity, user_totals
from daybrief.operators.quantiles import quantile, with_ranks
from daybrief.operators.spread import repartition_with_counts, estimate_partition_count
from daybrief.periods import Period

# Inactivity timeout: a gap of at least this length ends a session.
SESSION_GAP = timedelta(minutes=30)
# Session step types, in tie-break order for events with the same timestamp.
STEPS = (m.VIEW, m.LIKE, m.OTHER, "message")


def user_activity_summary(activity: DataFrame, period: Period) -> DataFrame:
    """Summarize each user's recency, frequency, longest streak, action counts, and distinct posts and contacts."""
    events = filter_identified_activity(activity, period)
    # Gaps and islands: the date minus its row number is constant within a run of consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    streaks = (
        user_totals(events, "event_date")
        .withColumn("streak", date_sub("event_date", row_number))
        .groupBy("user_id", "streak")
        .agg(
            F.min("event_date").alias("first_day"),
            F.max("event_date").alias("last_day"),
            F.count("*").alias("days"),
            *m.sum_columns("views", "likes", "messages"),
        )
    )
    user_stats = streaks.groupBy("user_id").agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("days").alias("active_days"),
        F.max("days").alias("longest_streak"),
        *m.sum_columns("views", "likes", "messages"),
    )
    distinct_counts = (
        events.select("user_id", "post_id", "receiver_id")
        .distinct()
        .groupBy("user_id")
        .agg(
            F.count("post_id").alias("posts"),
            count_if(col("receiver_id") != col("user_id")).alias("contacts"),
        )
    )
    return user_stats.join(distinct_counts, "user_id")


def user_sessions(activity: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each user's activity across both products and number the sessions chronologically.

    Rows in the same time slot of width ``gap`` always share a session, so they are pre-aggregated before
    the shuffle. The window then processes at most one row per slot, even for high-volume accounts.
    """
    events = activity.filter(m.all_not_null("user_id", "time")).withColumn(
        "slot", slot_number("time", gap)
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    continues_session = col("first_time") - lag("last_time").over(user_window) < lit(
        gap
    )
    return (
        user_totals(events, "slot")
        .withColumn("opens", when(continues_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("opens").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("first_time").alias("session_start"),
            F.max("last_time").alias("session_end"),
            F.sum(col("feed_rows") + col("message_rows")).alias("row_count"),
            *m.sum_columns("views", "likes", "messages"),
        )
    )


def action_flow_daily(activity: DataFrame) -> DataFrame:
    """Count daily transitions and distinct users for each pair of session steps, including 'start' and 'end'.

    Events are deduplicated on user, time and step. A transition is dated by its source event, or by its target event
    when it comes from 'start'. Events are sorted within 30-minute slots, which never span a session boundary or
    midnight. Linking slots needs only their first and last events, so no account is sorted entirely in one task.
    """
    step_names = [*STEPS, "start", "end"]
    num_partitions = estimate_partition_count(activity)
    num_steps = len(STEPS)
    start_step = step_names.index("start")
    end_step = step_names.index("end")

    def decode_step(event: Column | str) -> Column:
        return pmod(event, lit(num_steps))

    def decode_offset(event: Column | str) -> Column:
        return call_function("div", event, lit(num_steps))

    def build_transition(
        from_step: Column | int, to_step: Column | int, count: Column
    ) -> Column:
        return struct(
            lit(from_step).alias("from_step"),
            lit(to_step).alias("to_step"),
            count.alias("moves"),
        )

    step_pairs = list(product(range(num_steps), repeat=2))
    next_event = lead("event").over(
        Window.partitionBy("user_id", "slot").orderBy("event")
    )
    # Duplicate events count once, since only the last duplicate is followed by a strictly greater event.
    pair_id = when(
        col("following") > col("event"),
        decode_step("event") * num_steps + decode_step("following"),
    )
    intra_slot_counts = (count_if(col("pair") == i) for i in range(len(step_pairs)))
    slots = (
        repartition_with_counts(
            _encode_events(activity), num_partitions, "user_id", "slot"
        )
        .withColumn("following", next_event)
        .withColumn("pair", pair_id)
        .groupBy("user_id", "slot")
        .agg(
            F.min("event").alias("first"),
            F.max("event").alias("last"),
            array(*intra_slot_counts).alias("inner"),
        )
    )

    # Events in adjacent slots are less than one slot width apart if the later event has the smaller slot offset.
    user_window = Window.partitionBy("user_id").orderBy("slot")
    slot = col("slot")
    adjacent_events = {
        "before": when(
            lag(slot).over(user_window) == slot - 1, lag("last").over(user_window)
        ),
        "after": when(
            lead(slot).over(user_window) == slot + 1, lead("first").over(user_window)
        ),
    }
    session_starts = when(
        decode_offset("first") < decode_offset("before"), 0
    ).otherwise(1)
    next_step = when(
        decode_offset("after") < decode_offset("last"), decode_step("after")
    ).otherwise(end_step)
    transitions = array(
        build_transition(start_step, decode_step("first"), session_starts),
        *(
            build_transition(src, dst, col("inner")[i])
            for i, (src, dst) in enumerate(step_pairs)
        ),
        build_transition(decode_step("last"), next_step, lit(1)),
    )
    keys = ["event_date", "from_step", "to_step"]
    return (
        slots.repartition(num_partitions, "user_id")
        .withColumns(adjacent_events)
        .select(
            "user_id",
            event_day(slot_start(slot, SESSION_GAP)).alias("event_date"),
            inline(transitions),
        )
        .filter(col("moves") > 0)
        .groupBy(*keys, "user_id")
        .agg(*m.sum_columns("moves"))
        .groupBy(*keys)
        .agg(*m.sum_columns("moves"), F.count("*").alias("move_users"))
        .withColumns(
            {
                step: lit(step_names)[col(step).cast("int")]
                for step in ("from_step", "to_step")
            }
        )
        .withColumn(
            "share",
            col("moves")
            / F.sum("moves").over(Window.partitionBy("event_date", "from_step")),
        )
    )


def engagement_percentiles(
    activity: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact daily percentiles of views and likes per feed user, and of messages per sender."""
    user_days = user_totals(
        activity.filter(m.all_not_null("user_id", "event_date")), "event_date"
    )
    used_feed = col("feed_rows") > 0
    metric_values = user_days.select(
        "event_date",
        when(used_feed, col("views")).alias("views"),
        when(used_feed, col("likes")).alias("likes"),
        nullifzero("messages").alias("messages"),
    ).unpivot("event_date", None, "metric", "value")

    keys = ["event_date", "metric"]
    histogram = (
        metric_values.filter(m.all_not_null("value")).groupBy(*keys, "value").count()
    )
    return (
        with_ranks(histogram, keys, "value")
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("user_count"),
            (F.sum(col("value") * col("count")) / F.sum("count")).alias("mean_value"),
            *(
                quantile("value", percentile).alias(f"p{percentile}")
                for percentile in percentiles
            ),
            F.max("value").alias("max_value"),
        )
    )


def count_daily_os_usage(activity: DataFrame, period: Period) -> DataFrame:
    """Count Android and iOS rows per user and day. The counts are additive across batches."""
    events = filter_identified_activity(activity, period).filter(
        col("os").isin(*m.SYSTEMS)
    )
    return user_totals(events, "event_date").select(
        "user_id", "event_date", "android_rows", "ios_rows"
    )


def build_primary_os_history(daily_counts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's primary OS from any number of :func:`count_daily_os_usage` batches.

    A day's primary OS is the one with more rows, with ties going to Android. Inactive days do not close a version.
    The ``days`` column holds the active days each input row represents, so one row can summarize a version's start.
    """
    primary_os = when(F.sum("ios_rows") > F.sum("android_rows"), m.IOS).otherwise(
        m.ANDROID
    )
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    versions = (
        daily_counts.groupBy("user_id", "event_date")
        .agg(primary_os.alias("os"), F.max("days").alias("days"))
        .withColumn("switched", col("os") != lag("os").over(user_window))
        .withColumn("version", count_if("switched").over(user_window))
        .groupBy("user_id", "version", "os")
        .agg(
            F.min("event_date").alias("valid_from"), F.sum("days").alias("active_days")
        )
    )
    valid_to = lead("valid_from").over(Window.partitionBy("user_id").orderBy("version"))
    return versions.select(
        "user_id", "valid_from", valid_to.alias("valid_to"), "os", "active_days"
    )


def _encode_events(activity: DataFrame) -> DataFrame:
    """Return each row's ``user_id``, 30-minute ``slot`` and ``event``, an integer that sorts by time, then step.

    The encoding is ``microseconds since slot start * len(STEPS) + step index``.
    """
    conditions = {
        "message": m.in_messenger(),
        m.VIEW: m.is_view(),
        m.LIKE: m.is_like(),
        m.OTHER: lit(True),
    }
    step_index = coalesce(
        *(when(condition, STEPS.index(name)) for name, condition in conditions.items())
    )
    encoded_event = (
        micros_between(slot_start("slot", SESSION_GAP), "time") * len(STEPS)
        + step_index
    )
    events = activity.filter(m.all_not_null("user_id", "time")).withColumn(
        "slot", slot_number("time", SESSION_GAP)
    )
    return events.select("user_id", "slot", encoded_event.alias("event"))
