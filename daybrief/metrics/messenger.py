"""Messenger reply metrics and analysis of the sender-receiver graph."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    stack,
    when,
)

from daybrief.functions import measures as m
from daybrief.functions.clock import event_day, seconds_between
from daybrief.operators.asof import join_asof
from daybrief.operators.graph import (
    connected_components,
    page_rank,
    propagate_labels,
    with_label_group_stats,
)
from daybrief.operators.quantiles import (
    contains_quantile,
    quantile,
    rank_buckets,
    rank_within_buckets,
)
from daybrief.operators.skew import SkewProfile
from daybrief.storage.scratch import durable_table

# Maximum delay for a message in the opposite direction to count as a reply.
REPLY_WINDOW = timedelta(hours=24)


def messenger_reply_times(
    messages: DataFrame, window: timedelta = REPLY_WINDOW
) -> DataFrame:
    """Compute the daily rate of replies within ``window`` and the exact median reply time.

    A reply is the next message in the opposite direction; one reply may answer several messages.
    """
    join_keys = ("user_id", "receiver_id")
    sent = durable_table(
        _filter_user_to_user_messages(messages)
        .filter(m.all_not_null("time"))
        .select(*join_keys, "time")
        .distinct()
    )
    reply_candidates = sent.select("receiver_id", "user_id", "time").toDF(*sent.columns)
    skew = SkewProfile.measure(sent.union(reply_candidates), *join_keys)
    matched = join_asof(
        sent, reply_candidates, skew, "reply_time", later=True, strict=True
    )

    # Give unanswered messages an infinite wait time so they sort after all answered ones.
    reply_seconds = seconds_between("time", "reply_time")
    wait = when(reply_seconds <= window.total_seconds(), reply_seconds).otherwise(
        math.inf
    )
    wait_counts = matched.groupBy(
        event_day().alias("event_date"), wait.alias("wait")
    ).count()
    wait_counts = wait_counts.withColumn(
        "band", floor(least("wait", lit(window.total_seconds() + 1)))
    )

    answered_count = m.sum_where(col("low") < math.inf, "count").over(
        Window.partitionBy("event_date")
    )
    buckets = rank_buckets(wait_counts, ["event_date"], "wait").withColumn(
        "answered", answered_count
    )
    median_buckets = buckets.filter(
        contains_quantile(50, "answered") | (col("answered") == 0)
    )
    return (
        rank_within_buckets(median_buckets, wait_counts, ["event_date"], "wait")
        .groupBy("event_date", col("total").alias("sent"), "answered")
        .agg(
            (col("answered") / col("total")).alias("reply_rate"),
            when(col("answered") > 0, quantile("wait", 50, "answered")).alias(
                "median_wait_seconds"
            ),
        )
    )


def messenger_components(messages: DataFrame) -> DataFrame:
    """Assign each sender and receiver to a connected component, identified by its smallest user ID."""
    # A message with one null endpoint becomes a self-loop, so the known user still appears in the output.
    edges = messages.select(
        coalesce("user_id", "receiver_id").alias("src"),
        coalesce("receiver_id", "user_id").alias("dst"),
    )
    return with_label_group_stats(
        connected_components(edges.filter(m.all_not_null("src")))
    ).select(
        col("vertex").alias("user_id"),
        col("smallest").alias("component_id"),
        col("size").alias("component_size"),
    )


def messenger_influence(
    messages: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each user's PageRank over sender-to-receiver edges weighted by message count."""
    edges = (
        _filter_user_to_user_messages(messages)
        .groupBy("user_id", "receiver_id")
        .count()
        .toDF("src", "dst", "weight")
    )
    return page_rank(edges, iterations, damping).withColumnRenamed("vertex", "user_id")


def messenger_communities(messages: DataFrame, iterations: int = 10) -> DataFrame:
    """Detect communities by label propagation over pairs of users with messages in both directions."""
    endpoints = ("user_id", "receiver_id")
    is_low_to_high = col("user_id") < col("receiver_id")
    mutual_contacts = (
        _filter_user_to_user_messages(messages)
        .groupBy(least(*endpoints).alias("low"), greatest(*endpoints).alias("high"))
        .agg(
            count("*").alias("weight"),
            (bool_or(is_low_to_high) & bool_or(~is_low_to_high)).alias("mutual"),
        )
        .filter("mutual")
    )
    edges = mutual_contacts.select(
        stack(lit(2), "low", "high", "high", "low").alias("src", "dst"), "weight"
    )
    return with_label_group_stats(propagate_labels(edges, iterations)).select(
        col("vertex").alias("user_id"),
        col("label").alias("community_id"),
        col("size").alias("community_size"),
    )


def _filter_user_to_user_messages(messages: DataFrame) -> DataFrame:
    """Keep messages whose sender and receiver are non-null and different."""
    return messages.filter(col("user_id") != col("receiver_id"))
