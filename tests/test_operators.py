"""Compare the skew, as-of join and graph operators with brute-force results on adversarial inputs."""

import random
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from daybrief.operators import graph
from daybrief.operators.asof import join_asof
from daybrief.operators.skew import MIN_PART_ROWS, SkewProfile
from tests.comparison import collect_sorted_rows
from tests.samples import action, at, create_feed_df


def create_df(spark, rows, *column_names):
    return spark.createDataFrame(
        pa.table(list(zip(*rows, strict=True)), names=column_names)
    )


def test_salting_spreads_hot_key_and_replicates_only_its_lookup_row(spark):
    df = spark.range(3_000_000).select(
        when(col("id") % 3 > 0, col("id")).otherwise(0).alias("key"), "id"
    )
    skew = SkewProfile.measure(df, "key")
    bucket_sizes = [
        row["count"]
        for row in skew.scatter(df.filter("key = 0"))
        .groupBy(*skew.join_keys)
        .count()
        .collect()
    ]
    assert sum(bucket_sizes) == 1_000_000 and max(bucket_sizes) <= MIN_PART_ROWS
    assert skew.replicate(spark.range(100).toDF("key")).count() == 99 + len(
        bucket_sizes
    )


@pytest.mark.parametrize("hot", [False, True])
@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("later", [False, True])
def test_join_asof_matches_brute_force(spark, low_skew_limit, later, strict, hot):
    rng = random.Random(1)

    def generate_events(n):
        timestamps = (
            at("03-09") + timedelta(minutes=5 * rng.randrange(60)) for _ in range(n)
        )
        return [(rng.choice([1, 1, 1, 2, n]), timestamp) for timestamp in timestamps]

    def create_events_df(events):
        return create_feed_df(
            spark,
            (action(user_id, 1, "view", timestamp) for user_id, timestamp in events),
        ).select("user_id", "time")

    def find_nearest_timestamp(user_id, timestamp):
        candidates = [
            t
            for u, t in right_events
            if u == user_id and (t >= timestamp if later else t <= timestamp)
        ]
        return (min if later else max)(
            (t for t in candidates if not strict or t != timestamp), default=None
        )

    left_events = sorted(set(generate_events(70)))
    right_events = generate_events(30) * 2
    skew = (
        SkewProfile.measure(create_events_df(right_events), "user_id")
        if hot
        else SkewProfile(("user_id",), {})
    )
    joined_df = join_asof(
        create_events_df(left_events),
        create_events_df(right_events),
        skew,
        "match",
        later=later,
        strict=strict,
    )
    assert collect_sorted_rows(joined_df) == [
        (user_id, timestamp, find_nearest_timestamp(user_id, timestamp))
        for user_id, timestamp in left_events
    ]


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = list(pairwise(range(300)))
    star = [(leaf, 2000) for leaf in range(1000, 1200)]
    edges_df = create_df(spark, [*chain, *star, (5000, 5000)], "src", "dst")
    components_df = graph.with_label_group_stats(graph.connected_components(edges_df))
    assert collect_sorted_rows(components_df, "vertex", "smallest", "size") == [
        *((vertex, 0, 300) for vertex in range(300)),
        *((vertex, 1000, 201) for vertex in (*range(1000, 1200), 2000)),
        (5000, 5000, 1),
    ]


def test_find_roots_handles_deep_tree(spark):
    forest = [
        (0, None, "root"),
        (-1, None, None),
        *((n + 1, n, "inner") for n in range(100)),
    ]
    roots_df = graph.find_roots(create_df(spark, forest, "vertex", "parent", "value"))
    expected = [(-1, -1, 0, None), *((n, 0, n, "root") for n in range(101))]
    assert (
        collect_sorted_rows(roots_df, "vertex", "root", "depth", "root_value")
        == expected
    )


@pytest.mark.parametrize(
    "edges",
    [[(0, 1, 3), (1, 2, 1), (2, 0, 1), (2, 1, 4)], [(0, 1, 1), (0, 2, 2), (3, 0, 5)]],
    ids=["no dead end", "dead ends and a source"],
)
def test_page_rank_matches_power_iteration(spark, edges):
    num_vertices = 1 + max(max(src, dst) for src, dst, _ in edges)
    weights = np.zeros((num_vertices, num_vertices))
    for src, dst, weight in edges:
        weights[src, dst] = weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(num_vertices, 1 / num_vertices)
    for _ in range(3):
        scores = 0.3 / num_vertices + 0.7 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    ranks_df = graph.page_rank(
        create_df(spark, edges, "src", "dst", "weight"), iterations=3, damping=0.7
    )
    assert [score for _, score in collect_sorted_rows(ranks_df)] == pytest.approx(
        scores, rel=1e-12
    )
