"""Compare sketch and bootstrap estimates with reference results on edge-case and high-cardinality data."""

import numpy as np
import pytest

from daybrief.jobs.audience_sketches import AudienceSketches
from daybrief.metrics import sketches
from daybrief.metrics.ctr import ctr_bootstrap_interval
from daybrief.plans import inputs
from daybrief.plans import sketches as queries
from daybrief.plans import sql_parts as sql
from tests.comparison import assert_same_rows, collect_sorted_rows, run_reference_sql
from tests.samples import AS_OF, action, append_table_file, parse_date, create_feed_df


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write three days of 80,000 users each, with skewed post IDs and one hot user holding a third of the rows."""
    folder = tmp_path_factory.mktemp("crowded")
    spark.range(600_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 1, pmod(xxhash64(id), 100000) + 30000 * (id div 200000)) AS user_id",
        "floor(pow(rand(1), 8) * 3000) AS post_id",
        "if(rand(2) < 0.2, 'like', 'view') AS action",
        "TIMESTAMP_NTZ '2024-03-01 12:00:00' + make_dt_interval(id div 200000) AS time",
        "if(rand(3) < 0.4, 'iOS', 'Android') AS os",
        "'organic' AS source",
        "time + make_dt_interval(0, 0, 0, exp(12 * rand(4))) AS loaded_at",
    ).write.parquet(str(folder / "feed_actions.parquet"))
    append_table_file(folder, "message_actions", [])
    return str(folder)


@pytest.fixture(params=["awkward_dir", "crowded_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def align_with_exact_results(estimates_df, exact_sql, folder, keys):
    exact = (
        run_reference_sql(sql.WITH_LOGS + exact_sql, folder)
        .to_pandas()
        .set_index(keys)
        .sort_index()
    )
    estimated = estimates_df.toArrow().to_pandas().set_index(keys).sort_index()
    assert estimated.index.equals(exact.index)
    return estimated, exact


def test_approx_active_users_within_tolerance(spark, folder):
    exact_sql = f"""
    SELECT day AS event_date, os_group, {sql.USERS} FILTER (seen = day) AS dau,
        {sql.USERS} FILTER (seen > day - 7) AS wau, {sql.USERS} AS mau
    FROM calendar CROSS JOIN (VALUES ('Android'), ('iOS'), ('all')) AS systems(os_group)
    LEFT JOIN (SELECT DISTINCT user_id, unnest([os, 'all']) AS os, event_date AS seen FROM history)
        ON seen BETWEEN day - 29 AND day AND os = os_group
    GROUP BY day, os_group"""
    keys = ["event_date", "os_group"]
    estimated, exact = align_with_exact_results(
        queries.approx_active_users(spark, folder), exact_sql, folder, keys
    )
    assert (abs(estimated - exact) <= 0.05 * exact).all(axis=None)


def test_approx_post_reach_within_tolerance(spark, folder):
    exact_sql = f"""
    SELECT post_id, {sql.VIEWS} AS views, {sql.LIKES} AS likes,
        {sql.USERS} FILTER (action = 'view') AS viewers, {sql.USERS} FILTER (action = 'like') AS likers
    FROM feed WHERE post_id IS NOT NULL GROUP BY post_id"""
    estimated, exact = align_with_exact_results(
        queries.approx_post_reach(spark, folder), exact_sql, folder, ["post_id"]
    )
    assert (abs(estimated - exact) <= [0, 0, 0.05, 0.05] * exact).all(axis=None)


def test_approx_return_matrix_within_tolerance(spark, folder):
    exact_sql = """, days AS (SELECT event_date, list(DISTINCT user_id) AS users FROM history GROUP BY 1)
    SELECT one.event_date AS base_date, two.event_date AS return_date, len(one.users) AS base_users,
        list_unique(one.users || two.users) AS either, base_users + len(two.users) - either AS returned_users
    FROM days AS one JOIN days AS two ON two.event_date - one.event_date BETWEEN 1 AND 30"""
    keys = ["base_date", "return_date"]
    estimated, exact = align_with_exact_results(
        queries.approx_return_matrix(spark, folder), exact_sql, folder, keys
    )
    assert (
        abs(estimated.base_users - exact.base_users) <= 0.03 * exact.base_users
    ).all()
    assert (
        abs(estimated.returned_users - exact.returned_users) <= 0.03 * exact.either
    ).all()
    assert estimated.returned_users.between(0, estimated.base_users).all()


def test_approx_load_delay_quantiles_within_rank_tolerance(spark, folder):
    exact_sql = """
    SELECT log_name, loaded_at::DATE AS load_date,
        list_sort(list((epoch_us(loaded_at) - epoch_us(time)) / 1e6)) AS delays
    FROM activity WHERE time IS NOT NULL GROUP BY 1, 2"""
    keys = ["log_name", "load_date"]
    estimated, exact = align_with_exact_results(
        queries.approx_load_delay_quantiles(spark, folder), exact_sql, folder, keys
    )
    for row, delays in zip(estimated.itertuples(), exact.delays, strict=True):
        assert row.row_count == len(delays)
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = np.flatnonzero(delays == value) + 1
            assert abs(ranks - quantile * len(delays)).min() <= 0.002 * len(delays) + 1


def test_approx_heavy_hitters_within_tolerance(spark, folder):
    exact_sql = f"""{sql.WITH_LOGS}
    SELECT event_date, kind, entity_id, count(*) AS n, (sum(n) OVER (PARTITION BY event_date, kind))::BIGINT AS total
    FROM (SELECT event_date, unnest(['user', 'post']) AS kind, unnest([user_id, post_id]) AS entity_id FROM feed)
    WHERE event_date IS NOT NULL AND entity_id IS NOT NULL GROUP BY 1, 2, 3"""
    estimated = queries.approx_heavy_hitters(spark, folder).toArrow().to_pandas()
    joined = (
        run_reference_sql(exact_sql, folder)
        .to_pandas()
        .merge(estimated, how="outer", validate="one_to_one")
    )
    reported = joined[joined.row_estimate.notna()]
    unreported = joined[joined.row_estimate.isna()]
    assert (unreported.n < 0.01 * unreported.total).all()
    assert (reported.n >= 0.005 * reported.total).all()
    assert (abs(reported.row_estimate - reported.n) <= 0.005 * reported.total).all()


def test_estimates_are_invariant_to_row_order_and_duplicates(spark, crowded_dir):
    def estimate_active_users(df):
        return sketches.estimate_active_users(
            sketches.audience_sketches(df, inputs.HISTORY), inputs.HISTORY
        )

    def estimate_post_reach(df):
        return sketches.approx_post_reach(df).select("post_id", "viewers", "likers")

    feed_df = inputs.feed(spark, crowded_dir)
    for estimate in (estimate_active_users, estimate_post_reach):
        assert_same_rows(
            estimate(feed_df.coalesce(1)),
            estimate(feed_df.union(feed_df).repartition(5)),
        )


def test_stored_sketches_are_compact_and_overwritten_per_day(
    spark, tmp_path, crowded_dir
):
    sketch_store = AudienceSketches(spark, str(tmp_path))
    for _ in range(2):
        sketch_store.summarize(inputs.feed(spark, crowded_dir), inputs.HISTORY)
    sizes = [len(row.sketch) for row in sketch_store.table.read().collect()]
    assert len(sizes) == 6 and max(sizes) < 17_000


def test_bootstrap_interval_matches_user_level_resampling(spark):
    rng = np.random.default_rng(3)
    views = np.append(rng.geometric(0.2, 150), 400)
    likes = np.append(rng.binomial(views[:-1], rng.beta(1, 4, 150)), 8)
    rows = [
        action(user_id, 1, action_type, "03-09")
        for action_type, counts in (("view", views), ("like", likes))
        for user_id, count in enumerate(counts)
        for _ in range(count)
    ]
    ignored_rows = [
        action(None, 1, "view", "03-09"),
        action(-1, 1, "like", "03-09"),
        action(1, 1, "view", None),
    ]
    feed_df = create_feed_df(
        spark, [*rows, *ignored_rows, action(1, 1, "view", "03-08")]
    )

    single_viewer_row, (_, viewers, ctr, ci_lower, ci_upper) = collect_sorted_rows(
        ctr_bootstrap_interval(feed_df, AS_OF)
    )
    sample_indices = rng.integers(len(views), size=(20_000, len(views)))
    bounds = np.percentile(
        likes[sample_indices].sum(axis=1) / views[sample_indices].sum(axis=1),
        [0.5, 6, 94, 99.5],
    )
    assert single_viewer_row == (parse_date("03-08"), 1, 0.0, 0.0, 0.0)
    assert (viewers, ctr) == (151, likes.sum() / views.sum())
    assert bounds[0] <= ci_lower <= bounds[1] and bounds[2] <= ci_upper <= bounds[3]
    assert collect_sorted_rows(ctr_bootstrap_interval(feed_df.repartition(3), AS_OF))[
        1
    ][3:] == (ci_lower, ci_upper)
