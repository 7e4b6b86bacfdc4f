"""Tests for streaming jobs across multiple micro-batches, including restarts and crash recovery."""

import os
import re
import time
from itertools import batched
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from daybrief.operators import spread
from daybrief.plans import inputs, streams
from daybrief.plans.catalog import QUERIES, get_reference_sql
from daybrief.sources.readers import Source, stream_log
from daybrief.sources.schemas import FEED
from daybrief.streaming.daily import ClosedDayAudience, FeedKpis, FirstSeenRegistry
from daybrief.streaming.ingest import FeedDeduplicator
from daybrief.streaming.job import OutOfOrderError
from daybrief.streaming.live import FeedSessions
from tests.comparison import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_reference_sql,
)
from tests.failures import stopped_after_commit, stopped_before_commit
from tests.samples import (
    ONE_MICROSECOND,
    action,
    append_table_file,
    at,
    generate_edge_case_tables,
    parse_date,
    create_df,
    message,
    write_data_folder,
)

# The last table each job writes in a batch. A crash at that write leaves the batch partially committed.
LAST_TABLE_BY_QUERY = {
    "stream_landing_ingest": "quarantine",
    "stream_feed_kpis": "days",
    "stream_audience_day_close": "days",
    "stream_first_seen": "pairs",
    "stream_drop_resends": "events",
    "stream_sliding_activity": "windows",
    "stream_session_metrics": "closed",
    "stream_view_conversion": "hours",
}
STATEFUL_QUERIES = [
    "stream_drop_resends",
    "stream_sliding_activity",
    "stream_session_metrics",
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that adds input files, runs a job from its checkpoint, and returns the result."""

    def run_query(query, **tables):
        return query(
            spark,
            write_data_folder(tmp_path / "data", **tables),
            out_dir=str(tmp_path / "job"),
        )

    return run_query


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of the latest write to each output table, keyed by table name."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans[Path(path).parent.name] = get_physical_plan(writer._df)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize("name", LAST_TABLE_BY_QUERY)
def test_matches_reference_across_batches_backdated_files_restarts_and_crash(
    tmp_path, deliver, name
):
    query = QUERIES[name]
    tables = generate_edge_case_tables() | {"report_runs": [], "account_reviews": []}

    def filter_by_load_time(start, end):
        return {
            table: [row for row in rows if at(start) < row["loaded_at"] <= at(end)]
            for table, rows in tables.items()
        }

    deliver(query, **filter_by_load_time(at("01-01").replace(year=2023), "03-03 00:20"))
    month_ago = time.time() - 30 * 24 * 3600
    for file in Path(
        write_data_folder(
            tmp_path / "data", **filter_by_load_time("03-03 00:20", "03-08 00:20")
        )
    ).glob("*/part-1.*"):
        os.utime(file, (month_ago, month_ago))
    assert_same_rows(
        deliver(query), run_reference_sql(get_reference_sql(query), tmp_path / "data")
    )
    with stopped_before_commit(LAST_TABLE_BY_QUERY[name]):
        deliver(
            query,
            **filter_by_load_time("03-08 00:20", "12-31")
            | {"landing_lines": tables["landing_lines"]},
        )
    assert_same_rows(
        deliver(query), run_reference_sql(get_reference_sql(query), tmp_path / "data")
    )


@pytest.mark.parametrize("name", STATEFUL_QUERIES)
def test_processes_backlog_in_small_batches(spark, tmp_path, name):
    for table in ("feed_actions", "message_actions"):
        rows = sorted(
            generate_edge_case_tables()[table], key=lambda row: row["loaded_at"]
        )
        for chunk in batched(rows, 700):
            append_table_file(tmp_path / "data", table, chunk)
    query = QUERIES[name]
    result_df = query(
        spark,
        str(tmp_path / "data"),
        str(tmp_path / "job"),
        streams.Pace(batch_bytes=1),
    )
    assert_same_rows(
        result_df, run_reference_sql(get_reference_sql(query), tmp_path / "data")
    )
    assert list(tmp_path.glob("job/checkpoints/*/commits/3"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize("name", STATEFUL_QUERIES)
def test_batch_committed_but_not_checkpointed_is_applied_exactly_once(
    tmp_path, deliver, name
):
    query = QUERIES[name]
    deliver(
        query,
        feed_actions=[
            action(1, 1, "view", "03-01 10:00"),
            action(1, 1, "view", "03-05 10:00"),
        ],
    )
    with stopped_after_commit(LAST_TABLE_BY_QUERY[name]):
        deliver(query, feed_actions=[action(2, 1, "like", "03-05 10:05")])
    assert_same_rows(
        deliver(query), run_reference_sql(get_reference_sql(query), tmp_path / "data")
    )


def test_late_event_merges_two_open_sessions_after_restart(deliver):
    initial_rows = [
        action(1, 1, "view", "03-09 10:00"),
        action(1, 1, "view", "03-09 10:30"),
    ]
    assert collect_sorted_rows(
        deliver(streams.stream_session_metrics, feed_actions=initial_rows)
    ) == [(parse_date("03-09"), 2, 1, 2, 0.0)]
    late_rows = [action(1, 1, "view", "03-09 10:15", loaded_at="03-10 10:15")]
    assert collect_sorted_rows(
        deliver(streams.stream_session_metrics, feed_actions=late_rows)
    ) == [(parse_date("03-09"), 1, 1, 3, 1800.0)]


def test_views_and_likes_are_matched_across_restarts_and_midnight(deliver):
    first_batch = [
        action(1, 1, "view", "03-08 23:55"),
        action(2, 1, "like", "03-07 00:05", loaded_at="03-07 09:00"),
    ]
    second_batch = [
        action(1, 1, "like", "03-09 00:05"),
        action(2, 1, "view", "03-06 23:55", loaded_at="03-07 23:55"),
    ]
    deliver(streams.stream_view_conversion, feed_actions=first_batch)
    hourly_df = deliver(streams.stream_view_conversion, feed_actions=second_batch)
    assert collect_sorted_rows(hourly_df) == [
        (at("03-06 23:00"), 1, 1, 1.0),
        (at("03-08 23:00"), 1, 1, 1.0),
    ]


def test_stored_views_and_likes_are_scanned_once_and_only_by_later_batches(
    deliver, written_plans
):
    for action_type, expected_scans in (("view", 0), ("like", 1)):
        hourly_df = deliver(
            streams.stream_view_conversion,
            feed_actions=[action(1, 1, action_type, "03-01 10:00")],
        )
        assert (
            len(re.findall(r"ReadSchema: .*batch_no", written_plans["hours"]))
            == expected_scans
        )
    assert collect_sorted_rows(hourly_df) == [(at("03-01 10:00"), 1, 1, 1.0)]


@pytest.mark.parametrize("is_busy", [False, True])
def test_view_converts_once_despite_duplicates_and_nulls(
    deliver, written_plans, monkeypatch, is_busy
):
    if is_busy:
        monkeypatch.setattr("daybrief.operators.skew.MIN_PART_ROWS", 4)
        monkeypatch.setattr("daybrief.streaming.live.MAX_BROADCAST_ROWS", 0)
    views = [action(user_id, 1, "view", "03-01 10:55") for user_id in (1, 2, 3, None)]
    rows_with_nulls = [
        action(1, None, "view", "03-01 10:55"),
        action(3, 1, None, "03-01 10:56"),
        action(3, 1, "like", None),
    ]
    first_batch = [
        *views,
        action(1, 1, "like", "03-01 10:55"),
        action(3, 1, "like", at("03-01 11:05") + ONE_MICROSECOND),
    ]
    second_batch = [
        *views,
        action(1, 1, "view", "03-01 10:50"),
        *(action(user_id, 1, "like", "03-01 11:05") for user_id in (1, 2)),
    ]
    query = streams.stream_view_conversion
    assert collect_sorted_rows(deliver(query, feed_actions=rows_with_nulls)) == []
    assert collect_sorted_rows(deliver(query, feed_actions=first_batch * 5)) == [
        (at("03-01 10:00"), 3, 1, 1 / 3)
    ]
    assert ("Functions: []" in written_plans["hours"]) == is_busy
    assert collect_sorted_rows(
        deliver(query, feed_actions=second_batch * 5 + rows_with_nulls)
    ) == [(at("03-01 10:00"), 4, 3, 0.75)]


def test_sliding_activity_tolerates_multi_day_lag_between_streams(tmp_path, deliver):
    query = streams.stream_sliding_activity
    deliver(
        query,
        feed_actions=[action(1, 1, "view", "03-01 10:00")],
        message_actions=[message(1, 2, "03-01 09:00")],
    )
    deliver(query, feed_actions=[action(1, 1, "view", "03-08 10:00")])
    deliver(query, feed_actions=[action(1, 1, "view", "03-09 10:00")])
    windows_df = deliver(
        query,
        message_actions=[message(1, 2, "03-01 10:20"), message(2, 1, "03-01 10:21")],
    )
    assert_same_rows(
        windows_df, run_reference_sql(get_reference_sql(query), tmp_path / "data")
    )


def test_user_is_counted_once_per_window_across_overlapping_batches(deliver):
    for event_time in ("03-01 10:20", "03-01 10:50", "03-01 09:59", "03-01 10:20"):
        rows = [action(1, 1, "view", event_time, loaded_at="03-01 11:00")]
        windows_df = deliver(streams.stream_sliding_activity, feed_actions=rows)
    expected_views = {
        "09:00": 1,
        "09:15": 1,
        "09:30": 3,
        "09:45": 3,
        "10:00": 3,
        "10:15": 3,
        "10:30": 1,
        "10:45": 1,
    }
    assert collect_sorted_rows(windows_df) == [
        (at(f"03-01 {start}"), count, 0, 0, 1)
        for start, count in expected_views.items()
    ]


def test_files_far_out_of_order_raise_on_first_attempt_and_retry(deliver):
    for event_time in ("03-08", "03-09"):
        deliver(
            streams.stream_drop_resends, feed_actions=[action(1, 1, "view", event_time)]
        )
    for rows in ([action(1, 1, "view", "01-05")], []):
        with pytest.raises(OutOfOrderError):
            deliver(streams.stream_drop_resends, feed_actions=rows)


def test_first_seen_registry_stores_each_pair_once_and_logs_only_changes(
    spark, tmp_path, deliver
):
    for event_times in (["03-02", "03-08"], ["03-05", "03-08"], ["03-01"]):
        rows = [
            message(1, 2, event_time, loaded_at="03-09") for event_time in event_times
        ]
        registry_df = deliver(streams.stream_first_seen, message_actions=rows)
    job = FirstSeenRegistry(spark, str(tmp_path / "job"), parse_date("01-01"))
    assert collect_sorted_rows(registry_df) == [
        (1, "organic", at("03-01"), at("03-08"), "message")
    ]
    assert spark.read.load(job.checkpoint_folder("pairs"), "statestore").count() == 1
    assert collect_sorted_rows(job.changes.read(), "batch_no", "first_time") == [
        (0, at("03-02")),
        (2, at("03-01")),
    ]


def test_state_expires_and_rejected_rows_are_quarantined(spark, tmp_path):
    rejected_rows = [
        action(1, 1, "view", None),
        action(1, 1, "view", "12-31", loaded_at="01-01"),
        action(1, 1, "view", at("01-01") - ONE_MICROSECOND, loaded_at="01-08"),
    ]
    job = FeedDeduplicator(spark, str(tmp_path / "job"))
    for rows in (
        [action(1, 1, "view", "01-01"), action(1, 1, "view", "03-01"), *rejected_rows],
        [action(2, 1, "", "03-01")],
    ):
        job.run(
            stream_log(
                spark, FEED, Source(append_table_file(tmp_path, FEED.table, rows))
            )
        )
    assert job.read().count() == 3
    assert spark.read.load(job.checkpoint_folder("events"), "statestore").count() == 2
    assert_same_rows(job.set_aside(), create_df(spark, FEED.table, rejected_rows))


def test_rows_loaded_after_report_cutoff_go_to_late_rows_table(spark, tmp_path):
    on_time_row = action(1, 1, "view", "03-08 10:00", loaded_at="03-09 11:00")
    late_row = message(
        2, 1, "03-08 10:00", loaded_at=at("03-09 11:00") + ONE_MICROSECOND
    )
    data_dir = write_data_folder(
        tmp_path, feed_actions=[on_time_row], message_actions=[late_row]
    )
    job = ClosedDayAudience(spark, str(tmp_path / "job"))
    assert collect_sorted_rows(job.run(*inputs.log_streams(spark, data_dir))) == [
        (parse_date("03-08"), 1, 1, 0, 1)
    ]
    assert collect_sorted_rows(job.late_rows(), *late_row) == [tuple(late_row.values())]


def test_job_starts_on_empty_directory_and_processes_one_file_per_batch(
    spark, tmp_path
):
    source_dir = tmp_path / "feed_actions.parquet"
    source_dir.mkdir()
    job = FeedKpis(spark, str(tmp_path / "job"))
    source = Source(str(source_dir), options={"maxFilesPerTrigger": "1"})
    assert job.run(stream_log(spark, FEED, source)).isEmpty()
    for event_time in ("03-09", "12-31", "03-09"):
        append_table_file(tmp_path, FEED.table, [action(1, 1, "view", event_time)])
    daily_df = job.run(stream_log(spark, FEED, source))
    assert collect_sorted_rows(daily_df, "event_date", "views", "feed_dau") == [
        (parse_date("03-09"), 2, 1),
        (parse_date("12-31"), 1, 1),
    ]


def test_input_is_repartitioned_before_sessionization_sort(spark, tmp_path, capsys):
    data_dir = write_data_folder(
        tmp_path / "data", feed_actions=[action(1, 1, "view", "03-09 10:00")]
    )
    job = FeedSessions(spark, str(tmp_path / "job"))
    writer = job.writers(inputs.feed_stream(spark, data_dir))["sessions"].format("noop")
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=job.checkpoint_folder("sessions")
    )
    query.awaitTermination()
    query.explain()
    assert "REPARTITION_BY_COL" in capsys.readouterr().out.rpartition("Sort ")[2]


def test_deduplication_state_does_not_grow_with_event_count(spark, tmp_path, deliver):
    rows = [
        action(user_id, post_id, "view", "03-01 10:00")
        for user_id in range(100)
        for post_id in range(5)
    ]
    assert deliver(streams.stream_drop_resends, feed_actions=rows * 2).count() == len(
        rows
    )
    checkpoint_dir = FeedDeduplicator(spark, str(tmp_path / "job")).checkpoint_folder(
        "events"
    )
    assert spark.read.load(checkpoint_dir, "statestore").count() <= 64


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_deduplication_against_stored_events_is_null_safe(
    tmp_path, deliver, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("daybrief.streaming.ingest.MAX_BROADCAST_ROWS", broadcast_rows)
    query = streams.stream_drop_resends
    stored_events = [
        (1, 1, "view", "03-01 23:59"),
        (None, None, None, "03-02", None, None),
    ]
    new_events = [
        (1, 1, "View", "03-01 23:59"),
        (None, None, "", "03-02", None, None),
        (1, 1, "view", "03-08"),
    ]
    deliver(query, feed_actions=[action(*event) for event in stored_events])
    deduplicated_df = deliver(
        query,
        feed_actions=[
            action(*event, loaded_at="03-08 23:59")
            for event in stored_events + new_events * 2
        ],
    )
    assert deduplicated_df.count() == 5
    assert_same_rows(
        deduplicated_df, run_reference_sql(get_reference_sql(query), tmp_path / "data")
    )


def test_small_batch_is_not_rescanned_to_count_or_reject_rows(
    spark, tmp_path, deliver, monkeypatch
):
    rows = [action(1, 1, "view", "03-01 10:00"), action(1, 1, "view", None)]
    dataframe_cls = type(spark.range(0))
    count_calls = []
    original_count = dataframe_cls.count
    monkeypatch.setattr(
        dataframe_cls, "count", lambda df: count_calls.append(df) or original_count(df)
    )
    for _ in range(2):
        assert (
            len(deliver(streams.stream_drop_resends, feed_actions=rows).collect()) == 1
        )
    assert not count_calls
    assert [
        checkpoint_dir.name for checkpoint_dir in tmp_path.glob("job/checkpoints/*")
    ] == ["events"]


@pytest.mark.parametrize("stopped", [stopped_before_commit, stopped_after_commit])
def test_rejected_rows_are_quarantined_exactly_once_after_crash(
    spark, tmp_path, deliver, stopped
):
    null_time_row = action(None, None, None, None, None, None)
    rejected_rows = [
        null_time_row,
        null_time_row,
        null_time_row | {"loaded_at": None},
        action(1, 1, "view", "12-31", loaded_at="03-01"),
    ]
    null_loaded_at_row = action(2, 1, "view", "03-01") | {"loaded_at": None}
    with stopped("set_aside"):
        deliver(
            streams.stream_drop_resends,
            feed_actions=[
                *rejected_rows,
                null_loaded_at_row,
                action(1, 1, "view", "03-01"),
            ],
        )
    assert collect_sorted_rows(
        deliver(streams.stream_drop_resends), "user_id", "time"
    ) == [(1, at("03-01"))]
    assert_same_rows(
        FeedDeduplicator(spark, str(tmp_path / "job")).set_aside(),
        create_df(spark, FEED.table, rejected_rows),
    )


def test_quarantine_retains_rows_previously_written_by_file_sink(
    spark, tmp_path, deliver
):
    existing_row = action(1, 1, "view", None)
    new_row = action(2, 1, "view", None)
    job = FeedDeduplicator(spark, str(tmp_path / "job"))
    feed_df = inputs.feed_stream(
        spark, write_data_folder(tmp_path / "before", feed_actions=[existing_row])
    )
    writer = feed_df.select(*FEED.schema.names).writeStream.trigger(availableNow=True)
    writer.start(
        f"{job.folder}/set_aside", checkpointLocation=job.checkpoint_folder("set_aside")
    ).awaitTermination()
    assert deliver(streams.stream_drop_resends, feed_actions=[new_row]).isEmpty()
    assert_same_rows(
        job.set_aside(), create_df(spark, FEED.table, [existing_row, new_row])
    )


def test_large_batch_scales_partitions_with_stored_events_and_drops_duplicates(
    deliver, written_plans, low_skew_limit, monkeypatch
):
    monkeypatch.setattr("daybrief.streaming.ingest.MAX_BROADCAST_ROWS", 0)
    stored_events = [action(1, post_id, "view", "03-01 23:59") for post_id in range(90)]
    deliver(streams.stream_drop_resends, feed_actions=stored_events)
    monkeypatch.setattr(spread, "TASK_ROWS", 1)
    assert deliver(
        streams.stream_drop_resends, feed_actions=stored_events[:1] * 10
    ).count() == len(stored_events)
    assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", written_plans["events"]) == [
        "100",
        "100",
    ]
