import math
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, count_if

from daybrief.jobs.daily_totals import DailyTotals
from daybrief.jobs.log_store import LogStore
from daybrief.jobs.panel import in_panel, write_panel
from daybrief.jobs.user_tables import SystemHistory, UserDays
from daybrief.operators.activity import user_totals
from daybrief.periods import Period
from daybrief.plans import inputs
from daybrief.plans.catalog import get_reference_sql
from daybrief.plans.logs import (
    landing_merge_refresh,
    partitioned_log_store,
    sampled_user_panel,
)
from daybrief.plans.publishing import app_daily_from_rollup
from daybrief.sources.readers import Source, read_log
from daybrief.sources.schemas import FEED, LOGS
from daybrief.storage.editions import VersionedDirectory
from tests.comparison import assert_same_rows, collect_sorted_rows, run_reference_sql
from tests.failures import stopped_before_commit
from tests.samples import (
    action,
    create_activity_df,
    append_table_file,
    at,
    parse_date,
    create_feed_df,
    create_df,
    make_landing_line,
    message,
    create_messages_df,
    write_data_folder,
)

FEED_ROWS = [
    action(1, 1, "view", "03-08 23:59:59.999999", os="", source="x" * 4000),
    action(1, 1, "view", "03-09 00:00"),
    action(1, 1, "view", "03-09 00:00"),
    action(None, None, None, None, None, None),
    action(2, 1, "like", datetime(1970, 1, 1), loaded_at="03-09"),
]
# Synthetic collector lines: a duplicate, a message with an unexpected action field, and a truncated payload.
LINES = [
    make_landing_line(
        1, {"user_id": 3, "action": "view", "time": "2024-03-09 10:00:00"}
    ),
    make_landing_line(
        1, {"user_id": 3, "action": "view", "time": "2024-03-09 10:00:00"}
    ),
    make_landing_line(
        2, {"user_id": 3, "action": "view", "time": "2024-03-05 10:00:00"}, "message"
    ),
    make_landing_line(3, ' {"user_id": 3, "ti'),
]


@pytest.fixture
def store(spark, tmp_path):
    store = LogStore(spark, str(tmp_path / "store"))
    store.load(
        create_feed_df(spark, FEED_ROWS),
        create_messages_df(spark, [message(1, 2, "03-09 08:00")]),
        "first",
    )
    return store


def test_load_preserves_all_rows_and_is_idempotent(spark, store):
    store.load(create_feed_df(spark, FEED_ROWS), create_messages_df(spark, []), "first")
    stored_df = read_log(spark, FEED, Source(f"{store.folder}/feed_actions", "store"))
    assert_same_rows(stored_df, create_feed_df(spark, FEED_ROWS))


def test_read_prunes_partitions_outside_date_range(store):
    result_df = store.read(Period(parse_date("03-09"), parse_date("03-12")).days())
    assert result_df.count() == 3
    assert all("event_date=2024-03-09" in path for path in result_df.inputFiles())


def test_ingest_is_idempotent_after_failed_commit(spark, store):
    lines_df = create_df(spark, "landing_lines", LINES)
    with stopped_before_commit("message_actions"):
        store.ingest(lines_df)
    store.ingest(lines_df)
    store.ingest(lines_df)
    assert collect_sorted_rows(
        store.ingested_lines(), "line_id", "log_name", "status", "action"
    ) == [
        (1, "feed", "ok", "view"),
        (2, "message", "ok", "view"),
        (3, "feed", "malformed", None),
    ]
    assert collect_sorted_rows(store.quarantine.read(), "payload") == [
        (LINES[-1]["payload"],)
    ]


def test_refresh_detects_partitions_with_new_rows(spark, store):
    DailyTotals(store).refresh()
    store.ingest(create_df(spark, "landing_lines", LINES))

    restarted_job = DailyTotals(LogStore(spark, store.folder))
    assert restarted_job.refresh() == ["2024-03-05", "2024-03-09"]
    assert restarted_job.refresh() == []
    assert collect_sorted_rows(restarted_job.read())[1:] == [
        (parse_date("03-05"), 0, 0, 1, 1, 1),
        (parse_date("03-08"), 1, 0, 0, 1, 0),
        (parse_date("03-09"), 3, 0, 1, 2, 1),
    ]


def test_user_days_merges_late_rows_and_skips_duplicate_batch(spark, tmp_path):
    table = UserDays(spark, str(tmp_path / "user_days"))
    table.merge(create_activity_df(spark, FEED_ROWS[:4]), "first")
    initial_rows = collect_sorted_rows(table.read())
    late_df = create_activity_df(
        spark, [message(1, 2, "03-08 06:00"), action(2, 1, "share", "03-08 07:00")]
    )
    with stopped_before_commit("user_days"):
        table.merge(late_df, "second")
    assert collect_sorted_rows(table.read()) == initial_rows

    table.merge(late_df, "second")
    table.merge(late_df, "second")
    assert collect_sorted_rows(table.read()) == [
        (
            parse_date("03-08"),
            1,
            1,
            1,
            0,
            1,
            at("03-08 06:00"),
            at("03-08 23:59:59.999999"),
        ),
        (parse_date("03-08"), 2, 1, 0, 0, 0, at("03-08 07:00"), at("03-08 07:00")),
        (parse_date("03-09"), 1, 2, 2, 0, 0, at("03-09"), at("03-09")),
    ]


def test_late_rows_split_and_merge_os_history_intervals(spark, tmp_path):
    def make_os_events(user_id, os_codes):
        os_by_code = {"A": "Android", "I": "iOS", "W": "Web"}
        return [
            message(user_id, 0, f"03-0{n}", os_by_code[code])
            for n, code in enumerate(os_codes, 1)
            if code != " "
        ]

    history = SystemHistory(spark, str(tmp_path / "history"))
    history.merge(
        create_activity_df(
            spark,
            make_os_events(1, "AIA")
            + make_os_events(2, "A A")
            + make_os_events(3, "IWI"),
        ),
        inputs.HISTORY,
        "first",
    )
    late_df = create_activity_df(
        spark, make_os_events(1, " A") + make_os_events(2, " I")
    )
    with stopped_before_commit("versions"):
        history.merge(late_df, inputs.HISTORY, "second")
    history.merge(late_df, inputs.HISTORY, "second")
    assert collect_sorted_rows(history.read()) == [
        (1, parse_date("03-01"), None, "Android", 3),
        (2, parse_date("03-01"), parse_date("03-02"), "Android", 1),
        (2, parse_date("03-02"), parse_date("03-03"), "iOS", 1),
        (2, parse_date("03-03"), None, "Android", 1),
        (3, parse_date("03-01"), None, "iOS", 2),
    ]


def test_panel_matches_sampling_rate_and_contains_smaller_panels(spark):
    users_df = spark.range(3_000_000_000, 3_000_700_000, 7).toDF("user_id")
    is_sampled = in_panel(0.1)
    count_exprs = (
        count_if(condition)
        for condition in (
            is_sampled,
            in_panel(0.03) & ~is_sampled,
            in_panel(0.1, seed=1) & is_sampled,
        )
    )
    panel_size, smaller_panel_only_count, seed_overlap_count = users_df.agg(
        *count_exprs
    ).first()
    assert abs(panel_size - 10_000) <= 1.2 * math.sqrt(100_000)
    assert smaller_panel_only_count == 0
    assert seed_overlap_count == pytest.approx(1000, abs=150)


def test_panel_preserves_sampled_user_rows_after_rerun_and_failed_write(
    spark, tmp_path, awkward_dir
):
    sampled_user_panel(spark, awkward_dir, rate=0.9, out_dir=str(tmp_path))
    counts_df = sampled_user_panel(spark, awkward_dir, rate=0.5, out_dir=str(tmp_path))
    panel_versions = VersionedDirectory(spark, str(tmp_path))
    with pytest.raises(AnalysisException):
        write_panel(
            panel_versions, dict.fromkeys(LOGS, inputs.feed(spark, awkward_dir))
        )

    is_member = col("user_id").isin([row.user_id for row in counts_df.collect()])
    assert_same_rows(
        counts_df,
        user_totals(inputs.activity(spark, awkward_dir))
        .filter(is_member)
        .select(counts_df.columns),
    )
    for log in LOGS:
        source_df, panel_df = (
            spark.read.parquet(f"{path}/{log.table}.parquet")
            for path in (awkward_dir, panel_versions.latest())
        )
        assert_same_rows(panel_df, source_df.filter(is_member))


def test_incremental_os_history_merge_skips_earlier_partitions(spark, tmp_path):
    history = SystemHistory(spark, str(tmp_path / "history"))
    daily_os = ["iOS", "Android", "iOS", "iOS", "iOS"]
    initial_rows = [
        message(user_id, 0, f"03-0{n}", os)
        for user_id in (1, 2)
        for n, os in enumerate(daily_os, 1)
    ]
    history.merge(create_activity_df(spark, initial_rows), inputs.HISTORY, "first")

    # Temporarily corrupt all files in earlier partitions so the merge fails if it reads them.
    original_contents = {
        file: file.read_bytes()
        for file in tmp_path.glob("history/*/*/*=2024-03-0[1-4]/*.parquet")
    }
    for file in original_contents:
        file.write_bytes(b"unreadable")
    history.merge(
        create_activity_df(
            spark, [message(1, 0, "03-05"), message(2, 0, "03-06", "iOS")]
        ),
        inputs.HISTORY,
        "next",
    )
    for file, content in original_contents.items():
        file.write_bytes(content)

    assert len(original_contents) == 6
    assert collect_sorted_rows(
        history.read().filter(col("valid_from") >= parse_date("03-03"))
    ) == [
        (1, parse_date("03-03"), parse_date("03-05"), "iOS", 2),
        (1, parse_date("03-05"), None, "Android", 1),
        (2, parse_date("03-03"), None, "iOS", 4),
    ]
    assert history.read().count() == 7


@pytest.mark.parametrize(
    "query", [partitioned_log_store, landing_merge_refresh, app_daily_from_rollup]
)
def test_reruns_on_growing_log_match_full_recompute(spark, tmp_path, query):
    def run_and_check(folder):
        result_df = query(spark, folder, out_dir=str(tmp_path / "out"))
        assert_same_rows(result_df, run_reference_sql(get_reference_sql(query), folder))

    tables = {
        "feed_actions": FEED_ROWS,
        "message_actions": [message(7, 2, "03-09 08:00")],
        "landing_lines": LINES,
    }
    input_dir = write_data_folder(tmp_path / "the logs", **tables)
    run_and_check(input_dir)
    append_table_file(
        tmp_path / "the logs", FEED.table, [action(5, 1, "view", "03-09 10:00")]
    )
    run_and_check(input_dir)
    run_and_check(f"{input_dir}/")
    run_and_check(write_data_folder(tmp_path / "rewritten", **tables))
