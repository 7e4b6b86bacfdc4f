import csv
import json

import pytest
from pyspark.sql.functions import col

from daybrief.jobs.attachment import Attachment
from daybrief.jobs.deliveries import DeliveryLog
from daybrief.jobs.outbox import MissingReportDayError, Outbox
from daybrief.jobs.reports import run_app_report, run_feed_report
from daybrief.jobs.rollup import ActivityRollup
from daybrief.jobs.snapshots import AppSnapshots, FeedSnapshots
from daybrief.metrics import daily
from daybrief.metrics.charts import APP_CHART
from daybrief.operators import skew
from daybrief.periods import Period
from daybrief.plans import inputs, publishing, reports
from daybrief.storage import table
from tests.comparison import assert_same_rows, collect_sorted_rows, run_reference_sql
from tests.failures import stopped_before_commit
from tests.samples import (
    AS_OF,
    ONE_MICROSECOND,
    action,
    at,
    make_report_run,
    parse_date,
    create_feed_df,
    write_data_folder,
)
from tests.worked_example import (
    EXPECTED_APP_REPORT,
    FEED_ROWS,
    EXPECTED_FEED_REPORT,
    MESSAGE_ROWS,
)


@pytest.fixture
def example_dir(tmp_path):
    return write_data_folder(
        tmp_path / "data", feed_actions=FEED_ROWS, message_actions=MESSAGE_ROWS
    )


@pytest.fixture
def logs(example_dir):
    return inputs.source(example_dir, "feed_actions"), inputs.source(
        example_dir, "message_actions"
    )


def test_outbox_messages_contain_report_text_and_chart_points(spark, example_dir):
    messages = collect_sorted_rows(
        publishing.report_outbox(spark, example_dir), "report", "seq", "kind", "payload"
    )
    assert [row[:3] for row in messages] == [
        ("app", 1, "text"),
        ("app", 2, "chart"),
        ("feed", 1, "text"),
        ("feed", 2, "chart"),
    ]
    app_text, app_chart, feed_text, feed_chart = (row[3] for row in messages)
    assert (app_text, feed_text) == (EXPECTED_APP_REPORT, EXPECTED_FEED_REPORT)
    for payload, series_query in (
        (app_chart, reports.app_chart_series),
        (feed_chart, reports.feed_chart_series),
    ):
        expected_df = series_query(spark, example_dir).withColumn(
            "event_date", col("event_date").cast("string")
        )
        points = json.loads(payload)["points"]
        assert sorted(
            tuple(point[name] for name in expected_df.columns) for point in points
        ) == collect_sorted_rows(expected_df)


def test_chart_message_uses_configured_titles_and_panel_order(spark, tmp_path, logs):
    def publish_and_read_chart(chart):
        run_app_report(
            spark, AS_OF, *logs, "team", str(tmp_path / "outbox"), chart=chart
        )
        payload = json.loads(
            Outbox(spark, str(tmp_path / "outbox"), "app")
            .messages()
            .filter("seq = 2")
            .first()
            .payload
        )
        last_day_points = (
            point for point in payload["points"] if point["event_date"] == "2024-03-09"
        )
        return payload["title"], [
            (point["panel_title"], point["metric"], point["value"])
            for point in last_day_points
        ]

    dau_points = [
        ("DAU", "app_dau", 5),
        ("DAU", "android_dau", 4),
        ("DAU", "ios_dau", 2),
    ]
    new_user_points = [("new_users", 3), ("new_organic", 1), ("new_ads", 1)]
    assert publish_and_read_chart(APP_CHART) == (
        "App statistics for the week",
        dau_points + [("New users", *point) for point in new_user_points],
    )
    custom_chart = APP_CHART.retitled("Semaine", new_users="Nouveaux").reordered(
        "new_users"
    )
    assert publish_and_read_chart(custom_chart) == (
        "Semaine",
        [("Nouveaux", *point) for point in new_user_points] + dau_points,
    )


def test_attachment_is_standard_csv_and_rerun_overwrites_only_its_run_date(
    spark, tmp_path
):
    def export_report(dir_name, as_of, rows):
        data_dir = write_data_folder(tmp_path / dir_name, feed_actions=rows)
        return publishing.report_file_export(
            spark, data_dir, as_of, str(tmp_path / "files")
        )

    edge_case_strings = [
        "",
        " ",
        " a ",
        '"',
        '""',
        'a,"b"',
        '",',
        "a\rb",
        "a\r\nb",
        "\n",
        "\t",
        "\\",
        '\\"',
        "#",
        "null",
        "é🌱",
    ]
    rows = [
        action(1, 1, "like", "03-02", text, text) for text in (*edge_case_strings, None)
    ]
    export_report("first", parse_date("03-09"), rows[:1])
    export_report("second", AS_OF, rows[:2])
    exported_df = export_report("third", AS_OF, [action(1, 1, "view", "03-09"), *rows])
    assert collect_sorted_rows(exported_df.filter("likes = 1"), "os", "source") == [
        (text, text) for text in (None, *sorted(edge_case_strings))
    ]
    assert (
        Attachment(spark, str(tmp_path / "files"), parse_date("03-09")).read().count()
        == 1
    )

    with open(
        Attachment(spark, str(tmp_path / "files"), AS_OF).path(),
        encoding="utf-8",
        newline="",
    ) as file:
        header, *csv_rows = csv.reader(file, strict=True)
    assert header == exported_df.columns
    assert sorted(row[1] for row in csv_rows[:-1]) == ["", *sorted(edge_case_strings)]
    assert csv_rows[-1] == [
        "2024-03-09",
        "Android",
        "organic",
        "1",
        "0",
        "0",
        "0.0",
        "1",
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 10])
def test_attempts_filter_by_load_time_with_microsecond_precision(
    spark, tmp_path, low_skew_limit, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_limit)
    start = at("03-10 11:00")
    rows = [
        action(n // 2, 1, "view", "03-09", loaded_at=start + n * ONE_MICROSECOND)
        for n in range(100)
    ]
    attempts = [
        make_report_run(n, start + n * ONE_MICROSECOND, "failed_after_text", chat_id=n)
        for n in (-1, 0, 40)
    ]
    data_dir = write_data_folder(
        tmp_path / "data", feed_actions=rows, report_runs=attempts
    )
    report_runs_df = publishing.scheduled_report_runs(spark, data_dir)
    assert collect_sorted_rows(report_runs_df, "chat_id", "views", "dau") == [
        (-1, 0, 0),
        (0, 1, 1),
        (40, 41, 21),
    ]


def test_restart_between_text_and_chart_is_idempotent_and_preserves_other_entries(
    spark, tmp_path, logs
):
    outbox_dir = str(tmp_path / "outbox")
    outbox = Outbox(spark, outbox_dir, "feed")
    for as_of, destination in (
        (parse_date("03-09"), "team"),
        (AS_OF, "board"),
        (AS_OF, "team"),
    ):
        run_feed_report(spark, as_of, logs[0], destination, outbox_dir)
    expected_rows = collect_sorted_rows(outbox.read())

    with stopped_before_commit("feed", skip=1):
        run_feed_report(spark, AS_OF, logs[0], "team", outbox_dir, template="draft")
    assert collect_sorted_rows(
        outbox.read(AS_OF).filter("destination = 'team'"), "seq", "text"
    ) == [(1, "draft")]

    run_feed_report(spark, AS_OF, logs[0], "team", outbox_dir)
    assert collect_sorted_rows(outbox.read()) == expected_rows


def test_missing_report_day_raises_and_writes_nothing(spark, tmp_path, logs):
    outbox_dir = tmp_path / "outbox"
    with pytest.raises(MissingReportDayError):
        run_feed_report(spark, parse_date("03-08"), logs[0], "team", str(outbox_dir))
    with pytest.raises(MissingReportDayError):
        run_app_report(spark, parse_date("03-06"), *logs, "team", str(outbox_dir))
    assert not outbox_dir.exists()


def test_rerun_overwrites_only_its_own_snapshot(spark, tmp_path):
    snapshots = FeedSnapshots(spark, str(tmp_path / "snapshots"))
    view = action(1, 1, "view", "03-07 10:00")
    for as_of in (parse_date("03-08"), parse_date("03-09"), AS_OF):
        snapshots.take(create_feed_df(spark, [view]), as_of)
    snapshots.take(create_feed_df(spark, [view, view]), parse_date("03-09"))
    snapshots.take(create_feed_df(spark, []), parse_date("03-08"))
    assert collect_sorted_rows(snapshots.read(), "as_of", "views") == [
        (parse_date("03-09"), 2),
        (AS_OF, 1),
    ]


def test_interrupted_backfill_resumes_with_missing_run_dates(
    spark, tmp_path, awkward_dir
):
    activity_df = inputs.activity(spark, awkward_dir)
    run_dates = Period(parse_date("03-05"), AS_OF)
    snapshots = AppSnapshots(spark, str(tmp_path / "backfill"))
    with stopped_before_commit("backfill", skip=1):
        snapshots.backfill(activity_df, run_dates, runs_per_pass=3)
    committed_files = set(snapshots.read().inputFiles())
    assert len(committed_files) == 3

    snapshots.backfill(activity_df, run_dates, runs_per_pass=3)
    assert committed_files < set(snapshots.read().inputFiles())
    assert_same_rows(
        snapshots.read(), daily.app_daily_by_run_date(activity_df, run_dates)
    )


def test_rollup_matches_reference_after_late_duplicate_and_compacted_batches(
    spark, tmp_path, awkward_dir, monkeypatch
):
    monkeypatch.setattr(table, "MAX_WRITES_PER_PARTITION", 1)
    activity_df = inputs.activity(spark, awkward_dir)
    is_early = col("loaded_at").cast("date") < parse_date("03-07")
    rollup = ActivityRollup(spark, str(tmp_path / "rollup"))
    for delivery_id, predicate in (
        ("early", is_early),
        ("late", ~is_early),
        ("late", ~is_early),
    ):
        rollup.add(activity_df.filter(predicate), delivery_id)
    assert_same_rows(
        rollup.app_daily(AS_OF), run_reference_sql(reports.APP_DAILY_SQL, awkward_dir)
    )


def test_attempt_replay_is_incremental_and_idempotent(spark, tmp_path, awkward_dir):
    attempts_df = inputs.report_runs(spark, awkward_dir)
    activity_df = inputs.activity(spark, awkward_dir)
    expected = run_reference_sql(publishing.SCHEDULED_REPORT_RUNS_SQL, awkward_dir)
    delivery_log = DeliveryLog(spark, str(tmp_path / "deliveries"))
    delivery_log.replay(attempts_df.filter("attempt_id >= 60"), activity_df)
    with stopped_before_commit("entries"):
        delivery_log.replay(attempts_df.filter("attempt_id < 70"), activity_df)
    delivery_log.replay(attempts_df.filter("attempt_id < 70"), activity_df)
    assert_same_rows(delivery_log.read(), expected)
    delivery_log.replay(attempts_df, activity_df)
    assert_same_rows(delivery_log.read(), expected)
