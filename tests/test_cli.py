import pytest

from daybrief.cli import main
from daybrief.jobs.log_store import LogStore
from daybrief.jobs.snapshots import AppSnapshots, FeedSnapshots
from daybrief.jobs.user_tables import UserDays
from daybrief.plans.catalog import QUERIES
from tests.comparison import collect_sorted_rows
from tests.samples import parse_date, make_landing_line, write_data_folder
from tests.worked_example import EXPECTED_APP_REPORT, FEED_ROWS, MESSAGE_ROWS

LOG_ARGS = (
    "--feed {data}/feed_actions.parquet --messages {data}/message_actions.parquet"
)
REPORT_ARGS = "--as-of 2024-03-10 --destination team --outbox {out}/outbox"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command on the worked example and returns its stdout."""
    landing_lines = [
        make_landing_line(
            1, {"user_id": 1, "action": "view", "time": "2024-03-09 10:00:00"}
        )
    ]
    data_dir = write_data_folder(
        tmp_path / "in",
        feed_actions=FEED_ROWS,
        message_actions=MESSAGE_ROWS,
        landing_lines=landing_lines,
    )

    def run_command(command, *extra_args):
        main(
            [
                *(arg.format(data=data_dir, out=tmp_path) for arg in command.split()),
                *extra_args,
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_app_report(run):
    assert run(f"app-report {REPORT_ARGS} {LOG_ARGS}") == EXPECTED_APP_REPORT + "\n"


def test_app_report_from_rollup(run):
    run(f"rollup --folder {{out}}/rollup --delivery first {LOG_ARGS}")
    assert (
        run(f"rollup-report {REPORT_ARGS} --folder {{out}}/rollup")
        == EXPECTED_APP_REPORT + "\n"
    )


def test_load_ingest_and_report_with_custom_template(run, tmp_path):
    (tmp_path / "wording.txt").write_text("Vues : {views}", "utf-8")
    run(f"load-logs --folder {{out}}/store --delivery first {LOG_ARGS}")
    run("ingest --folder {out}/store --lines {data}/landing_lines.parquet")
    store_args = (
        "--feed {out}/store/feed_actions --format store --template {out}/wording.txt"
    )
    assert run(f"feed-report {REPORT_ARGS} {store_args}") == "Vues : 4\n"


def test_snapshot_backfill_and_merge_users_write_tables(spark, run, tmp_path):
    run(
        "snapshot --as-of 2024-03-10 --folder {out}/feed --feed {data}/feed_actions.parquet"
    )
    run(
        f"backfill --first 2024-03-09 --last 2024-03-10 --folder {{out}}/app {LOG_ARGS}"
    )
    run(
        f"merge-users --since 2024-01-01 --as-of 2024-03-10 --folder {{out}} --delivery first {LOG_ARGS}"
    )
    assert FeedSnapshots(spark, f"{tmp_path}/feed").read().count() == 5
    assert AppSnapshots(spark, f"{tmp_path}/app").read().count() == 4
    assert UserDays(spark, f"{tmp_path}/user_days").read().count() == 18


def test_sql(run):
    query = "SELECT count(*) AS n FROM message_actions WHERE event_date = :as_of"
    assert "|4  |" in run(f"sql --as-of 2024-03-09 {LOG_ARGS}", query)


def test_named_query_with_custom_date_range(spark, run, tmp_path):
    run(
        "query rolling_active_users --data {data} --since 2024-03-07 --as-of 2024-03-09 --save {out}/result"
    )
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert collect_sorted_rows(result_df, "event_date", "total_users") == [
        (parse_date("03-07"), 1),
        (parse_date("03-08"), 3),
    ]


def test_every_query_is_listed_with_description(run):
    descriptions = dict(
        line.split(maxsplit=1) for line in run("list-queries").splitlines()
    )
    assert list(descriptions) == list(QUERIES) and "None" not in descriptions.values()


def test_missing_column_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="'post_id' is missing"):
        run(f"feed-report {REPORT_ARGS} --feed {{data}}/message_actions.parquet")


def test_date_arguments_are_required(run):
    with pytest.raises(SystemExit, match="needs --as-of"):
        run("query feed_kpis --data {data}")
    with pytest.raises(SystemExit, match="needs --since"):
        run("query cohort_retention --data {data} --as-of 2024-03-10")
    with pytest.raises(SystemExit):
        run(
            f"merge-users --as-of 2024-03-10 --folder {{out}} --delivery first {LOG_ARGS}"
        )


def test_attachment_upkeep_and_erase_commands(spark, run, tmp_path):
    assert run(
        f"attachment --as-of 2024-03-10 --folder {{out}}/files {LOG_ARGS}"
    ).endswith("app-report-2024-03-10.csv\n")
    run(f"load-logs --folder {{out}}/store --delivery first {LOG_ARGS}")
    assert run("upkeep --as-of 2024-03-10 --keep-days 1 --folder {out}/store") == ""
    assert (
        run("erase --folder {out}/store --accounts {data}/message_actions.parquet")
        == ""
    )
    assert collect_sorted_rows(
        LogStore(spark, f"{tmp_path}/store").read(), "user_id"
    ) == [(None,), (3,), (6,), (9,)]
