"""Tests for the retention and erasure jobs, which delete rows from a log store."""

import pytest

from daybrief.jobs.daily_totals import DailyTotals
from daybrief.jobs.erasure import erase_accounts, get_accounts_by_latest_verdict
from daybrief.jobs.log_store import LogStore
from daybrief.jobs.retention import RetentionManager
from daybrief.operators import skew
from daybrief.storage import files
from tests.comparison import collect_sorted_rows
from tests.failures import stopped_after_commit, stopped_before_commit
from tests.samples import (
    AS_OF,
    action,
    parse_date,
    create_feed_df,
    create_df,
    message,
    create_messages_df,
    make_account_review,
)


@pytest.fixture
def store(spark, tmp_path):
    feed_rows = [
        action(1, 1, "view", "02-08 23:59:59"),
        action(2, 1, "like", "02-09"),
        action(1, 1, "view", None),
    ]
    message_rows = [
        message(1, 2, "03-01"),
        message(None, 1, "03-01"),
        message(2, 3, "03-02"),
    ]
    store = LogStore(spark, str(tmp_path / "store"))
    store.load(
        create_feed_df(spark, feed_rows),
        create_messages_df(spark, message_rows),
        "first",
    )
    return store


def list_log_files(tmp_path, pattern="*"):
    return sorted(map(str, tmp_path.glob(f"store/*_actions/*/{pattern}/*.parquet")))


@pytest.mark.parametrize("stopped", [stopped_before_commit, stopped_after_commit])
def test_expired_partitions_are_archived_as_totals_exactly_once(
    spark, tmp_path, store, stopped
):
    retention = RetentionManager(store)
    with stopped("feed_actions"):
        retention.run(AS_OF)
    assert (
        sum(count for (count,) in collect_sorted_rows(retention.read(), "row_count"))
        == 6
    )
    retention.run(AS_OF)

    late_rows = [
        action(3, 1, "like", "02-08"),
        action(4, 1, "view", "02-08"),
        action(3, 1, "view", "02-09"),
    ]
    store.load(create_feed_df(spark, late_rows), create_messages_df(spark, []), "late")
    assert retention.run(AS_OF) == retention.run(AS_OF) == []
    assert collect_sorted_rows(retention.read().filter("log_name = 'feed'")) == [
        ("feed", None, "raw", 1, 1, 0, 1),
        ("feed", parse_date("02-08"), "archived", 3, 2, 1, 1),
        ("feed", parse_date("02-09"), "raw", 2, 1, 1, 2),
    ]
    assert not list_log_files(tmp_path, "*02-08")
    assert len(list_log_files(tmp_path, "*02-09")) == 1


def test_late_row_does_not_overwrite_daily_totals_of_archived_day(spark, store):
    totals = DailyTotals(store)
    totals.refresh()
    RetentionManager(store).run(AS_OF)
    store.load(
        create_feed_df(spark, [action(3, 1, "like", "02-08")]),
        create_messages_df(spark, []),
        "late",
    )
    assert totals.refresh() == []
    assert collect_sorted_rows(totals.read(), "event_date", "views")[0] == (
        parse_date("02-08"),
        1,
    )


def test_files_from_previous_process_are_reported_but_not_deleted(
    tmp_path, store, monkeypatch
):
    monkeypatch.setattr(files, "_own_folders", set())
    (orphaned_dir,) = RetentionManager(store).run(AS_OF)
    assert list_log_files(tmp_path, "*02-08")[0].startswith(orphaned_dir)
    assert store.read([parse_date("02-08")]).isEmpty()


@pytest.mark.parametrize(
    ("stopped", "broadcast_limit"),
    [(stopped_before_commit, 10), (stopped_after_commit, 0)],
)
def test_erasure_counts_every_row_and_purges_accounts_from_files(
    spark, tmp_path, store, monkeypatch, stopped, broadcast_limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_limit)
    accounts_df = spark.sql("VALUES (1), (1), (NULL), (77) AS t(user_id)")
    unaffected_files = list_log_files(tmp_path, "*03-02")
    with stopped("message_actions"):
        erase_accounts(store, accounts_df)
    for _ in range(2):
        receipt_df, orphaned_dirs = erase_accounts(store, accounts_df)
        assert orphaned_dirs == []
        assert collect_sorted_rows(receipt_df) == [
            ("feed", None, 1, 0, 0, 0, 0),
            ("feed", parse_date("02-08"), 1, 0, 0, 0, 0),
            ("feed", parse_date("02-09"), 0, 0, 1, 1, 0),
            ("message", parse_date("03-01"), 1, 1, 1, 0, 0),
            ("message", parse_date("03-02"), 0, 0, 1, 1, 1),
        ]
    all_files_df = spark.read.parquet(*list_log_files(tmp_path))
    assert collect_sorted_rows(all_files_df, "user_id", "receiver_id") == [
        (None, None),
        (2, None),
        (2, 3),
    ]
    assert list_log_files(tmp_path, "*03-02") == unaffected_files


def test_accounts_are_selected_by_latest_review_verdict(spark):
    reviews = [
        *(
            make_account_review(1, 1, "03-02", "automated"),
            make_account_review(2, 1, "03-01", "person"),
        ),
        *(
            make_account_review(3, 2, "03-01", "automated"),
            make_account_review(4, 2, "03-01", None),
        ),
        make_account_review(5, 3, "03-01", "Automated"),
    ]
    assert collect_sorted_rows(
        get_accounts_by_latest_verdict(
            create_df(spark, "account_reviews", reviews * 2), "automated"
        )
    ) == [(1,)]
