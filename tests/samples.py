"""Test data builders. All IDs, text and malformed payloads are synthetic."""

import json
import os
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from daybrief.operators.activity import union_activity
from daybrief.sources.readers import conform_log
from daybrief.sources.schemas import (
    ACCOUNT_REVIEWS,
    FEED,
    LANDING_LINES,
    MESSAGES,
    REPORT_RUNS,
)

AS_OF = date(2024, 3, 10)
ONE_MICROSECOND = timedelta(microseconds=1)
SCHEMAS = {
    "feed_actions": FEED.schema,
    "message_actions": MESSAGES.schema,
    "landing_lines": LANDING_LINES,
    "report_runs": REPORT_RUNS,
    "account_reviews": ACCOUNT_REVIEWS,
}

Row = dict[str, object]


def at(timestamp: str | datetime | None) -> datetime | None:
    """Parse a string such as '03-09 12:00' as a 2024 timestamp. Return other values unchanged."""
    return (
        datetime.fromisoformat(f"2024-{timestamp}")
        if isinstance(timestamp, str)
        else timestamp
    )


def parse_date(text: str) -> date:
    return at(text).date()


def action(
    user_id, post_id, kind, time, os="Android", source="organic", loaded_at=None
) -> Row:
    """Build a feed row. ``loaded_at`` defaults to the event time, or to March 10 if that is null."""
    values = (
        user_id,
        post_id,
        kind,
        at(time),
        os,
        source,
        at(loaded_at or time or "03-10"),
    )
    return dict(zip(FEED.schema.names, values, strict=True))


def message(
    user_id, receiver_id, time, os="Android", source="organic", loaded_at=None
) -> Row:
    values = (
        user_id,
        at(time),
        os,
        source,
        receiver_id,
        at(loaded_at or time or "03-10"),
    )
    return dict(zip(MESSAGES.schema.names, values, strict=True))


def make_landing_line(
    line_id, payload, log_name="feed", loaded_at="03-10 09:00"
) -> Row:
    payload_text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "line_id": line_id,
        "log_name": log_name,
        "loaded_at": at(loaded_at),
        "payload": payload_text,
    }


def make_report_run(
    attempt_id, started_at, outcome, report="feed", as_of=AS_OF, chat_id=1
) -> Row:
    values = (attempt_id, report, as_of, chat_id, 1, at(started_at), outcome)
    return dict(zip(REPORT_RUNS.names, values, strict=True))


def make_account_review(review_id, user_id, reviewed_at, verdict) -> Row:
    return dict(
        zip(
            ACCOUNT_REVIEWS.names,
            (review_id, user_id, at(reviewed_at), verdict),
            strict=True,
        )
    )


def create_arrow_table(table_name: str, rows: Iterable[Row]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def create_df(spark: SparkSession, table_name: str, rows: Iterable[Row]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def create_feed_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    return conform_log(create_df(spark, FEED.table, rows), FEED)


def create_messages_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    return conform_log(create_df(spark, MESSAGES.table, rows), MESSAGES)


def create_activity_df(spark: SparkSession, rows: Sequence[Row]) -> DataFrame:
    """Build the union of both logs from feed and message rows given in any order."""
    feed_df = create_feed_df(spark, (row for row in rows if "action" in row))
    return union_activity(
        feed_df, create_messages_df(spark, (row for row in rows if "action" not in row))
    )


def append_table_file(folder: Path, table_name: str, rows: Iterable[Row]) -> str:
    """Append a Parquet part file to a table in ``folder`` and return the table path."""
    table_path = folder / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_path.iterdir()))
    part_path = table_path / f"part-{part_index}.parquet"
    pq.write_table(create_arrow_table(table_name, rows), part_path)
    # Streaming sources order files by mtime, so offset it to avoid ties between files written in quick succession.
    os.utime(
        part_path, (part_path.stat().st_atime, part_path.stat().st_mtime + part_index)
    )
    return str(table_path)


def write_data_folder(folder: Path, **tables: Iterable[Row]) -> str:
    """Append a part file to every table in ``folder``, with no rows for tables that are omitted."""
    for table_name in SCHEMAS:
        append_table_file(folder, table_name, tables.get(table_name, ()))
    return str(folder)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[Row]]:
    """Generate random low-cardinality tables of mostly boundary values, skewed so one user has a third of the rows."""
    rng = random.Random(seed)
    user_ids = [0, -1, 2**63 - 1, -(2**63), *range(2, 70)]
    days = [
        at("01-01") + timedelta(days=n)
        for n in (-1, 0, 6, 7, 30, 31, 38, 39, 40, 55, *range(60, 70))
    ]
    active_days_by_user = {
        user_id: sorted(rng.sample(days, rng.randint(1, 9))) for user_id in user_ids
    } | {1: days, None: days}
    os_values = ["Android", "Android", "iOS", "iOS", "Web", "ios", "", None]
    sources = (
        ["organic"] * 6
        + ["ads"] * 6
        + ["Ads", "", 'a "b",\tc\n', "￮", "\U0001f331", "x" * 4000, None]
    )
    default_source_by_user = {
        user_id: rng.choice(sources) for user_id in active_days_by_user
    }
    delays = [
        timedelta(hours=hours) for hours in (0, 0, 0, 0, 1, 2, 24, 7 * 24, 14 * 24)
    ]

    def generate_event() -> dict:
        user_id = rng.choice(
            [1, rng.choice(user_ids), rng.choice([None, None, *user_ids])]
        )
        midnight = rng.choice(active_days_by_user[user_id])
        event_time = midnight + timedelta(
            minutes=rng.choice([0, 10, 20, 30, 60, 130, 300, 1110, 1260, 1430])
        )
        load_cutoff = midnight + timedelta(hours=35)
        loaded_at = rng.choice(
            [
                load_cutoff,
                load_cutoff + ONE_MICROSECOND,
                *(event_time + delay for delay in delays),
            ]
        )
        event_time += rng.choice([-1, 0, 0, 0, 1]) * ONE_MICROSECOND
        event_time = rng.choice(
            [event_time] * 60
            + [None, datetime(1970, 1, 1) - ONE_MICROSECOND, datetime(2036, 1, 1)]
        )
        source = rng.choice(
            [default_source_by_user[user_id]] * 12 + [rng.choice(sources)]
        )
        return {
            "user_id": user_id,
            "time": event_time,
            "os": rng.choice(os_values),
            "source": source,
            "loaded_at": loaded_at,
        }

    def inject_gap_and_duplicates(rows: list[Row], missing_date: str) -> list[Row]:
        rows = [
            row
            for row in rows
            if row["time"] is None or row["time"].date() != parse_date(missing_date)
        ]
        redelivered_rows = [
            row | {"loaded_at": row["loaded_at"] + rng.choice(delays)}
            for row in rng.sample(rows, 80)
        ]
        return sorted(
            rows + redelivered_rows + rng.sample(rows, 80), key=lambda _: rng.random()
        )

    action_types = ["view"] * 6 + ["like"] * 3 + ["share", "View", None]
    post_ids = [7] * 10 + [None, *range(20)]
    feed_rows = inject_gap_and_duplicates(
        [
            action(
                post_id=rng.choice(post_ids),
                kind=rng.choice(action_types),
                **generate_event(),
            )
            for _ in range(2500)
        ],
        "03-04",
    )

    def choose_receiver(sender_id: int | None) -> int | None:
        community = [
            user_id for user_id in user_ids if user_id % 9 == (sender_id or 0) % 9
        ]
        return rng.choice(
            [None, 1, 999, *community]
            if sender_id is None or sender_id % 9 < 3
            else community
        )

    message_rows = inject_gap_and_duplicates(
        [
            message(receiver_id=choose_receiver(event["user_id"]), **event)
            for event in (generate_event() for _ in range(900))
        ],
        "03-05",
    )

    def generate_landing_line(line_id: int) -> Row:
        fields = rng.choice(feed_rows) | {"receiver_id": rng.choice([None, 5])}
        loaded_at = fields.pop("loaded_at")
        fields["time"] = str(fields["time"])
        malformed_payloads = [
            None,
            "",
            "[1]",
            json.dumps(fields)[:-9],
            fields | {"user_id": "7"},
            fields | {"post_id": 2**63},
        ]
        payload = rng.choice(
            [fields] * 12
            + malformed_payloads
            + [fields | {"os": 1}, fields | {"time": "2024-02-30 00:00:00"}]
        )
        return make_landing_line(
            line_id,
            payload,
            rng.choice(["feed", "message"] * 5 + ["Feed", None]),
            loaded_at,
        )

    def generate_report_run(attempt_id: int) -> Row:
        run_day = rng.choice(days[-8:])
        started_at = run_day + timedelta(hours=11) + rng.choice(delays)
        outcome = rng.choice(
            ["done", "failed_after_text", "failed_early", "Done", None]
        )
        report = rng.choice(["feed", "app", "App"])
        return make_report_run(
            attempt_id, started_at, outcome, report, run_day.date(), rng.choice([-1, 1])
        )

    def generate_account_review(review_id: int) -> Row:
        verdict = rng.choice(
            ["automated", "automated", "Automated", "person", "shared", "", None]
        )
        return make_account_review(
            review_id,
            rng.choice([None, 999, *user_ids[:25]]),
            rng.choice(days[-2:]),
            verdict,
        )

    landing_lines = [generate_landing_line(line_id) for line_id in range(300)]
    return {
        "feed_actions": feed_rows,
        "message_actions": message_rows,
        "landing_lines": landing_lines + rng.sample(landing_lines, 40),
        "report_runs": [
            generate_report_run(attempt_id)
            for attempt_id in rng.sample(range(150), 150)
        ],
        "account_reviews": [
            generate_account_review(review_id) for review_id in range(70)
        ]
        * 2,
    }
