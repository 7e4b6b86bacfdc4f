"""Daily product metrics and reports for a feed and a messenger."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from daybrief.jobs.attachment import Attachment, export_breakdown
from daybrief.jobs.daily_totals import DailyTotals
from daybrief.jobs.erasure import erase_accounts
from daybrief.jobs.log_store import LogStore
from daybrief.jobs.outbox import TEXT_SEQ, MissingReportDayError
from daybrief.jobs.reports import publish_app_report, run_app_report, run_feed_report
from daybrief.jobs.retention import RetentionManager
from daybrief.jobs.rollup import ActivityRollup
from daybrief.jobs.snapshots import AppSnapshots, FeedSnapshots
from daybrief.jobs.user_tables import SystemHistory, UserDays
from daybrief.metrics.daily import LOOKBACK_DAYS
from daybrief.metrics.reports import APP_TEMPLATE, FEED_TEMPLATE
from daybrief.operators.activity import union_activity
from daybrief.periods import Period, report_day
from daybrief.plans.catalog import QUERIES
from daybrief.plans.streams import Pace
from daybrief.session import build_session
from daybrief.sources.readers import Source, read_log, read_table
from daybrief.sources.schemas import (
    ACCOUNTS,
    FEED,
    LANDING_LINES,
    LOGS,
    MESSAGES,
    UNUSED_BY_REPORTS,
    Log,
    SchemaError,
)
from daybrief.sources.sql import run_sql


def feed_report(args: Namespace) -> None:
    """Publish the feed report to an outbox and print its text."""
    template = _load_template(args, FEED_TEMPLATE)
    feed = _build_source(args, args.feed)
    _print_report_text(
        run_feed_report(
            build_session(), args.as_of, feed, args.destination, args.outbox, template
        )
    )


def app_report(args: Namespace) -> None:
    """Publish the app report to an outbox and print its text."""
    template = _load_template(args, APP_TEMPLATE)
    logs = _build_source(args, args.feed), _build_source(args, args.messages)
    _print_report_text(
        run_app_report(
            build_session(), args.as_of, *logs, args.destination, args.outbox, template
        )
    )


def attachment(args: Namespace) -> None:
    """Write the app report's breakdown by system and source as a CSV file, and print its path."""
    export_breakdown(
        build_session(),
        args.as_of,
        _build_source(args, args.feed),
        _build_source(args, args.messages),
        args.folder,
    )
    print(Attachment(build_session(), args.folder, args.as_of).path())


def rollup(args: Namespace) -> None:
    """Add a delivery of both logs to the rollup from which rollup-report works."""
    activity = union_activity(*(_read(args, log, UNUSED_BY_REPORTS) for log in LOGS))
    ActivityRollup(build_session(), args.folder).add(activity, args.delivery)


def rollup_report(args: Namespace) -> None:
    """Publish the app report from a rollup instead of the logs, and print its text."""
    table = ActivityRollup(build_session(), args.folder).app_daily(args.as_of)
    _print_report_text(
        publish_app_report(
            table,
            args.as_of,
            args.destination,
            args.outbox,
            _load_template(args, APP_TEMPLATE),
        )
    )


def snapshot(args: Namespace) -> None:
    """Store the feed report's table under its run date."""
    FeedSnapshots(build_session(), args.folder).take(
        _read(args, FEED, UNUSED_BY_REPORTS), args.as_of
    )


def backfill(args: Namespace) -> None:
    """Store the app report's table for every run date in a range that is not stored yet."""
    activity = union_activity(*(_read(args, log, UNUSED_BY_REPORTS) for log in LOGS))
    AppSnapshots(build_session(), args.folder).backfill(
        activity, Period(args.first, args.last)
    )


def load_logs(args: Namespace) -> None:
    """Add a delivery of both logs to a log store, and refresh its daily totals."""
    store = LogStore(build_session(), args.folder)
    store.load(_read(args, FEED), _read(args, MESSAGES), args.delivery)
    DailyTotals(store).refresh()


def ingest(args: Namespace) -> None:
    """Add collector lines to a log store, and refresh its daily totals."""
    store = LogStore(build_session(), args.folder)
    store.ingest(
        read_table(store.spark, _build_source(args, args.lines), LANDING_LINES)
    )
    DailyTotals(store).refresh()


def upkeep(args: Namespace) -> None:
    """Replace a log store's old days by their totals, and print the superseded folders that are left to remove."""
    for folder in RetentionManager(LogStore(build_session(), args.folder)).run(
        args.as_of, args.keep_days
    ):
        print(folder)


def erase(args: Namespace) -> None:
    """Erase accounts from a log store, and print the superseded folders that may still name them."""
    store = LogStore(build_session(), args.folder)
    accounts = read_table(store.spark, _build_source(args, args.accounts), ACCOUNTS)
    for folder in erase_accounts(store, accounts).leftover_folders:
        print(folder)


def merge_users(args: Namespace) -> None:
    """Merge a delivery of both logs into the per-user activity and system history tables."""
    spark = build_session()
    activity = union_activity(*(_read(args, log) for log in LOGS))
    UserDays(spark, f"{args.folder}/user_days").merge(activity, args.delivery)
    history = SystemHistory(spark, f"{args.folder}/system_history")
    history.merge(activity, Period(args.since, args.as_of), args.delivery)


def sql(args: Namespace) -> None:
    """Run Spark SQL over feed_actions and message_actions, with the run date as :as_of."""
    tables = {log.table: _read(args, log, UNUSED_BY_REPORTS) for log in LOGS}
    _save_or_show(run_sql(build_session(), args.text, args.as_of, tables), args)


def query(args: Namespace) -> None:
    """Run a named query or streaming job over a data folder."""
    named = QUERIES[args.name]
    accepted = inspect.signature(named).parameters
    if args.as_of is None and {"as_of", "period"} & accepted.keys():
        raise SystemExit(f"daybrief: {args.name} needs --as-of")
    if args.since is None and "period" in accepted:
        raise SystemExit(f"daybrief: {args.name} needs --since")
    settings = {
        "as_of": args.as_of,
        "out_dir": args.out_dir,
        "pace": Pace(args.interval, args.batch_bytes),
    }
    if "period" in accepted:
        settings["period"] = Period(args.since, report_day(args.as_of))
    settings = {name: value for name, value in settings.items() if name in accepted}
    _save_or_show(named(build_session(), args.data, **settings), args)


def list_queries(_: Namespace) -> None:
    """List the named queries."""
    for name, named in QUERIES.items():
        print(f"{name:28} {inspect.getdoc(named)}")


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="daybrief", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    flags = {
        "--as-of": {
            **day,
            "required": True,
            "help": "run date; reports are about the day before",
        },
        "--first": {**day, "required": True, "help": "first run date"},
        "--last": {**day, "required": True, "help": "last run date"},
        "--since": {
            **day,
            "required": True,
            "help": "first day of the history; earlier rows are left out",
        },
        "--keep-days": {
            "type": int,
            "default": LOOKBACK_DAYS,
            "help": "days to keep whole (default %(default)s)",
        },
        "--accounts": {
            "required": True,
            "help": "location of a table with the user_id of each account",
        },
        "--feed": {"required": True, "help": "location of the feed log"},
        "--messages": {"required": True, "help": "location of the messenger log"},
        "--lines": {"required": True, "help": "location of the collector lines"},
        "--format": {
            "default": "parquet",
            "help": "a Spark data source, 'table' or 'store' (default parquet)",
        },
        "--option": {
            "type": _pair,
            "action": "append",
            "default": [],
            "help": "reader option, as KEY=VALUE",
        },
        "--destination": {
            "required": True,
            "help": "who the report is for, such as a chat id",
        },
        "--outbox": {"required": True, "help": "folder of the outbox"},
        "--template": {"type": Path, "help": "file with other wording for the text"},
        "--folder": {"required": True, "help": "folder of the stored tables"},
        "--delivery": {
            "required": True,
            "help": "name under which this input is applied only once",
        },
        "--save": {
            "help": "write the whole result to this new Parquet folder instead of printing it"
        },
        "--rows": {
            "type": int,
            "default": 100,
            "help": "how many rows to print (default %(default)s)",
        },
    }

    def command(action: Callable[[Namespace], None], *names: str) -> ArgumentParser:
        name = action.__name__.replace("_", "-")
        purpose = action.__doc__
        subparser = commands.add_parser(name, help=purpose, description=purpose)
        subparser.set_defaults(action=action)
        for flag in names:
            subparser.add_argument(flag, **flags[flag])
        return subparser

    reading = ("--format", "--option")
    report = ("--as-of", "--destination", "--outbox", "--template")
    logs = ("--feed", "--messages", *reading)
    output = ("--save", "--rows")
    command(feed_report, *report, "--feed", *reading)
    command(app_report, *report, *logs)
    command(attachment, "--as-of", "--folder", *logs)
    command(rollup, "--folder", "--delivery", *logs)
    command(rollup_report, *report, "--folder")
    command(snapshot, "--as-of", "--folder", "--feed", *reading)
    command(backfill, "--first", "--last", "--folder", *logs)
    command(load_logs, "--folder", "--delivery", *logs)
    command(ingest, "--folder", "--lines", *reading)
    command(upkeep, "--as-of", "--keep-days", "--folder")
    command(erase, "--folder", "--accounts", *reading)
    command(merge_users, "--as-of", "--since", "--folder", "--delivery", *logs)
    command(sql, "--as-of", *logs, *output).add_argument("text", help="the statement")
    named = command(query, *output)
    named.add_argument("name", choices=QUERIES, metavar="NAME", help="see list-queries")
    named.add_argument(
        "--data", required=True, help="folder that holds the tables as <table>.parquet"
    )
    named.add_argument(
        "--as-of",
        **day,
        help="run date; required by the queries that have one or a period",
    )
    named.add_argument(
        "--since", **day, help="first day; required by the queries that have a period"
    )
    named.add_argument(
        "--out-dir",
        help="where a job keeps its tables; a new scratch folder by default",
    )
    named.add_argument(
        "--interval",
        help="keep a streaming job running, with a batch every '15 minutes'",
    )
    named.add_argument(
        "--batch-bytes",
        type=int,
        default=Pace.batch_bytes,
        help="the most input of a stream's batch",
    )
    command(list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    try:
        args.action(args)
    except (SchemaError, MissingReportDayError) as error:
        raise SystemExit(f"daybrief: {error}") from error


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not '{text}'")
    return key, value


def _build_source(args: Namespace, location: str) -> Source:
    return Source(location, args.format, dict(args.option))


def _read(args: Namespace, log: Log, optional: Sequence[str] = ()) -> DataFrame:
    return read_log(
        build_session(),
        log,
        _build_source(args, args.feed if log is FEED else args.messages),
        optional,
    )


def _load_template(args: Namespace, default: str) -> str:
    return args.template.read_text("utf-8") if args.template else default


def _print_report_text(entries: DataFrame) -> None:
    print(entries.filter(entries["seq"] == TEXT_SEQ).first()["text"])


def _save_or_show(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)
