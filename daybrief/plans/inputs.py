"""Input table readers and default dates for the named queries.

A data directory holds each table as a Parquet file or directory named ``<table>.parquet``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybrief.operators.activity import union_activity
from daybrief.periods import Period, report_day
from daybrief.sources.readers import (
    Source,
    read_log,
    read_table,
    stream_log,
    stream_table,
)
from daybrief.sources.schemas import (
    ACCOUNT_REVIEWS,
    FEED,
    LANDING_LINES,
    LOGS,
    MESSAGES,
    REPORT_RUNS,
    Log,
)

RUN_DATE = date(2024, 3, 10)
HISTORY = Period(date(2024, 1, 1), report_day(RUN_DATE))


def source(data_dir: str, table: str, **options: str) -> Source:
    return Source(f"{data_dir}/{table}.parquet", options=options)


def log_paths(data_dir: str) -> dict[Log, str]:
    return {log: source(data_dir, log.table).location for log in LOGS}


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, FEED, source(data_dir, FEED.table))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, MESSAGES, source(data_dir, MESSAGES.table))


def activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_activity(feed(spark, data_dir), messages(spark, data_dir))


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, source(data_dir, "landing_lines"), LANDING_LINES)


def report_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, source(data_dir, "report_runs"), REPORT_RUNS)


def account_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, source(data_dir, "account_reviews"), ACCOUNT_REVIEWS)


def feed_stream(spark: SparkSession, data_dir: str, **options: str) -> DataFrame:
    return stream_log(spark, FEED, source(data_dir, FEED.table, **options))


def log_streams(spark: SparkSession, data_dir: str, **options: str) -> list[DataFrame]:
    return [
        stream_log(spark, log, source(data_dir, log.table, **options)) for log in LOGS
    ]


def landing_stream(spark: SparkSession, data_dir: str, **options: str) -> DataFrame:
    return stream_table(
        spark, source(data_dir, "landing_lines", **options), LANDING_LINES
    )
