from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from daybrief.functions import clock
from daybrief.functions.text import fill_template, format_percent
from daybrief.periods import Period
from tests.samples import ONE_MICROSECOND, action, at, create_feed_df

# Covers a DST gap and overlap in the session time zone, the Unix epoch boundary, and a far-future timestamp.
EDGE_CASE_TIMESTAMPS = [
    at("03-10 02:30:00.5"),
    at("11-03 01:30"),
    at("03-10 04:59:59"),
    datetime(1970, 1, 1),
    datetime(1970, 1, 1) - ONE_MICROSECOND,
    datetime(9000, 1, 1) - ONE_MICROSECOND,
]


def test_format_percent_matches_python_formatting(spark):
    ratios = sorted(
        {
            n / d
            for d in (*range(1, 130), 1600, 20_000, 100_000)
            for n in range(-40, 200)
        }
        | {1e6}
    )
    df = spark.createDataFrame(pa.table({"ratio": ratios}))
    formatted_df = df.select(
        "ratio", format_percent(col("ratio")), format_percent(col("ratio"), signed=True)
    )
    assert [
        row
        for row in formatted_df.collect()
        if row[1:] != (f"{row[0]:.2%}", f"{row[0]:+.2%}")
    ] == []


def test_fill_template_renders_fields(spark):
    df = spark.sql(
        "SELECT DATE '2024-03-09' AS day, 1234567L AS n, 0.125D AS share, CAST(NULL AS INT) AS gap"
    )
    template = "{day} {{100%}} {n} {share:.0%} {share:+.1%} {gap} {gap:.2%} ✓"
    assert (
        df.select(fill_template(template)).first()[0]
        == "2024-03-09 {100%} 1234567 12% +12.5% n/a n/a ✓"
    )


def test_fill_template_rejects_unsupported_formats(spark):
    with pytest.raises(ValueError, match="Unsupported format"):
        fill_template("{views:,}")


def test_time_arithmetic_ignores_session_time_zone(spark):
    zoned_timestamp = clock.to_zoned_timestamp("time")
    result_df = create_feed_df(
        spark, (action(1, 1, "view", timestamp) for timestamp in EDGE_CASE_TIMESTAMPS)
    ).select(
        "time",
        clock.to_timestamp_ntz(zoned_timestamp).alias("back"),
        clock.slot_start(clock.slot_number("time", clock.HOUR), clock.HOUR).alias(
            "hour"
        ),
        clock.local_day(zoned_timestamp, "America/New_York").alias("local"),
    )
    for row in result_df.toArrow().to_pylist():
        assert row["back"] == row["time"]
        assert row["hour"] == row["time"].replace(minute=0, second=0, microsecond=0)
        assert (
            row["local"]
            == row["time"]
            .replace(tzinfo=UTC)
            .astimezone(ZoneInfo("America/New_York"))
            .date()
        )


def test_period_date_ranges_and_validation():
    week = Period.before(date(2024, 3, 4), 7)
    assert week == week.whole_weeks() == Period(date(2024, 2, 26), date(2024, 3, 3))
    assert week.days() == [week.first + timedelta(days=n) for n in range(7)]
    assert Period(date(2024, 2, 20), date(2024, 3, 9)).whole_weeks() == week
    with pytest.raises(ValueError, match="cannot start"):
        Period(week.last, week.first)
