import pytest
from pyspark.sql.functions import col, expr, lit

from daybrief.metrics.daily import feed_kpis
from daybrief.plans.reports import FEED_WEEK_QUERY
from daybrief.sources.landing import EVENT_FIELDS, parse_lines
from daybrief.sources.readers import Source, conform_log, read_log, stream_log
from daybrief.sources.schemas import FEED, UNUSED_BY_REPORTS, SchemaError
from daybrief.sources.sql import run_sql
from tests.comparison import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.samples import (
    AS_OF,
    at,
    parse_date,
    create_feed_df,
    create_df,
    make_landing_line,
)
from tests.worked_example import FEED_ROWS


@pytest.fixture
def raw_feed(spark):
    return create_df(spark, FEED.table, FEED_ROWS)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_reads_file_formats_with_extra_and_reordered_columns(
    spark, tmp_path, raw_feed, file_format
):
    path = str(tmp_path / "feed")
    raw_feed.select(lit("x").alias("extra"), *reversed(raw_feed.columns)).write.save(
        path, file_format, header=True
    )
    assert_same_rows(
        read_log(spark, FEED, Source(path, file_format)),
        create_feed_df(spark, FEED_ROWS),
    )


def test_reads_catalog_table(spark, raw_feed):
    raw_feed.createOrReplaceTempView("warehouse_feed")
    assert_same_rows(
        read_log(spark, FEED, Source("warehouse_feed", "table")),
        create_feed_df(spark, FEED_ROWS),
    )


@pytest.mark.parametrize("read", [read_log, stream_log])
def test_missing_and_mistyped_columns_raise_schema_error(
    spark, tmp_path, raw_feed, read
):
    path = str(tmp_path / "feed")
    raw_feed.drop("os").withColumn(
        "user_id", col("user_id").cast("string")
    ).write.parquet(path)
    with pytest.raises(
        SchemaError, match="'user_id' is string, not bigint; 'os' is missing"
    ):
        read(spark, FEED, Source(path))


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_text_formats_fail_on_type_mismatch(spark, tmp_path, raw_feed, file_format):
    path = str(tmp_path / "feed")
    raw_feed.withColumn("user_id", lit("someone")).write.save(
        path, file_format, header=True
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        read_log(spark, FEED, Source(path, file_format)).collect()


def test_reports_accept_int_ids_and_missing_loaded_at(spark, raw_feed):
    input_df = raw_feed.drop("loaded_at").withColumn(
        "user_id", col("user_id").cast("int")
    )
    expected_df = feed_kpis(create_feed_df(spark, FEED_ROWS), AS_OF)
    assert_same_rows(
        feed_kpis(conform_log(input_df, FEED, UNUSED_BY_REPORTS), AS_OF), expected_df
    )


def test_event_date_of_zoned_timestamp_uses_session_time_zone(raw_feed):
    zoned_df = raw_feed.limit(1).withColumn(
        "time", expr("TIMESTAMP '2024-03-09 02:00:00Z'")
    )
    assert collect_sorted_rows(conform_log(zoned_df, FEED), "event_date") == [
        (parse_date("03-08"),)
    ]


def test_report_window_prunes_date_partitions(spark, tmp_path):
    feed_df = create_feed_df(spark, FEED_ROWS)
    path = str(tmp_path / "feed")
    feed_df.write.parquet(path, partitionBy="event_date")
    kpis_df = feed_kpis(read_log(spark, FEED, Source(path)), AS_OF)
    (partition_filters,) = (
        line
        for line in get_physical_plan(kpis_df).splitlines()
        if line.startswith("PartitionFilters")
    )
    assert ">= 2024-03-03" in partition_filters and "<= 2024-03-09" in partition_filters
    assert_same_rows(kpis_df, feed_kpis(feed_df, AS_OF))


@pytest.mark.parametrize("as_of", [AS_OF, parse_date("03-05")])
def test_sql_query_is_parameterized_by_run_date(spark, as_of):
    feed_df = create_feed_df(spark, FEED_ROWS)
    result_df = run_sql(spark, FEED_WEEK_QUERY, as_of, {FEED.table: feed_df})
    assert [
        tuple(row) for row in result_df.drop("position").collect()
    ] == collect_sorted_rows(feed_kpis(feed_df, as_of))


# Synthetic test payloads, many of them intentionally invalid.
TIME_JSON_FIELD = '"time": "2024-03-10 02:30:00"'
DEEPLY_NESTED_JSON = '[{"a": ' * 1200 + '"]}\\\\"' + "}]" * 1200
STATUS_BY_PAYLOAD = {
    f'{{"debug": {DEEPLY_NESTED_JSON}, "size": {"7" * 1200}, "user_id": 7, {TIME_JSON_FIELD}}}': "ok",
    f'{{"debug": {DEEPLY_NESTED_JSON.replace(": [", " [", 1)}, {TIME_JSON_FIELD}}}': "malformed",
    f'{{"debug": {DEEPLY_NESTED_JSON[:-1]}, {TIME_JSON_FIELD}}}': "malformed",
    f'{{"debug": {DEEPLY_NESTED_JSON}, {TIME_JSON_FIELD}}} and more': "malformed",
    f'{{"os": {DEEPLY_NESTED_JSON}, {TIME_JSON_FIELD}}}': "bad_field",
    f'{{"user_id": {"7" * 1200}, {TIME_JSON_FIELD}}}': "bad_field",
    f"{{{TIME_JSON_FIELD}}}": "ok",
    f' \n{{ "user_id" : null, {TIME_JSON_FIELD}, "debug": {{"user_id": "x", "time": 1}} }}\t': "ok",
    f'{{"user_id": {2**63 - 1}, "post_id": {-(2**63)}, "USER_ID": "x", {TIME_JSON_FIELD}}}': "ok",
    None: "malformed",
    "": "malformed",
    "null": "malformed",
    f"[{{{TIME_JSON_FIELD}}}]": "malformed",
    f"{{{TIME_JSON_FIELD}": "malformed",
    f"{{{TIME_JSON_FIELD},}}": "malformed",
    f"{{{TIME_JSON_FIELD}}} and more": "malformed",
    f"{{{TIME_JSON_FIELD}}}{{{TIME_JSON_FIELD}}}": "malformed",
    f"{{{TIME_JSON_FIELD}}}, 0]": "malformed",
    "{'time': '2024-03-10 02:30:00'}": "malformed",
    f'{{"user_id": {2**63}, {TIME_JSON_FIELD}}}': "bad_field",
    f'{{"user_id": "7", {TIME_JSON_FIELD}}}': "bad_field",
    f'{{"post_id": 7.0, {TIME_JSON_FIELD}}}': "bad_field",
    f'{{"post_id": 7e2, {TIME_JSON_FIELD}}}': "bad_field",
    f'{{"receiver_id": true, {TIME_JSON_FIELD}}}': "bad_field",
    f'{{"action": 7, {TIME_JSON_FIELD}}}': "bad_field",
    '{"os": ["iOS"]}': "bad_field",
    "{}": "bad_time",
    '{"time": 1710037800}': "bad_time",
    '{"time": "2024-02-30 10:00:00"}': "bad_time",
    '{"time": "2024-03-10 24:00:00"}': "bad_time",
    '{"time": "2024-03-10 23:59:60"}': "bad_time",
    '{"time": "0000-01-01 00:00:00"}': "bad_time",
    '{"time": "2024-3-10 02:30:00"}': "bad_time",
    '{"time": "2024-03-10T02:30:00"}': "bad_time",
    '{"time": "2024-03-10 02:30:00\\n"}': "bad_time",
}


def test_parse_lines_assigns_expected_status_to_each_payload(spark):
    parsed_df = parse_lines(
        create_df(
            spark,
            "landing_lines",
            (make_landing_line(1, payload) for payload in STATUS_BY_PAYLOAD),
        )
    )
    rows = parsed_df.collect()
    assert {row.payload: row.status for row in rows} == STATUS_BY_PAYLOAD
    assert all(
        row[name] is None for row in rows for name in EVENT_FIELDS if row.status != "ok"
    )


def test_unknown_log_status_takes_precedence_over_other_errors(spark):
    lines_df = create_df(
        spark,
        "landing_lines",
        [
            make_landing_line(1, "{", "Feed"),
            make_landing_line(2, f"{{{TIME_JSON_FIELD}}}", None),
        ],
    )
    assert (
        collect_sorted_rows(parse_lines(lines_df), "status") == [("unknown_log",)] * 2
    )


def test_string_fields_are_unescaped_without_normalization(spark):
    event = {
        "user_id": -5,
        "action": "null",
        "os": " Аndroid ",
        "source": 'a "b"\t\n\\\U0001f331',
    }
    (row,) = parse_lines(
        create_df(
            spark,
            "landing_lines",
            [make_landing_line(1, event | {"time": "2024-03-10 02:30:00"})],
        )
    ).collect()
    assert {name: row[name] for name in event} == event
    assert (row.time, row.post_id) == (at("03-10 02:30"), None)
