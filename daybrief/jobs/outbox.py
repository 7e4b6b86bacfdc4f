"""Outbox tables that store finished reports for downstream delivery."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from daybrief.storage.table import Table

# Sequence numbers that define the write and delivery order of a report's two parts.
TEXT_SEQ, CHART_SEQ = 1, 2

_SCHEMA = """
    as_of date, report string, destination string, seq int,
    event_date date, panel string, metric string, value double, text string,
    chart_title string, panel_no int, panel_title string, line_no int"""


class MissingReportDayError(LookupError):
    """Raised when the logs have no data for the day a report covers."""


class Outbox:
    """The outbox for a single report. Each report has its own table, so reports can run concurrently."""

    def __init__(self, spark: SparkSession, folder: str, report: str) -> None:
        self.report = report
        self.table = Table(spark, f"{folder}/{report}", _SCHEMA, partition_by="as_of")

    def publish(
        self, as_of: date, destination: str, text_df: DataFrame, chart_df: DataFrame
    ) -> None:
        """Upsert the text and then the chart points for the given run date and destination.

        Upserting the text also deletes the previous chart, so the two parts never come from different runs.
        """
        if text_df.isEmpty():
            raise MissingReportDayError(
                f"The {self.report} report of {as_of} has no figures for its day"
            )
        key_cols = {
            "as_of": lit(as_of),
            "report": lit(self.report),
            "destination": lit(destination),
        }
        text_entry = text_df.withColumns(
            key_cols | {"seq": lit(TEXT_SEQ), "metric": lit("text")}
        )
        self.table.upsert(text_entry, ["destination"])
        self.table.upsert(
            chart_df.withColumns(key_cols | {"seq": lit(CHART_SEQ)}),
            ["destination", "seq"],
        )

    def read(self, as_of: date | None = None) -> DataFrame:
        """Return one row per text and one per chart point, optionally filtered to a single run date."""
        return self.table.read(None if as_of is None else [as_of])

    def messages(self, as_of: date | None = None) -> DataFrame:
        """Return one row per outgoing message, with the text or the chart JSON as its ``payload``.

        The chart JSON contains a ``title`` and ``points`` sorted by panel, line and date.
        """
        is_text = col("seq") == TEXT_SEQ
        point = struct(
            "panel_no",
            "panel_title",
            "line_no",
            "panel",
            "metric",
            "event_date",
            "value",
        )
        chart = struct(
            F.max("chart_title").alias("title"),
            sort_array(collect_list(point)).alias("points"),
        )
        chart_json = to_json(chart, {"ignoreNullFields": "false"})
        return (
            self.read(as_of)
            .groupBy("as_of", "report", "destination", "seq")
            .agg(
                when(is_text, "text").otherwise("chart").alias("kind"),
                when(is_text, F.max("text")).otherwise(chart_json).alias("payload"),
            )
        )
