"""Jobs that build the daily feed and app reports from the logs and publish them to the outbox."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybrief.functions.measures import Segments
from daybrief.jobs.outbox import Outbox
from daybrief.metrics import daily, reports
from daybrief.metrics.charts import APP_CHART, FEED_CHART, Chart
from daybrief.operators.activity import union_activity
from daybrief.sources.readers import Source, read_log
from daybrief.sources.schemas import FEED, MESSAGES, UNUSED_BY_REPORTS
from daybrief.storage.scratch import durable

FEED_REPORT, APP_REPORT = "feed", "app"


def run_feed_report(
    spark: SparkSession,
    as_of: date,
    feed: Source,
    destination: str,
    outbox_folder: str,
    template: str = reports.FEED_TEMPLATE,
    chart: Chart = FEED_CHART,
) -> DataFrame:
    """Publish yesterday's feed KPIs and a week of chart points, and return the stored outbox entries.

    Raises ``MissingReportDayError`` and writes nothing if the feed has no rows for yesterday.
    """
    kpis = durable(
        daily.feed_kpis(read_log(spark, FEED, feed, UNUSED_BY_REPORTS), as_of)
    )
    text = reports.feed_report_text(kpis, as_of, template)
    return _publish_report(
        Outbox(spark, outbox_folder, FEED_REPORT),
        as_of,
        destination,
        text,
        chart.laid_out(kpis),
    )


def run_app_report(
    spark: SparkSession,
    as_of: date,
    feed: Source,
    messages: Source,
    destination: str,
    outbox_folder: str,
    template: str = reports.APP_TEMPLATE,
    chart: Chart = APP_CHART,
    segments: Segments = Segments(),
) -> DataFrame:
    """Compute the daily app KPIs from both logs and publish them with :func:`publish_app_report`."""
    activity = union_activity(
        read_log(spark, FEED, feed, UNUSED_BY_REPORTS),
        read_log(spark, MESSAGES, messages, UNUSED_BY_REPORTS),
    )
    kpis = daily.app_daily(activity, as_of, segments=segments)
    return publish_app_report(kpis, as_of, destination, outbox_folder, template, chart)


def publish_app_report(
    kpis: DataFrame,
    as_of: date,
    destination: str,
    outbox_folder: str,
    template: str = reports.APP_TEMPLATE,
    chart: Chart = APP_CHART,
) -> DataFrame:
    """Publish yesterday's app scorecard and the audience and new-user charts, and return the outbox entries.

    The daily ``kpis`` are materialized once and reused for the text and the charts. Raises
    ``MissingReportDayError`` and writes nothing if there is no row for yesterday.
    """
    kpis = durable(kpis)
    text = reports.app_report_text(kpis, as_of, template)
    points = chart.laid_out(kpis)
    return _publish_report(
        Outbox(kpis.sparkSession, outbox_folder, APP_REPORT),
        as_of,
        destination,
        text,
        points,
    )


def _publish_report(
    outbox: Outbox, as_of: date, destination: str, text: DataFrame, chart: DataFrame
) -> DataFrame:
    outbox.publish(as_of, destination, text, chart)
    return outbox.read(as_of).filter(col("destination") == destination)
