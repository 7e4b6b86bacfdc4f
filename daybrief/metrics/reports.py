"""Content for the two daily reports: summary text for the report day and chart series for the trailing week."""

from datetime import date

from pyspark.sql import DataFrame

from daybrief.functions.text import fill_template
from daybrief.metrics.charts import APP_CHART, FEED_CHART
from daybrief.metrics.daily import app_scorecard
from daybrief.operators.series import filter_to_day
from daybrief.periods import report_day

FEED_TEMPLATE = """\
Feed report for {event_date}
Views: {views}
Likes: {likes}
DAU: {feed_dau}
CTR: {ctr:.2%}"""

APP_TEMPLATE = """\
App report for {event_date}
DAU: {app_dau} ({app_dau_dod:+.2%} day over day, {app_dau_wow:+.2%} week over week)
Android users: {android_dau}
iOS users: {ios_dau}
New users: {new_users}
New from ads: {new_ads}
New organic: {new_organic}

Feed
Views: {views}
Likes: {likes}
DAU: {feed_dau} ({feed_dau_dod:+.2%} day over day, {feed_dau_wow:+.2%} week over week)
CTR: {ctr:.2%}
Posts: {posts}

Messenger
DAU: {messenger_dau} ({messenger_dau_dod:+.2%} day over day, {messenger_dau_wow:+.2%} week over week)
Messages: {messages}"""


def feed_report_text(
    kpis: DataFrame, as_of: date, template: str = FEED_TEMPLATE
) -> DataFrame:
    """Render the feed report text from ``feed_kpis``. The result is empty if the report day is missing."""
    return filter_to_day(kpis, report_day(as_of)).select(
        "event_date", fill_template(template).alias("text")
    )


def app_report_text(
    daily: DataFrame, as_of: date, template: str = APP_TEMPLATE
) -> DataFrame:
    """Render the app report text from ``app_daily``. The template may reference any scorecard column."""
    return app_scorecard(daily, as_of).select(
        "event_date", fill_template(template).alias("text")
    )


def feed_chart_series(kpis: DataFrame) -> DataFrame:
    """Build the chart series for the feed report's four panels from ``feed_kpis``."""
    return FEED_CHART.series(kpis)


def app_chart_series(daily: DataFrame) -> DataFrame:
    """Build the chart series for the app report's audience and new-user panels from ``app_daily``."""
    return APP_CHART.series(daily)
