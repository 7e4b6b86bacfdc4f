"""CSV attachment for the app report, with daily metrics broken down by raw OS and source values."""

from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, replace

from daybrief.functions import measures as m
from daybrief.metrics.daily import APP_REPORT_DAYS
from daybrief.operators.activity import activity_totals, union_activity
from daybrief.periods import Period
from daybrief.sources.readers import Source, read_log
from daybrief.sources.schemas import FEED, MESSAGES, UNUSED_BY_REPORTS
from daybrief.storage.editions import VersionedDirectory
from daybrief.storage.files import Location

_SCHEMA = """
    event_date date, os string, source string, views bigint, likes bigint, messages bigint, ctr double,
    app_dau bigint"""


def export_breakdown(
    spark: SparkSession, as_of: date, feed: Source, messages: Source, folder: str
) -> DataFrame:
    """Write the attachment for a run date, replacing any earlier version, and read it back as a DataFrame."""
    activity_df = union_activity(
        read_log(spark, FEED, feed, UNUSED_BY_REPORTS),
        read_log(spark, MESSAGES, messages, UNUSED_BY_REPORTS),
    )
    keys = ("event_date", "os", "source")
    totals_df = activity_totals(
        activity_df.filter(Period.before(as_of, APP_REPORT_DAYS).covers()), *keys
    )
    attachment = Attachment(spark, folder, as_of)
    attachment.write(
        totals_df.select(
            *keys, "views", "likes", "messages", m.ctr().alias("ctr"), "app_dau"
        )
    )
    return attachment.read()


class Attachment:
    """A UTF-8 CSV file with a header for one run date. Strings are always quoted and nulls are empty fields."""

    def __init__(self, spark: SparkSession, folder: str, as_of: date) -> None:
        self.spark = spark
        self.name = f"app-report-{as_of}.csv"
        self.editions = VersionedDirectory(spark, f"{folder}/{as_of}")

    def path(self) -> str:
        """Return the path of the latest fully written file."""
        return f"{self.editions.latest()}/{self.name}"

    def write(self, breakdown_df: DataFrame) -> None:
        """Write the totals in date order. Avoids Spark's CSV writer, which leaves a lone carriage return unquoted."""
        line = concat_ws(
            ",",
            *(_format_csv_field(name, dtype) for name, dtype in breakdown_df.dtypes),
        )
        header_df = self.spark.range(1).select(
            lit(None).cast("date"), lit(",".join(breakdown_df.columns))
        )
        lines_df = breakdown_df.select("event_date", line.alias("line")).union(
            header_df
        )
        with self.editions.new() as version_dir:
            lines_df.repartition(1).sortWithinPartitions("event_date", "line").select(
                "line"
            ).write.text(version_dir)
            (part_file,) = (
                name
                for name in Location(self.spark, version_dir).names()
                if name.startswith("part-")
            )
            Location(self.spark, f"{version_dir}/{part_file}").rename(self.name)

    def read(self) -> DataFrame:
        # Use a null marker that matches no string, so only unquoted empty fields are read as null.
        options = {
            "header": True,
            "multiLine": True,
            "lineSep": "\n",
            "escape": '"',
            "nullValue": uuid4().hex,
        }
        return self.spark.read.csv(self.path(), _SCHEMA, mode="FAILFAST", **options)


def _format_csv_field(name: str, dtype: str) -> Column:
    quoted = concat(lit('"'), replace(name, lit('"'), lit('""')), lit('"'))
    return coalesce(quoted if dtype == "string" else col(name).cast("string"), lit(""))
