"""Batch and streaming readers that validate input against its declared schema."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DateType, StructField, StructType

from daybrief.functions.clock import event_day
from daybrief.sources.schemas import Log, conform_to_schema
from daybrief.storage.events import event_table
from daybrief.storage.files import Location

# Text formats have no embedded schema, so parse them with the declared types and fail on invalid values.
_TEXT_FORMAT_OPTIONS = {
    "csv": {"header": "true", "enforceSchema": "false", "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
}
# By default, Spark skips files over a week older than the newest it has seen, which can drop backfilled files.
_UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}


@dataclass(frozen=True)
class Source:
    """Location, format and reader options of an input.

    ``format`` is any Spark data source, configured through ``options``; 'table' for a catalog table or
    view; or 'store' for a single log in a log store. For 'table' and 'jdbc', ``location`` is a table name.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def reader_options(self) -> dict[str, str]:
        return {**_TEXT_FORMAT_OPTIONS.get(self.format, {}), **self.options}


def read_table(spark: SparkSession, source: Source, schema: StructType) -> DataFrame:
    """Read an input and conform it to ``schema``."""
    return conform_to_schema(_load(spark, source, schema), schema)


def read_log(
    spark: SparkSession, log: Log, source: Source, optional: Collection[str] = ()
) -> DataFrame:
    """Read an event log and apply :func:`conform_log`."""
    return conform_log(_load(spark, source, log.schema), log, optional)


def conform_log(df: DataFrame, log: Log, optional: Collection[str] = ()) -> DataFrame:
    """Conform batch or streaming events to the log's schema and add ``event_date`` and ``log_name``.

    If the log is partitioned by ``event_date``, that column is preserved so that date filters
    benefit from partition pruning.
    """
    if ("event_date", "date") in df.dtypes:
        conformed_df = conform_to_schema(
            df,
            StructType([*log.schema, StructField("event_date", DateType())]),
            optional,
        )
        return conformed_df.withColumn("log_name", lit(log.name))
    derived_columns = {"event_date": event_day(), "log_name": lit(log.name)}
    return conform_to_schema(df, log.schema, optional).withColumns(derived_columns)


def stream_table(spark: SparkSession, source: Source, schema: StructType) -> DataFrame:
    """Read a directory or a single file as a stream and conform it to ``schema``.

    Existing files are validated against the schema first. Options such as
    ``maxBytesPerTrigger`` control the micro-batch size.
    """
    location = Location(spark, source.location)
    source_schema = (
        schema if location.is_empty_folder() else _load(spark, source, schema).schema
    )
    # The file source requires a directory or a glob, so convert a single file path to a glob.
    parent_dir, separator, name = source.location.rpartition("/")
    pattern = (
        f"{parent_dir}{separator}{{{name}}}" if location.is_file() else source.location
    )
    options = _UNLIMITED_FILE_AGE_OPTIONS | source.reader_options
    return conform_to_schema(
        spark.readStream.load(pattern, source.format, source_schema, **options), schema
    )


def stream_log(spark: SparkSession, log: Log, source: Source) -> DataFrame:
    """Read an event log as a stream and apply :func:`conform_log`."""
    return conform_log(stream_table(spark, source, log.schema), log)


def _load(spark: SparkSession, source: Source, schema: StructType) -> DataFrame:
    if source.format == "store":
        return event_table(spark, source.location).read()
    reader = spark.read.options(**source.reader_options)
    if source.format == "table":
        return reader.table(source.location)
    if source.format == "jdbc":
        return reader.load(format="jdbc", dbtable=source.location)
    df = reader.load(source.location, source.format)
    if source.format in _TEXT_FORMAT_OPTIONS:
        typed_fields = [
            schema[f.name] if f.name in schema.names else f for f in df.schema
        ]
        return reader.load(source.location, source.format, StructType(typed_fields))
    return df
