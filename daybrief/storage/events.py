"""Storage schema and partitioning for event logs."""

from pyspark.sql import SparkSession

from daybrief.storage.table import Table

# Both logs share one schema so that no ingested field is lost; all-null columns have negligible storage cost.
# ``line_id`` is set only for events that came from a collector line.
_EVENT_SCHEMA = """
    event_date date, line_id bigint, user_id bigint, post_id bigint, receiver_id bigint, action string,
    time timestamp_ntz, os string, source string, loaded_at timestamp_ntz"""


def event_table(spark: SparkSession, path: str) -> Table:
    """Return an event table partitioned by ``event_date``. Rows without a time go to the null partition."""
    return Table(spark, path, _EVENT_SCHEMA, partition_by="event_date")
