"""Ad hoc SQL over the event logs."""

from collections.abc import Mapping
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# Temporary views are session-scoped, so stop other threads from replacing them before a query is resolved.
_TEMP_VIEW_LOCK = Lock()


def run_sql(
    spark: SparkSession, query: str, as_of: date, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Register ``tables`` as temporary views under their names and run a Spark SQL query.

    The run date is bound to the ``:as_of`` parameter, so the same query can be reused for any date.
    """
    with _TEMP_VIEW_LOCK:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return spark.sql(query, args={"as_of": as_of})
