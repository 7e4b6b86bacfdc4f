"""The document schema shared by the operators, and helpers for joining results back to documents.

A document table has an integer ``doc_id`` and a ``text``; some operators also read ``lang`` and ``source``.

- Null text is treated as an empty string. A null id, language or source is treated as a regular value.
- A document is keyed by its id *and* its text, so rows with the same id but different text stay distinct.
  Rows that match on both are one document, and each gets that document's result.
- No other columns are read, so they cannot collide with an operator's internal column names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from daybrief.operators.skew import SkewProfile
from daybrief.storage.scratch import durable_table

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
# When measuring key skew, this many bytes of text count as one narrow row.
ROW_BYTES = 256


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def text_bytes(column: str = "text") -> Column:
    """Return the text as UTF-8 bytes."""
    return text(column).cast("binary").alias(column)


def key() -> Column:
    """Return the document key, ``doc``. It is a struct, so joins on it match null fields too."""
    return struct(doc_id(), xxhash64(text()).alias("text_hash")).alias("doc")


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def pack_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select the given columns and nest the full input row in a ``row`` struct to avoid name collisions."""
    return docs.select(*columns, struct("*").alias("row"))


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose key is not in the ``doc`` column of ``rejected``."""
    keys = durable_table(rejected.select("doc").distinct())
    return pack_rows(docs, key()).join(keys, "doc", "left_anti").select("row.*")


def join_groups(
    df: DataFrame, groups: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``groups``, which has one row per join key with that key's row count in ``weight``.

    The groups are materialized first, so Spark knows their size and broadcasts them only if they are small. Otherwise
    hot keys are salted by source partition id, which spreads even identical rows across tasks.
    """
    materialized = durable_table(groups)
    skew = SkewProfile.measure(materialized, on, weight="weight")
    return skew.join(df, materialized.drop("weight"), how, by=spark_partition_id())


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, which is assumed to be configured for the data size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
